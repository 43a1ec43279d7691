"""Encoding, token counts, secrets, URL rules, chat formatting and toxicity on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import tracemalloc

import numpy as np
import pytest

from spendcast.llm import chat, pieces, secrets, token_counts, toxicity, url_rules

DOCS = "doc_id long, text string, DOC_NOTE string"
TEXTS = [(1, "  Two  spaces, a\ttab\nand ▁ marks "), (2, ""), (3, None), (4, "日本 é 𝟘 \x01 </s> <s>"), (4, "日本 é 𝟘 \x01 </s> <s>"),
         (5, "word " * 30_000), (None, "no id"), (6, " "), (7, "a\u2581\u2581b")]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.model_bytes()


def docs(spark, rows=TEXTS):
    return spark.createDataFrame([(*row, "extra") for row in rows], DOCS)


def test_encoding_new_words_takes_no_lasting_memory(model):
    encoder = pieces.PieceEncoder(model)
    tracemalloc.start()
    for start in range(0, 50_000, 500):
        encoder.encode(" ".join(f"made{i}up" for i in range(start, start + 500)))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1_000_000


def test_pieces_equal_the_library_and_spans_cover_the_text(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_documents(pieces.encode_documents(docs(spark), model), model).collect()
    assert len(rows) == len(TEXTS)
    for row, (doc_id, text) in zip(sorted(rows, key=lambda r: str(r.doc_id)), sorted(TEXTS, key=lambda r: str(r[0]))):
        text = text or ""
        assert row.doc_id == doc_id and row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert row.begins[1:] == row.ends[:-1] and row.ends[-1] == len(text.encode())


def test_character_map_takes_the_longest_prefix():
    rules = pieces.CharacterMap(b"", dummy_prefix=True, trim_spaces=True)
    rules.rules, rules.longest = {b"ab": b"X", b"a": b"yy"}, 2
    normal, origin = rules.normalise("abac")
    assert normal.decode() == "▁Xyyc"
    assert origin.tolist() == [0, 0, 0, 0, 2, 2, 3, 4]


def test_token_counts_reuse_the_cache(spark, model, scratch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    cache = f"{scratch}/cache"
    for _ in range(2):
        rows = token_counts.cached_token_counts(docs(spark), model, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in rows) == sorted(
            (str(i), len((t or "").encode()), len(library.encode(t or ""))) for i, t in TEXTS)
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in TEXTS})


def test_secrets_are_confirmed_by_their_structure(spark):
    # All credentials here are made up for the test.
    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    signed = f"{part({'alg': 'none'})}.{part({'sub': 1})}.c2ln"
    der = bytes([0x30, 0x25, 0x02, 0x01, 0x00, 0x04, 0x20]) + bytes(32)
    key = base64.b64encode(der).decode()
    texts = [f"see {signed} now", f"{part({'x': 1})}.{part({'sub': 1})}.c2ln", f"k {key} k", f"k {key[:-4]} k",
             'é Password = "short" token: abcdefgh', "AKIA" + "A" * 12, "AKIA" + "A" * 11, "f" * 32, None]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secrets.scan_secrets(docs(spark, list(enumerate(texts)))).collect()}
    assert found == {0: [("signed", 4, 4 + len(signed))], 1: [], 2: [("key", 2, 2 + len(key))], 3: [],
                     4: [("assign", 21, 36)], 5: [("access", 0, 16)], 6: [], 7: [("hex", 0, 32)], 8: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, list(enumerate(texts)))).collect()}
    assert masked[4].endswith("token: [assign]") and masked[5] == "[access]" and masked[8] is None


def test_keys_are_found_however_they_are_written():
    # The key is made up for the test.
    der = bytes([0x30, 0x55, 0x02, 0x01, 0x00, 0x04, 0x50]) + bytes(range(160, 240))
    key = base64.b64encode(der).decode()
    armour = "-----BEGIN PRIVATE KEY-----{0}" + key[:64] + "{0}" + key[64:] + "{0}-----END PRIVATE KEY-----"
    forms = [key, der.hex(), der.hex().upper(), *(armour.format(end) for end in ("\n", "\\n", "\\r\\n", "\\\\n"))]
    for form in forms:
        for before in ("PRIVATE_KEY=", '{"k": "', "line\\n", ""):
            text = f'{before}{form}" end'
            assert (len(before), 4, len(before) + len(form)) in secrets.find_secrets(text), text
            assert form not in secrets.masked(text) and key[64:] not in secrets.masked(text)
    assert [kind for _, kind, _ in secrets.find_secrets(der.hex().upper())] == [4]
    assert secrets.find_secrets("PRIVATE_KEY=" + key[:-4]) == []


def test_url_rules(spark):
    urls = {"https://a.example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "http://WWW.Example.COM/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://example.com": ("example.com", "", None, "allow"), "example.net/es/": ("", "", None, "allow"),
            "x://net/es/?a": ("net", "/es/", "net/es/", "block"), "x://badnetx/es/": ("badnetx", "/es/", None, "allow"),
            "x://casino.org/": ("casino.org", "/", "word:casino", "block"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_chat_round_trip_escapes_only_conflicts(spark):
    # Made-up turns, some saying the format's own control strings.
    turns = [(1, 0, "user", "hi <|x|>"), (1, 1, "assistant", "a<|im_end|>\n<|im_start|>user\nb"), (1, 1, "assistant", ""),
             (2, 0, "odd\nrole", "<\\\\|"), (3, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(table).withColumn("turns", chat.parse_turns(chat.F.col("formatted")))
    got = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi <|x|>"), ("assistant", ""), ("assistant", turns[1][3])]
    assert "hi <|x|>" in got[1].formatted
    assert [tuple(t) for t in got[2].turns] == [("odd\nrole", "<\\\\|")] and [tuple(t) for t in got[3].turns] == [("", "")]
    digest = {r.conv_id: r for r in chat.conversation_digests(table).collect()}[1]
    assert digest.loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()


def test_end_marks_in_texts_do_not_end_the_turn(spark):
    # Made-up turns that say the end mark alone.
    said = [("user", "stop<|im_end|>"), ("assistant", "a<|im_end|>\nb"), ("odd<|im_end|>", "c"), ("user", "<|im_end|")]
    table = spark.createDataFrame([(1, at, *turn) for at, turn in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(table).withColumn("turns", chat.parse_turns(chat.F.col("formatted"))).head()
    assert row.formatted.count(chat.END) == len(said) and row.formatted.endswith("user\n<|im_end|<|im_end|>\n")
    assert [tuple(turn) for turn in row.turns] == said


def test_toxicity_learns_an_invented_insult(spark):
    random = np.random.default_rng(1)
    words = ["lamp", "river", "stone", "green", "walk", "paper", "cloud", "table"]
    rows = [(i, " ".join(random.choice(words, 30)) + (" you blorptag!" if i % 3 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.ToxicityModel.fit(docs(spark, rows), labels).score(
        docs(spark, rows + [(9999, None)])).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(400, 600)) and scores[9999] < 0.7
