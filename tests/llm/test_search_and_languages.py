"""Term search and token alignment against brute force, language identification on texts it never saw."""

from __future__ import annotations

import hashlib
import math
import os
import re
import sys
from collections import Counter

import numpy as np
import pytest

from spendcast.llm.languages import LanguageModel, PieceLattice, document_languages, held_out
from spendcast.llm.pieces import SPACE, model_bytes
from spendcast.llm.term_search import best_documents
from spendcast.llm.token_alignment import BYTE_MODEL_NAME, Aligner, aligned_documents, pair_counts, with_pair_counts

BIG = 2**53 + 1


def terms_of(text):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def brute_force_search(docs, items, best):
    counts = [(i, Counter(terms_of(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if t in c)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("group_bytes", [10**6, 60])
def test_search_equals_brute_force(spark, group_bytes):
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("aBé9"), random.integers(1, 4)))
    text = lambda n: "".join(word() + str(random.choice([" ", ", ", "_", "\n", "--"])) for _ in range(n))
    docs = [(i, text(random.integers(0, 40))) for i in range(300)] + [(400, text(20_000)), (401, None), (402, ""), (403, " .,"),
                                                                      (None, "a b"), (BIG, "aBé9 a"), (BIG, "aBé9 a")]
    items = [(i, text(random.integers(1, 12))) for i in range(20)] + [(1, "a a a"), (50, "nowhere"), (51, None), (52, "?")]
    found = best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, SCORE int"),
                           spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
                           best=7, group_bytes=group_bytes)
    assert sorted(map(tuple, found.collect())) == brute_force_search(docs, [i for i in items if i[1]], 7)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert [tuple(r)[:3] for r in best_documents(docs, items).collect()] == [(1, 1, 1)]
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0


def brute_force_alignment(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL_NAME))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if b not in printable)}
    docs = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace(SPACE, " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            docs.append(([], [], []))
            continue
        a_ends, b_ends = np.cumsum(list(map(len, a_bytes))), np.cumsum(list(map(len, b_bytes)))
        groups, low = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append(([i for i, e in zip(a, a_ends) if low < e <= end], [i for i, e in zip(b, b_ends) if low < e <= end]))
            low = end
        docs.append((a, b, groups))
    held = Counter(pair for *_, groups in docs for pair in {(i, j) for left, right in groups for i in left for j in right})
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    rows = []
    for a, b, groups in docs:
        links = [(i, j) for left, right in groups for i in left for j in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        rows.append((len(a), len(b), len(groups), len(links), sum(held[p] == most[p[0]] for p in links),
                     sum(held[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    return rows


@pytest.mark.parametrize("slice_pairs", [10**6, 40])
def test_alignment_equals_brute_force(spark, slice_pairs):
    # Made-up texts, some with control strings and broken characters.
    texts = ["The unbelievable antidisestablishmentarianism, isn't it?", "two  spaces\n\nand\tlines ", " leading", None, "", " ",
             "naïve café – ñandú 漢字かな 🙂🙂", "<|endoftext|></s><s> text", f"has {SPACE} inside", "a\x00b �", "x" * 3000,
             "12345678901234567890 3.14159", "the the the THE The", "漢" * 500, "🙂" * 700, "word " * 5000, "the the the THE The"]
    ids = [BIG + i for i in range(len(texts) - 1)] + [None]
    docs = spark.createDataFrame([(i, text, 0) for i, text in zip(ids, texts)], "doc_id long, text string, N_A int")
    aligned = aligned_documents(docs, model_bytes(name=BYTE_MODEL_NAME).decode(), model_bytes())
    got = with_pair_counts(aligned, pair_counts(aligned), slice_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    expected = [(i, *row) for i, row in zip(ids, brute_force_alignment(texts))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert with_pair_counts(aligned.limit(0), pair_counts(aligned.limit(0))).count() == 0


def test_aligning_takes_no_step_per_new_word():
    aligner = Aligner(model_bytes(name=BYTE_MODEL_NAME).decode(), model_bytes())

    def calls(text):
        count = Counter()
        sys.setprofile(lambda frame, event, arg: count.update([event]))
        aligner.groups(*aligner.encode(text))
        sys.setprofile(None)
        return count["call"]

    # Made-up words, so that none was met before.
    few, many = (" ".join(f"{start + i}un{i}believ{i * 7}" for i in range(n)) for start, n in ((10, 10), (5000, 2000)))
    assert calls(few) == calls(many)


def test_word_probabilities_sum_over_all_segmentations():
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    size = processor.get_piece_size()
    numbers = {processor.id_to_piece(i): i for i in range(size)
               if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))}
    pieces = np.log(np.random.default_rng(4).dirichlet(np.ones(size + 1), 3).T)

    def brute_force(word):
        sums = [np.ones(3)]
        for end in range(1, len(word) + 1):
            cuts = [(start, numbers.get(word[start:end], size if end - start == 1 else None)) for start in range(end)]
            sums.append(sum(sums[start] * np.exp(pieces[number]) for start, number in cuts if number is not None))
        return np.log(sums[-1])

    words = ["a", "hello", "segmentations", "ñandú", "漢字𝔘x", "the"]
    got = PieceLattice(model_bytes()).log_probabilities(words, pieces)
    assert np.allclose(got, [brute_force(SPACE + word) for word in words])
    assert np.isfinite(PieceLattice(model_bytes()).log_probabilities(["hello" * 2000], pieces)).all()


def test_languages_of_odd_texts(spark):
    english, spanish = "the house of the old man and his dog was there", "la casa del hombre viejo y su perro estaba allí"
    rows = [(i, english if i % 2 else spanish, "en" if i % 2 else "es") for i in range(40)]
    model = LanguageModel.fit(spark.createDataFrame(rows + [(None, english, "es"), (90, None, "xx"), (91, english, None)],
                                                    "doc_id long, text string, lang string"), model_bytes())
    assert model.languages == ["en", "es"]
    odd = [(BIG, "An old dog, 12", "en"), (None, "El perro viejo", "es"), (1, None, "und"), (2, "", "und"), (3, "12 ² Ⅷ _", "und"),
           (4, "the old house " * 20_000, "en"), (5, "THE HOUSE", "en"), (5, "LA CASA", "es")]
    docs = spark.createDataFrame([(i, text, "??") for i, text, _ in odd], "doc_id long, text string, LANG_PRED string")
    got = model.predict(docs.select("doc_id", "text")).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == sorted((str(i), lang) for i, _, lang in odd)
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in got)
    nothing = LanguageModel.fit(docs.select("doc_id", "text").limit(0).selectExpr("*", "'x' AS lang"), model_bytes())
    assert {r.lang_pred for r in nothing.predict(docs.select("doc_id", "text")).collect()} == {"und"}
    assert model.predict(docs.select("doc_id", "text").limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf01):
    got = document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    unseen = got.where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(unseen) > 100 and np.mean([r.lang_pred == r.lang for r in unseen]) > 0.97
    assert got.where(held_out(got.doc_id) != got.held_out).count() == 0
