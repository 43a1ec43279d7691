"""Near duplicates, repeated text, decontamination and neighbours against brute force."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from spendcast.llm.components import connected_components
from spendcast.llm.decontamination import benchmark_passages
from spendcast.llm.near_duplicates import alike_pairs, near_duplicates, shingle_sets
from spendcast.llm.neighbours import nearest_neighbours
from spendcast.llm.repeated_text import split_known, without_repeats
from spendcast.session import checkpoint_root

DOCS = "doc_id long, text string, NODE string"


def docs(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], DOCS)


def words(random, number):
    return [f"w{i}" for i in random.integers(0, 5000, number)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(5)
    base, rows = words(random, 120), [(900, None), (901, ""), (902, " \n"), (903, "Three short words"), (904, "three  short words")]
    for i in range(60):
        text = list(base) if i % 2 else words(random, 40)
        for at in random.integers(0, len(text), i % 7):
            text[at] = f"edit{i}-{at}"
        rows.append((i, " ".join(text)))
    rows += [rows[7], (None, " ".join(base))]

    def shingles(text):
        parts = (text or "").encode().lower().split()
        return {tuple(parts[k:k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert near_duplicates(docs(spark, rows).limit(0)).count() == 0


def test_candidates_of_a_large_group_grow_with_its_size(spark):
    random = np.random.default_rng(14)
    base, rows = words(random, 400), []
    for i in range(900):
        text = list(base)
        for at in random.integers(0, len(text), 4):
            text[at] = f"edit{i}-{at}"
        rows.append((i, " ".join(text)))
    sets = shingle_sets(docs(spark, rows)).selectExpr("1L AS band", "node", "node AS label", "sketch").cache()
    everything, joining = (alike_pairs(sets, sets, trees).count() for trees in (None, 2))
    assert everything > 100_000 and joining < 20 * len(rows)
    assert {r.component_id for r in near_duplicates(docs(spark, rows)).collect()} == {0}


def test_pairs_with_several_common_buckets_are_found_once(spark):
    random = np.random.default_rng(15)
    base = words(random, 400)
    sets = shingle_sets(docs(spark, [(i, " ".join([*base, f"end{i}"])) for i in range(300)]))
    placed = sets.selectExpr("explode(array(1L, 2L, 3L)) AS band", "node", "node AS label", "sketch", "array(1L, 2L, 3L) AS bands")
    pairs = alike_pairs(placed, placed, None)
    assert pairs.count() == pairs.distinct().count() == 300 * 299 // 2


def test_near_duplicates_leave_no_compared_buckets_behind(spark):
    random = np.random.default_rng(16)
    base = words(random, 100)
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(5)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("split-members*"))
    assert {r.component_id for r in near_duplicates(docs(spark, rows)).collect()} == {0}
    assert set(folder.rglob("split-members*")) == before


def test_near_copies_of_every_text_of_an_id_are_linked(spark):
    random = np.random.default_rng(11)
    texts = [words(random, 80) for _ in range(6)]
    near = [[*text[:40], "changed", *text[41:]] for text in texts]
    rows = [(5, " ".join(text)) for text in texts] + [(10 + i, " ".join(text)) for i, text in enumerate(near)]
    rows.append((30, " ".join(words(random, 80))))
    got = near_duplicates(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(5, 5)] * 6 + [(10 + i, 5) for i in range(6)] + [(30, 30)]


def test_repeated_bytes_equal_brute_force(spark):
    random = np.random.default_rng(6)
    shared = " ".join(words(random, 40)).encode().decode()
    rows = [(i, " ".join(words(random, 20)) + "é" * (i % 3) + shared[i:150 - i] + " ".join(words(random, 5))) for i in range(20)]
    rows.insert(0, (54, shared))
    rows += [(50, "ab" * 100), (51, "ba" * 70), (52, None), (53, "short"), (None, shared), (54, shared), (54, shared)]
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            if i is not None:
                first[data[at:at + 50]] = min(first.get(data[at:at + 50], i), i)
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [any(i is not None and first[data[s:s + 50]] < i for s in range(max(0, at - 49), min(at, len(data) - 50) + 1))
                for at in range(len(data))]
        expected.append((str(i), len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in without_repeats(docs(spark, rows)).collect()]
    assert sorted(got) == sorted(expected)


def test_copies_of_a_passage_are_sent_on_once():
    random = np.random.default_rng(9)
    passage = " ".join(words(random, 200)) + "=" * 300
    texts = [f"{' '.join(words(random, 3))} {passage}".encode() for _ in range(300)]
    ids = np.arange(300)[::-1].copy()
    covered, _, _, sent = split_known(ids, ids, texts)
    assert sent[3].sum() < 2 * len(passage) + 300 * 100
    assert set(covered[0]) == set(range(1, 300)) and (covered[3] <= [len(texts[299 - i]) for i in covered[0]]).all()
    assert (covered[3] - covered[2]).sum() > 299 * (len(passage) - 100)


def test_decontamination_finds_copies_and_leaves_others(spark):
    random = np.random.default_rng(7)
    items = [words(random, n) for n in (15, 30, 50)]
    near = list(items[2])
    near[1] = "changed"
    around = lambda part: " ".join([*words(random, 30), *part, *words(random, 30)])
    rows = [(0, around(items[0])), (1, " ".join(items[1]).upper()), (2, around(near)), (3, around([])),
            (4, around(items[2][:20])), (5, None), (6, ""), (0, around([]))]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, "too short"), (9, None)],
                                      "item_id long, text string")
    found = benchmark_passages(docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert {r.doc_id: r.first_word for r in found} == {0: 30, 1: 0, 2: 30}


def test_decontamination_of_a_text_made_of_items(spark):
    random = np.random.default_rng(12)
    items = [words(random, 30) for _ in range(20)]
    long = " ".join(" ".join(items[i]) for i in random.integers(0, 19, 7000))
    assert len(long) > 1_000_000
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = benchmark_passages(docs(spark, [(2**53 + 1, long), (None, long)]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(2**53 + 1, i, 1.0) for i in range(19)}
    assert benchmark_passages(docs(spark, [(1, long)]).limit(0), benchmark).count() == 0
    assert benchmark_passages(docs(spark, [(1, long)]), benchmark.limit(0)).count() == 0


def test_decontamination_equals_brute_force(spark):
    random = np.random.default_rng(13)
    items = [words(random, n) for n in (8, 20, 20, 45)]
    rows = []
    for i in range(80):
        part = list(items[i % 4])
        for at in random.integers(0, len(part), i % 3):
            part[at] = f"new{at}"
        rows.append((i, " ".join([*words(random, i % 7), *part, *words(random, 12)])))
    expected = set()
    for i, text in rows:
        said = text.split()
        for item, part in enumerate(items):
            wanted = {tuple(part[k:k + 5]) for k in range(len(part) - 4)}
            for start in range(len(said) - len(part) + 1):
                window = said[start:start + len(part)]
                here = {tuple(window[k:k + 5]) for k in range(len(part) - 4)}
                if len(wanted & here) >= 0.75 * len(wanted | here):
                    expected.add((i, item))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs(spark, rows), benchmark).collect()} == expected
    assert expected


def test_short_benchmark_items_match_word_for_word(spark):
    benchmark = spark.createDataFrame([(0, "Tiny item"), (1, "one, two three four"), (2, "Lone"), (3, "tiny item"), (4, "...")],
                                      "item_id long, text string")
    rows = [(0, "a tiny-item, a tiny item"), (1, "one two three five four"), (2, "lone"), (3, "x one two three four"), (4, None)]
    found = benchmark_passages(docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {
        (0, 0, 1, 2), (0, 3, 1, 2), (2, 2, 0, 1), (3, 1, 1, 4)}


def test_near_copies_of_text_that_items_share_are_found(spark):
    random = np.random.default_rng(10)
    item = words(random, 40)
    near = [*item[:20], "changed", *item[21:]]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i in range(10)], "item_id long, text string")
    found = benchmark_passages(docs(spark, [(0, " ".join(near)), (1, " ".join(item))]), benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 3)) for r in found} == {
        (doc, i, similarity) for i in range(10) for doc, similarity in ((0, 0.756), (1, 1.0))}


def test_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [1.0]), (5005, [None] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, query_every=50, neighbours=10).collect()
    hits = 0
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in got if r.query_id == query})
    assert len(got) == 600 and hits / 600 >= 0.9
    assert nearest_neighbours(table.limit(0), query_every=50).count() == 0
    few = nearest_neighbours(table.where("vec_id < 4"), query_every=50).collect()
    assert [r.rank for r in sorted(few, key=lambda r: r.rank)] == [1, 2, 3]
