"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

Each distinct set of word shingles gets MinHash samples. Bands of samples put similar
sets into common buckets; the samples folded into a parity bitmap (an odd sketch) let
the XOR population count of two sketches estimate high similarities, which discards most
candidates before the full sets are compared.

Every set is first compared with a few pivots of its largest bucket, then of all its buckets. Only buckets whose sets then
still lie in several components compare the rest, across components: first just the closest
pairs that would join them, and at last all pairs between components that are still apart.
So a large group of copies yields candidates about in proportion to its size, and no link
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.tables import documents_of, map_documents, passing_tables, read_table, stored
from spendcast.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES = 1024
SKETCH_BITS = 4096
#: Sets of similarity 0.75 differ in 453 bits on average, with a deviation of about 25; a
#: candidate beyond the limit is more than four deviations away.
SKETCH_LIMIT = 560
BLOCK_NODES = 256
PIVOTS = 8
#: How many times over the candidates of a round may join the same components.
SPANNING_TREES = 2

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, np.uint32)
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_FACTOR = 0xD6E8FEB86659FD93
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes.

    All words of a text are hashed at once: a word's hash is a difference of running sums
    over the bytes, each weighted by a power of an odd factor, brought back to power zero.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def word_hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode().lower(), np.uint8)
        if len(data) >= len(self.powers):
            factors = np.full((2, 2 * len(data)), [[_BYTE_FACTOR], [pow(_BYTE_FACTOR, -1, 2**64)]], np.uint64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.cumprod(factors, axis=1)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def __call__(self, text: str) -> np.ndarray:
        values = self.word_hashes(text)
        size = min(len(values), SHINGLE_WORDS)
        if not size:
            return values
        shingles = np.full(len(values) - size + 1, size, np.uint64)
        for at in range(size):
            shingles *= _WORD_FACTOR
            shingles += values[at:len(values) - size + 1 + at]
        shingles = mixed(shingles)
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The least value of each of the first ``samples`` hash functions over the set."""
    heads = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(samples, 2**32 - 1, np.uint32)
    room = np.empty((min(len(heads), 256), samples), np.uint32)
    for start in range(0, len(heads), 256):
        part = heads[start:start + 256]
        values = np.multiply(part, _FACTORS[:samples], out=room[:len(part)])
        values += _SHIFTS[:samples]
        np.minimum(least, values.min(axis=0), out=least)
    return least.astype(np.uint64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = mixed(keys * _WORD_FACTOR + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap holding, for each bit, the parity of the samples that fall on it."""
    places = mixed(samples * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8))


def set_digest(shingles: np.ndarray) -> int:
    """The number that names a shingle set."""
    return int(np.frombuffer(xxhash.xxh3_64_digest(shingles.tobytes()), np.int64)[0])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the size and digest of its shingle set and its band keys."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle(text)
                rows.append((len(found), set_digest(found), band_keys(minhash(found, BANDS * ROWS))))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "bands"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return map_documents(
        docs, sign, "n_shingles long, node long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``node, shingles, sketch``: each text's set by its digest, whole as packed sorted hashes, and its odd sketch."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            found = [shingle(text) for text in batch["text"]]
            yield pd.DataFrame({"node": [set_digest(s) for s in found], "shingles": [s.tobytes() for s in found],
                                "sketch": [odd_sketch(minhash(s, SAMPLES)).tobytes() for s in found]})

    return docs.mapInPandas(pack, "node long, shingles binary, sketch binary")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose full sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = np.concatenate((left, right))
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
            yield batch.loc[keep, ["a", "b"]]

    full = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    return full.select("a", "b", "left", "right").mapInPandas(compare, "a long, b long")


def first_pivots(placed: DataFrame) -> DataFrame:
    """The smallest nodes of every bucket; buckets of the same copies mostly share them."""
    order = Window.partitionBy("band").orderBy("node")
    return placed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS).drop("place")


def joining_pairs(left: np.ndarray, right: np.ndarray, trees: int) -> list[int]:
    """Places of the first pairs of labels that join labels not joined yet, ``trees`` times over."""
    parents: list[dict[int, int]] = [{} for _ in range(trees)]

    def root(parent: dict[int, int], label: int) -> int:
        while (above := parent.get(label, label)) != label:
            parent[label] = parent.get(above, above)
            label = above
        return label

    chosen = []
    for at, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        for parent in parents:
            x, y = root(parent, a), root(parent, b)
            if x != y:
                parent[x] = y
                chosen.append(at)
                break
    return chosen


def blocks(placed: DataFrame) -> DataFrame:
    """The nodes of each bucket in blocks of about ``BLOCK_NODES``: arrays of nodes, labels and sketches."""
    sizes = placed.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("n_blocks"))
    numbered = placed.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    columns = {"node": "nodes", "label": "labels", "sketch": "sketches"} | ({"bands": "bands"} if "bands" in placed.columns else {})
    return numbered.groupBy("band", "block").agg(F.collect_list(F.struct(*columns)).alias("m")).select(
        "band", *[F.col(f"m.{one}").alias(many) for one, many in columns.items()])


def alike_pairs(nodes: DataFrame, partners: DataFrame, trees: int | None, within: str | None = None) -> DataFrame:
    """Pairs with a common bucket, different labels and close sketches: ``a, b, a_label, b_label``.

    With ``trees``, only the closest pairs that join labels, so many times over, in each two blocks.
    If both sides are the same rows and have all ``bands`` of a node, only the first bucket that
    two nodes share yields their pair, and only once.
    """
    once = "bands" in nodes.columns

    def bits(sketches: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((0, 4), np.int64)]
            for row in batch.itertuples(index=False):
                left, right, near = bits(row.sketches), bits(row.partner_sketches), []
                for at, sketch in enumerate(left):
                    others = np.flatnonzero(row.partner_labels != row.labels[at])
                    if once:
                        others = others[row.partners[others] > row.nodes[at]]
                    apart = np.bitwise_count(right[others] ^ sketch).sum(axis=1, dtype=np.int64)
                    close = apart <= SKETCH_LIMIT
                    near.append(np.column_stack((apart[close], np.full(close.sum(), at), others[close])))
                apart, i, j = np.concatenate(near).T
                if once and len(i):
                    own, other = np.stack(row.bands)[i], np.stack(row.partner_bands)[j]
                    first = own[np.arange(len(i)), (own == other).argmax(axis=1)] == row.band
                    apart, i, j = apart[first], i[first], j[first]
                pairs = np.column_stack((row.nodes[i], row.partners[j], row.labels[i], row.partner_labels[j]))
                if trees:
                    pairs = pairs[np.argsort(apart, kind="stable")]
                    pairs = pairs[joining_pairs(pairs[:, 2], pairs[:, 3], trees)]
                found.append(np.where(pairs[:, :1] < pairs[:, 1:2], pairs, pairs[:, [1, 0, 3, 2]]))
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b", "a_label", "b_label"])

    met = blocks(nodes).join(stored(blocks(partners), "partner-blocks", within).toDF(
        "band", "partners", "partner_labels", "partner_sketches", *["partner_bands"] * once), "band")
    pairs = met.mapInPandas(compare, "a long, b long, a_label long, b_label long")
    return pairs if once else pairs.distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    Returns ``doc_id, n_shingles, component_id, kept`` per row of ``docs``; ``component_id``
    is the smallest id in the group and ``kept`` marks that document. Texts without words
    (null, empty) and rows without an id are linked with nothing and kept. Rows that share
    an id stay or go together. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = documents_of(docs)
    signed = stored(signatures(docs), "signatures")
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(worded.groupBy("node").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                   .select("node", "first.doc_id", "first.bands"), "distinct-sets")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = stored(banded.join(shared, "band"), "bucket-members")
    holders = nodes.join(members.select("node").distinct(), "node", "left_semi").select("doc_id").distinct()
    sets = stored(shingle_sets(docs.join(holders, "doc_id", "left_semi")).dropDuplicates(["node"]), "shingle-sets")
    labels = members.select("node", F.col("node").alias("label")).distinct()
    # An id with several texts links their sets.
    several = stored(worded.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("most"))
                     .where("a < most").select("doc_id", "a"), "ids-of-several-texts")
    if not several.isEmpty():
        same_id = connected_components(worded.join(several, "doc_id").select("a", F.col("node").alias("b")))
        labels = labels.join(same_id.toDF("node", "shared"), "node", "full").select(
            "node", F.coalesce("shared", "label").alias("label"))
    labels = stored(labels, "labels")

    # A set shares most of its buckets with the same others, so one bucket settles large groups.
    largest = stored(members.groupBy("node").agg(F.max_by("band", F.struct("size", "band")).alias("band")), "largest-buckets")
    rounds = ((largest, first_pivots, SPANNING_TREES), (None, first_pivots, SPANNING_TREES), (None, None, SPANNING_TREES),
              (None, None, None))
    for only, choose, trees in rounds:
        with passing_tables(docs.sparkSession, "comparison") as folder:
            split = stored(members.join(labels, "node").groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"))
                           .where("least < most").select("band"), "split-buckets", folder)
            placed = members.join(split, "band").join(labels, "node")
            # The last round may find very many pairs, most of them in several buckets.
            details = sets.select("node", "sketch") if trees else sets.select("node", "sketch").join(nodes.select("node", "bands"), "node")
            placed = stored(placed.join(details, "node"), "split-members", folder)
            nodes_now = placed.join(only, ["node", "band"], "left_semi") if only else placed
            pairs = stored(alike_pairs(nodes_now, choose(placed) if choose else placed, trees, folder), "candidate-pairs", folder)
            links = confirmed(pairs, sets).join(pairs, ["a", "b"])
            merged = connected_components(links.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
            labels = stored(labels.join(merged.toDF("label", "merged"), "label", "left")
                            .select("node", F.coalesce("merged", "label").alias("label")), "labels")

    labelled = stored(nodes.select("node", "doc_id").join(labels, "node", "left")
                      .select("node", "doc_id", F.coalesce("label", "node").alias("label")), "labelled-sets")
    smallest = stored(labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")), "components")
    named = stored(labelled.join(smallest, "label").select("node", "component_id"), "set-components")
    found = signed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(
        F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group to keep."""
    return near_duplicates(read_table(spark, root, "documents"))
