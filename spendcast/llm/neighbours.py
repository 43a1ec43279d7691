"""Nearest neighbours by inner product, searched along several Hilbert curves.

Vectors are projected to a few dimensions at a time, each projection is shifted and
ordered along a Hilbert curve, and the order is cut into equal stretches. A query meets
the vectors of the stretches around its own on every curve; exact inner products rank them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import read_table, stored
from spendcast.session import ship_package

NEIGHBOURS = 20
CURVES, DIMENSIONS, BITS = 4, 2, 12
#: Stretches per curve (of 100 rows or more), and how many on either side of its own a query
#: visits: nearly half of a curve. Vectors without any structure need that for a recall over 0.9.
STRETCHES, LEAST_ROWS, REACH = 20, 100, 4
GROUP_ROWS = 4096


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of integer points with ``bits`` bits per dimension."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    step = 1 << (bits - 1)
    while step > 1:
        for i in range(n):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (step - 1))
            x[0] ^= np.where(high, step - 1, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(x[n - 1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per vector and curve, from random directions and shifts that depend on the width alone."""
    random = np.random.default_rng(vectors.shape[1])
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], vectors.shape[1])))[0]
    axes = np.resize(axes.T, (CURVES * DIMENSIONS, vectors.shape[1]))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    shifts = random.uniform(-0.1, 0.1, CURVES * DIMENSIONS)
    spread = np.tanh((units @ axes.T) * np.sqrt(vectors.shape[1]) / 1.5 + shifts)
    cells = ((spread + 1) / 2 * (2**BITS - 1)).astype(np.int64)
    return np.stack([hilbert_keys(cells[:, i * DIMENSIONS:(i + 1) * DIMENSIONS]) for i in range(CURVES)], axis=1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows whose vector is whole, finite, not zero and of the usual width."""
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) "
        "and abs(x) < double('Infinity')) and exists(vector, x -> x != 0)")
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").head()
    return vectors.where(F.size("vector") == (widths["width"] if widths else 0))


def nearest_neighbours(table: DataFrame, query_every: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    Queries are the rows of ``table`` (``vec_id, embedding``) whose id ``query_every`` divides;
    candidates are all rows with another id. ``score`` is the inner product of the original
    vectors in double precision; ties go to the smaller id. Rows whose vector is null, zero,
    of unusual width or holds null or non-finite parts take no part; of rows sharing an id
    the best counts. Other columns are ignored.
    """
    ship_package(table.sparkSession)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = curve_keys(np.stack(batch["vector"].to_numpy()))
                yield pd.DataFrame({"vec_id": batch["vec_id"].array, "vector": batch["vector"].array,
                                    "keys": list(keys)})

    placed = stored(usable_vectors(table).mapInPandas(
        place, "vec_id long, vector array<double>, keys array<long>"), "curve-keys")
    rows = placed.count()
    stretches = max(1, min(STRETCHES, rows // LEAST_ROWS))
    shares = [i / stretches for i in range(1, stretches)]
    flat = placed.select(*(F.col("keys")[i].alias(f"k{i}") for i in range(CURVES)))
    cuts = flat.approxQuantile(flat.columns, shares, 0.002) if shares and rows else [[]] * CURVES
    stretch = F.array(*(sum(((F.col("keys")[i] > int(cut)).cast("int") for cut in curve), F.lit(0))
                        for i, curve in enumerate(cuts)))
    groups = max(1, -(-rows // (stretches * GROUP_ROWS)))
    query_groups = max(1, groups // query_every)
    base = placed.select("vec_id", "vector", F.posexplode(stretch).alias("curve", "stretch"))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    query_part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_groups))

    def every(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)).cast("array<long>"))

    keys = ("curve", "stretch", "part", "query_part")
    candidates = base.withColumn("part", part).withColumn("query_part", every(query_groups))
    queries = (base.where(F.col("vec_id") % query_every == 0)
               .withColumn("stretch", F.explode(F.sequence(
                   F.greatest(F.lit(0), F.col("stretch") - REACH),
                   F.least(F.lit(stretches - 1), F.col("stretch") + REACH))))
               .withColumn("query_part", query_part).withColumn("part", every(groups)))

    def rank(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if asked.empty or found.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": float})
        left, right = np.stack(asked["vector"].to_numpy()), np.stack(found["vector"].to_numpy())
        ids, out = found["vec_id"].to_numpy(), []
        for start in range(0, len(left), 256):
            rough = left[start:start + 256] @ right.T
            for row, query, vector in zip(rough, asked["vec_id"].to_numpy()[start:], left[start:]):
                row[ids == query] = -np.inf
                if len(row) > neighbours:
                    least = np.partition(row, -neighbours)[-neighbours]
                    near = np.flatnonzero(row >= least - 1e-9 * max(1.0, abs(least)))
                else:
                    near = np.arange(len(row))
                near = near[ids[near] != query]
                exact = (right[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:neighbours]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(out)

    met = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    best = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Search the embeddings for the neighbours of every twentieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), query_every=20)
