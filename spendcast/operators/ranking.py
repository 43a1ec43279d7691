"""Global positions in sorted order without a single-partition sort.

Rows are range-partitioned on the sort key and numbered in order inside each
range; a range's offset is the number of rows in all earlier ranges. Only one
count per range reaches a single task. The numbered rows are checkpointed, so
the offsets and the rows always describe the same ranges, even when a task is
recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


def global_positions(df: DataFrame, order: str, out: str = "_pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: each row's 0-based position when sorted by ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("bigint")
    numbered = (df.repartitionByRange(n, order)
                .sortWithinPartitions(order)
                .select("*", part.alias("_part"),
                        (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("_local")))
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One row ``median``: the middle value, or the mean of the two middle values; NULL if empty.

    Equal values are counted before anything is sorted, so they never meet in one task. The
    counts per range of values then tell which range holds the middle; only that one is
    numbered.
    """
    spark = df.sparkSession
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_root(spark)
    ranged = (counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "_v")
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_size").over(Window.partitionBy())
    holding = (sizes.select("_part", "_size", before.alias("_before"), F.floor((total - 1) / 2).alias("_low"),
                            F.floor(total / 2).alias("_high"))
               .where("_before <= _high AND _before + _size > _low"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy("_v"))
    placed = ranged.join(F.broadcast(holding), "_part").withColumn("_upto", upto)
    holds = lambda place: F.when((F.col(place) < F.col("_upto")) & (F.col(place) >= F.col("_upto") - F.col("_n")), F.col("_v"))
    return placed.agg(((F.max(holds("_low")) + F.max(holds("_high"))) / 2).alias("median"))
