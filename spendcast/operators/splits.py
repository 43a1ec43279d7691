"""Eligibility, customer caps and train/test splits.

Time splits are per-customer windows (a customer's rows are its months).
The random split is a hash of (seed, customer, month), so a row's label never
depends on partitioning, row order or the other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOREST_MIN_MONTHS = 10
BOOSTED_MIN_ROWS = 12
BOOSTED_CAP = 100


def eligible_customers(panel: DataFrame, forest_min: int = FOREST_MIN_MONTHS,
                       boosted_min: int = BOOSTED_MIN_ROWS) -> DataFrame:
    """Active months, gap-filled feature rows and both eligibility flags per panel customer.

    The gap-filled features have one row for each calendar month after the first, up to the last.
    """
    span = F.months_between(F.max("invoice_month"), F.min("invoice_month")).cast("bigint")
    return (panel.groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_months"), span.alias("dense_rows"))
            .withColumn("eligible_forest", F.col("active_months") >= forest_min)
            .withColumn("eligible_boosted", F.col("dense_rows") >= boosted_min))


def first_eligible(eligible: DataFrame, n: int = BOOSTED_CAP, flag: str = "eligible_boosted") -> DataFrame:
    """The ``n`` lowest eligible customer ids with their 1-based rank.

    A top-n report: Spark keeps only n rows per task before the final merge.
    """
    return chosen_customers(eligible, n, flag).select(
        "customer_id", F.row_number().over(Window.orderBy("customer_id")).cast("int").alias("rank"))


def chosen_customers(eligible: DataFrame, n: int | None = BOOSTED_CAP, flag: str = "eligible_boosted") -> DataFrame:
    """The ids of the ``n`` lowest eligible customers, or of all eligible ones for None."""
    ids = eligible.where(F.col(flag)).select("customer_id")
    return ids if n is None else ids.orderBy("customer_id").limit(n)


def time_split_head(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """First ``floor(train_share * n)`` rows of each customer train, the rest test."""
    w = Window.partitionBy("customer_id").orderBy("invoice_month")
    n = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    tenths = int(round(train_share * 10))
    out = features.select("*", F.row_number().over(w).cast("int").alias("row_no"),
                          n.alias("n_rows"))
    return out.withColumn("is_test", F.col("row_no") > F.floor(F.col("n_rows") * tenths / 10))


def time_split_tail(features: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Last ``max(1, floor(test_share * n))`` rows of each customer test."""
    w = Window.partitionBy("customer_id").orderBy("invoice_month")
    n = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    tenths = int(round(test_share * 10))
    out = features.select("*", F.row_number().over(w).cast("int").alias("row_no"),
                          n.alias("n_rows"))
    n_test = F.greatest(F.lit(1), F.floor(F.col("n_rows") * tenths / 10))
    return out.withColumn("is_test", F.col("row_no") > F.col("n_rows") - n_test)


def holdout_threshold(test_share: float) -> str:
    """Hex threshold: a row is test when its 8-hex-digit hash sorts below it."""
    return format(int(test_share * 2 ** 32), "08x")


def random_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
                 keys=("customer_id", "invoice_month")) -> DataFrame:
    """Add ``is_test``: about ``test_share`` of rows, fixed by (seed, keys) alone."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return df.withColumn("is_test", F.substring(F.md5(text), 1, 8) < F.lit(holdout_threshold(test_share)))
