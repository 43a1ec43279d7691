"""Feature tables built from the customer-month panel.

Two presets exist. *Observed* features keep only active months, so a lag is
the previous active month, and every missing value becomes 0. *Dense*
features fill each customer's span with zero months, so a lag is a calendar
month, and each customer's first month is dropped. All windows are
partitioned by customer; one customer's rows are its months, so no window
partition grows with the number of invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import calendar_features
from spendcast.operators.ranking import global_positions

OBSERVED_FEATURES = ["day_of_week", "week_of_year", "month", "avg_target", "max_target",
                     "min_target", "count_records", "lag_1", "rolling_3_mean"]
DENSE_FEATURES = ["lag_1", "lag_2", "lag_3", "roll_mean_3", "roll_mean_6", "month"]
BOOSTED_GLOBAL_FEATURES = DENSE_FEATURES + ["cust_enc"]


def _w(key: str = "customer_id", order: str = "invoice_month"):
    return Window.partitionBy(key).orderBy(order)


def customer_aggregates(panel: DataFrame, key: str = "customer_id", target: str = "target",
                        point_in_time: bool = False) -> list:
    """``avg_target``, ``max_target``, ``min_target``, ``count_records`` per customer.

    By default over all the customer's months, this one and later ones
    included. With ``point_in_time`` only over earlier months.
    """
    if point_in_time:
        w = _w(key).rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(key)
    return [F.avg(target).over(w).alias("avg_target"),
            F.max(target).over(w).alias("max_target"),
            F.min(target).over(w).alias("min_target"),
            F.count(target).over(w).alias("count_records")]


def point_in_time_aggregates(panel: DataFrame) -> DataFrame:
    """Customer aggregates over strictly earlier months only (no look-ahead)."""
    a = customer_aggregates(panel, point_in_time=True)
    return panel.select("customer_id", "invoice_month",
                        a[0].alias("avg_prior"), a[1].alias("max_prior"),
                        a[2].alias("min_prior"), a[3].alias("count_prior"))


def interaction_features(df: DataFrame, pairs) -> DataFrame:
    """Add ``<a>_x_<b>`` = a * b for each pair whose two columns both exist."""
    out = df
    for a, b in pairs:
        if a in df.columns and b in df.columns:
            out = out.withColumn(f"{a}_x_{b}", F.col(a) * F.col(b))
    return out


def level_sets(col: str) -> F.Column:
    """Aggregate: the distinct non-NULL texts of ``col``, under its own name."""
    return F.collect_set(col).alias(col)


def with_indicators(df: DataFrame, col: str, baseline: DataFrame, out: str = "indicators") -> DataFrame:
    """Replace the level sets in ``col`` by the list ``out`` of ``<col>_<level>``, in code point order.

    The list is the sparse form of one 0/1 column per level, so the number of levels has no
    limit; ``CountVectorizer`` turns it into a vector. ``baseline`` holds one row with the
    level that gets no indicator, the first of all.
    """
    levels = F.array_sort(F.array_remove(F.col(col), F.col("_baseline")))
    named = F.transform(F.coalesce(levels, F.col(col)), lambda level: F.concat(F.lit(f"{col}_"), level))
    return (df.crossJoin(F.broadcast(baseline.toDF("_baseline"))).withColumn(out, named).drop(col, "_baseline"))


def observed_features(panel: DataFrame, fill: float | None = 0.0,
                      interactions=()) -> DataFrame:
    """The observed-month feature table.

    Calendar features of the month, customer aggregates over all its months,
    ``lag_1`` (previous active month) and ``rolling_3_mean`` (mean of the three
    previous active months, only when three exist); then NULL features are
    set to ``fill``. Other columns of ``panel`` follow; then the products of the pairs of
    columns in ``interactions``.
    """
    w = _w()
    frame = w.rowsBetween(-3, -1)
    out = panel.select(
        "customer_id", "invoice_month", "target",
        *calendar_features("invoice_month"),
        *customer_aggregates(panel),
        F.lag("target", 1).over(w).alias("lag_1"),
        F.when(F.count("target").over(frame) == 3, F.avg("target").over(frame)).alias("rolling_3_mean"),
        *[F.col(c) for c in panel.columns if c not in ("customer_id", "invoice_month", "target")],
    )
    out = interaction_features(out, interactions)
    if fill is not None:
        out = out.fillna(fill)
    return out


def densify_months(panel: DataFrame) -> DataFrame:
    """Every calendar month from each customer's first to last month; added months have target 0.

    Each month also yields the gap up to the customer's next one, so the panel is read once.
    """
    gap_end = F.coalesce(F.add_months(F.lead("invoice_month").over(_w()), -1), "invoice_month")
    spans = panel.select("customer_id", F.col("invoice_month").alias("_active"), "target", gap_end.alias("_until"),
                         F.min("invoice_month").over(Window.partitionBy("customer_id")).alias("first_month"))
    filled = spans.withColumn("invoice_month", F.explode(F.sequence("_active", "_until", F.expr("INTERVAL 1 MONTH"))))
    target = F.when(F.col("invoice_month") == F.col("_active"), F.col("target"))
    return filled.select("customer_id", "invoice_month", "first_month", F.coalesce(target, F.lit(0.0)).alias("target"))


def dense_features(panel: DataFrame, lags=(1, 2, 3), windows=(3, 6)) -> DataFrame:
    """The gap-filled feature table, without each customer's first month.

    ``lag_k`` is the target k calendar months earlier (NULL before the span);
    ``roll_mean_n`` the mean of up to n preceding months of the span.
    """
    dense = densify_months(panel)
    w = _w()
    cols = [F.lag("target", k).over(w).alias(f"lag_{k}") for k in lags]
    cols += [F.avg("target").over(w.rowsBetween(-n, -1)).alias(f"roll_mean_{n}") for n in windows]
    return (dense.select("customer_id", "invoice_month", "first_month", "target", *cols,
                         F.month("invoice_month").cast("int").alias("month"))
            .where(F.col("invoice_month") > F.col("first_month"))
            .drop("first_month"))


def rank_as_text(keys: DataFrame, key: str = "customer_id", out: str = "cust_enc",
                 partitions: int | None = None) -> DataFrame:
    """0-based rank of each distinct key when keys are compared as decimal text."""
    distinct = keys.select(F.col(key), F.col(key).cast("string").alias("_text")).distinct()
    ranked = global_positions(distinct, "_text", out, partitions)
    return ranked.select(F.col(key), F.col(out).cast("bigint"))


def label_encoding(dense: DataFrame) -> DataFrame:
    """``cust_enc`` for each customer of the dense features."""
    return rank_as_text(dense.select("customer_id").distinct())
