"""Forecasting jobs up to the feature tables: ingest, validation, panel, features, splits.

Every job reads raw tables from ``root`` and returns a DataFrame. Jobs whose
work includes writing (snapshots, panel versions, the features table, the
quarantine table) write under a fresh run folder in the shared work folder
and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import features as feat
from spendcast.operators import panel as pnl
from spendcast.operators import splits
from spendcast.session import new_run_dir
from spendcast.sources import snapshots
from spendcast.sources.tables import read_raw, read_table, table_path


#: What the indicators of ``build_country_features`` are, for DuckDB.
COUNTRY_INDICATORS_SQL = r"""
WITH kept AS (
    SELECT customer_id, country, CAST(date_trunc('month', coalesce(
        CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END
    )) AS DATE) AS invoice_month
    FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, invoice_month, coalesce(list_sort(list(DISTINCT 'country_' || country) FILTER (
    country > (SELECT min(country) FROM kept WHERE invoice_month IS NOT NULL))), []) AS indicators
FROM kept WHERE invoice_month IS NOT NULL GROUP BY ALL
"""


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The customer-month panel of the raw invoice lines."""
    return pnl.monthly_spend(invoice_lines(spark, root))


def observed(spark: SparkSession, root: str) -> DataFrame:
    return feat.observed_features(panel(spark, root))


def dense(spark: SparkSession, root: str) -> DataFrame:
    return feat.dense_features(panel(spark, root))


def eligibility(spark: SparkSession, root: str) -> DataFrame:
    return splits.eligible_customers(panel(spark, root))


def monthly_spend_with_trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer-month with the previous active month and the 3-month trailing mean."""
    return pnl.with_previous_months(panel(spark, root))


def validate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL count per column of the raw invoice lines."""
    return snapshots.null_counts(read_raw(spark, root, "invoice_lines"))


def quarantine_bad_invoice_dates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Invoice lines with an unparseable or NULL date, written to their own table."""
    out_root = out_root or new_run_dir(spark, "quarantine")
    bad = pnl.quarantine_bad_dates(invoice_lines(spark, root))
    path = f"{out_root}/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_invoice_snapshot(spark: SparkSession, root: str, out_root: str | None = None,
                            run_time: datetime | None = None) -> DataFrame:
    """Validate the raw export and store it unchanged as a new snapshot version."""
    out_root = out_root or new_run_dir(spark, "ingest")
    return snapshots.ingest_snapshot(read_raw(spark, root, "invoice_lines"), out_root,
                                     run_time=run_time, source=table_path(root, "invoice_lines"))


def write_panel_version(lines: DataFrame, out_root: str, source: str,
                        run_time: datetime | None = None) -> tuple[str, dict]:
    """Aggregate ``lines`` to the panel, write it as a new version, append lineage.

    Returns the written path and the counts of dropped lines, which are also stored in ``dropped_lines``.
    """
    spark = lines.sparkSession
    run_time = run_time or datetime.now(timezone.utc)
    drops = Observation()
    watched = lines.observe(
        drops,
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("invoice_ts").isNull()).alias("bad_date"))
    spend = pnl.as_panel(pnl.monthly_sums(watched.where("customer_id is not null and invoice_ts is not null")))
    output = f"{out_root.rstrip('/')}/processed/version={snapshots.version_of(run_time)}"
    rows = snapshots.write_observed(spend, output)
    snapshots.append_manifest(
        snapshots.manifest_row(spark, "preprocess", run_time, source, output, rows, spend.columns),
        f"{out_root.rstrip('/')}/manifest")
    dropped = dict(drops.get)
    spark.createDataFrame([(output, dropped["null_customer"], dropped["bad_date"])],
                          "output string, null_customer long, bad_date long").write.mode("append").parquet(
        f"{out_root.rstrip('/')}/dropped_lines")
    return output, dropped


def preprocess_monthly_panel(spark: SparkSession, root: str, out_root: str | None = None,
                             run_time: datetime | None = None) -> DataFrame:
    """Build the customer-month panel from the newest snapshot and store it as a new version."""
    out_root = out_root or new_run_dir(spark, "preprocess")
    lines = pnl.with_invoice_time(invoice_lines(spark, root))
    path, _ = write_panel_version(lines, out_root, table_path(root, "invoice_lines"), run_time)
    return spark.read.parquet(path)


def build_observed_features(spark: SparkSession, root: str, out_root: str | None = None,
                            run_time: datetime | None = None) -> DataFrame:
    """Observed-month features, overwriting the features table, with a lineage row."""
    out_root = out_root or new_run_dir(spark, "features")
    run_time = run_time or datetime.now(timezone.utc)
    table = observed(spark, root)
    output = f"{out_root.rstrip('/')}/features"
    rows = snapshots.write_observed(table, output, mode="overwrite")
    snapshots.append_manifest(
        snapshots.manifest_row(spark, "features", run_time, table_path(root, "invoice_lines"),
                               output, rows, table.columns),
        f"{out_root.rstrip('/')}/manifest")
    return spark.read.parquet(output)


def country_features(lines: DataFrame, interactions=()) -> DataFrame:
    """Observed-month features with the countries of each month's lines as ``indicators``.

    ``interactions`` names pairs of numeric columns whose products are added.
    """
    usable = pnl.usable_lines(lines)
    panel_rows = pnl.as_panel(pnl.monthly_sums(usable, feat.level_sets("country")))
    return feat.with_indicators(feat.observed_features(panel_rows, interactions=interactions), "country",
                                usable.agg(F.min("country")))


def build_country_features(spark: SparkSession, root: str) -> DataFrame:
    """Customer-month features with country indicators, as input for global models."""
    return country_features(invoice_lines(spark, root))


def point_in_time_customer_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Customer aggregates over earlier months only."""
    return feat.point_in_time_aggregates(panel(spark, root))


def build_dense_features(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled monthly features without each customer's first month."""
    return dense(spark, root)


def customer_label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each dense-feature customer id as text."""
    return feat.label_encoding(dense(spark, root))


def eligible_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active months, dense rows and eligibility flags per customer."""
    return eligibility(spark, root)


def first_eligible_customers(spark: SparkSession, root: str, n: int = splits.BOOSTED_CAP) -> DataFrame:
    """The lowest ``n`` customer ids eligible for a per-customer boosted model."""
    return splits.first_eligible(eligibility(spark, root), n)


def time_split_forest(spark: SparkSession, root: str) -> DataFrame:
    """Time split of observed features for forest-eligible customers."""
    rows = splits.time_split_head(observed(spark, root)).where(F.col("n_rows") >= splits.FOREST_MIN_MONTHS)
    return rows.select("customer_id", "invoice_month", "row_no", "n_rows", "is_test")


def time_split_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Time split of dense features for boosted-eligible customers."""
    rows = splits.time_split_tail(dense(spark, root)).where(F.col("n_rows") >= splits.BOOSTED_MIN_ROWS)
    return rows.select("customer_id", "invoice_month", "row_no", "n_rows", "is_test")


def random_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 20% test labels over the pooled observed feature rows."""
    return splits.random_split(observed(spark, root)).select("customer_id", "invoice_month", "is_test")
