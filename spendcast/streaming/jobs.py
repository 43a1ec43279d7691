"""Streaming jobs over arriving invoice lines, prediction log records and scoring requests.

None of the aggregations uses a watermark: the panel, the monitor statistics
and the daily means cover all time, so a late row must still reach its old
key. State therefore holds one entry per key (customer-month, customer, or
day and feature), which grows with customers and days, not with rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import monitor as mon
from spendcast.operators import panel as pnl
from spendcast.operators.features import OBSERVED_FEATURES
from spendcast.session import new_run_dir
from spendcast.sources.tables import SCHEMAS, table_path
from spendcast.streaming import changelog

PANEL_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                             T.StructField("invoice_month", T.DateType()),
                             T.StructField("target", T.DoubleType())])
CHANGES_SCHEMA = T.StructType([*PANEL_SCHEMA, T.StructField("change_no", T.LongType())])
STATS_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                             T.StructField("model_type", T.StringType()),
                             T.StructField("mean_prediction", T.DoubleType()),
                             T.StructField("std_prediction", T.DoubleType()),
                             T.StructField("min_prediction", T.DoubleType()),
                             T.StructField("max_prediction", T.DoubleType()),
                             T.StructField("num_samples", T.LongType())])
FLAG_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()),
                            T.StructField("alert_type", T.StringType()),
                            T.StructField("value", T.DoubleType()),
                            T.StructField("message", T.StringType()),
                            T.StructField("active", T.BooleanType())])
SUMS_SCHEMA = T.StructType([T.StructField("run_day", T.DateType()),
                            T.StructField("feature", T.StringType()),
                            T.StructField("s", T.DoubleType()),
                            T.StructField("n", T.LongType())])
MEANS_SCHEMA = T.StructType([T.StructField("run_day", T.DateType()),
                             T.StructField("feature", T.StringType()),
                             T.StructField("mean", T.DoubleType()),
                             T.StructField("n_values", T.LongType())])
DRIFT_SCHEMA = T.StructType([T.StructField("run_day", T.DateType()),
                             T.StructField("feature", T.StringType()),
                             T.StructField("previous_mean", T.DoubleType()),
                             T.StructField("current_mean", T.DoubleType()),
                             T.StructField("drift_score", T.DoubleType()),
                             T.StructField("status", T.StringType())])
LOG_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                           T.StructField("customer_id", T.LongType()),
                           T.StructField("model_used", T.StringType()),
                           T.StructField("prediction", T.DoubleType()),
                           T.StructField("logged_at", T.TimestampType()),
                           T.StructField("features", T.StringType())])


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Raw table ``name`` under ``root``, one file or a folder of part files, read as a stream."""
    path = table_path(root, name)
    single = all(file.rstrip("/").endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles())
    return file_stream(spark, root if single else path, SCHEMAS[name], f"{name}.parquet" if single else "*", max_files)


def _drain(writer, checkpoint: str):
    """Run until every available input is processed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def monthly_spend_stream(lines: DataFrame, out_root: str, checkpoint: str | None = None,
                         compact_every: int = 100) -> DataFrame:
    """Keep the customer-month panel current from a stream of invoice lines.

    Lines with a bad date go to a quarantine table; lines without a customer
    are dropped as in the batch panel. After every ``compact_every`` batches their
    changes are folded into one table. Returns the current panel.
    """
    spark = lines.sparkSession
    checkpoint = checkpoint or f"{out_root}/checkpoints"
    table = changelog.KeyedTable(spark, f"{out_root}/panel", T.StructType([*PANEL_SCHEMA, T.StructField("batch_id", T.LongType())]),
                                 pnl.PANEL_KEY, "batch_id")

    def sink(df: DataFrame, batch_id: int) -> None:
        table.add(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{batch_id:012d}")
        if batch_id % compact_every == compact_every - 1:
            table.compact()

    _drain(pnl.monthly_spend(lines).writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/panel")
    _drain(pnl.quarantine_bad_dates(lines).writeStream.format("parquet")
           .option("path", f"{out_root}/quarantine"), f"{checkpoint}/quarantine")
    return table.current().drop("batch_id")


def monitor_stream(log: DataFrame, out_root: str, checkpoint: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep per-customer prediction statistics and alerts current; returns (stats, alerts)."""
    spark = log.sparkSession
    checkpoint = checkpoint or f"{out_root}/checkpoints"
    stats_path, flags_path = f"{out_root}/stats_changes", f"{out_root}/alert_changes"

    def sink(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(df, batch_id, stats_path)
        changed = changelog.read_batch(spark, stats_path, batch_id, df)
        changelog.write_batch(mon.alert_candidates(changed), batch_id, flags_path)

    _drain(mon.prediction_stats(log).writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/stats")
    stats = changelog.current(spark, stats_path, STATS_SCHEMA, ["customer_id"])
    flags = changelog.current(spark, flags_path, FLAG_SCHEMA, ["customer_id", "alert_type"])
    return stats, flags.where("active").drop("active")


def drift_stream(log: DataFrame, out_root: str, checkpoint: str | None = None,
                 threshold: float = mon.DRIFT_THRESHOLD) -> DataFrame:
    """Keep the daily drift report current; late rows revise their day and every later day.

    State is one (sum, count) per day and column. After each batch the small
    per-day table gives the cumulative means (the baseline store) and the
    report, both rewritten for the batch.
    """
    spark = log.sparkSession
    checkpoint = checkpoint or f"{out_root}/checkpoints"
    sums_path, means_path, drift_path = (f"{out_root}/day_sums", f"{out_root}/day_means",
                                         f"{out_root}/drift_reports")
    def sink(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(df, batch_id, sums_path)
        day_sums = changelog.current(spark, sums_path, SUMS_SCHEMA, ["run_day", "feature"])
        changelog.write_batch(mon.means_from_sums(day_sums), batch_id, means_path)
        means = changelog.latest_batch(spark, means_path, MEANS_SCHEMA)
        changelog.write_batch(mon.drift_from_daily_means(means, threshold), batch_id, drift_path)

    _drain(mon.daily_sums(log).writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/sums")
    return changelog.latest_batch(spark, drift_path, DRIFT_SCHEMA)


def score_stream(requests: DataFrame, local_models: DataFrame, global_model, out_root: str,
                 checkpoint: str | None = None) -> DataFrame:
    """Score arriving requests with their routed models and log each exactly once."""
    from spendcast.plans.models import score_requests

    spark = requests.sparkSession
    checkpoint = checkpoint or f"{out_root}/checkpoints"
    log_path, staging = f"{out_root}/prediction_log", f"{out_root}/arrived_requests"
    feats = F.to_json(F.create_map(*[x for c in OBSERVED_FEATURES for x in (F.lit(c), F.col(c).cast("double"))]))

    def sink(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(df, batch_id, staging)
        arrived = changelog.read_batch(spark, staging, batch_id, df)
        scored = score_requests(arrived, local_models, global_model, datetime.now(timezone.utc))
        changelog.write_batch(scored.select("request_id", "customer_id", "model_used", "prediction", "logged_at",
                                            feats.alias("features")), batch_id, log_path)

    _drain(requests.writeStream.foreachBatch(sink), f"{checkpoint}/score")
    return changelog.current(spark, log_path, LOG_SCHEMA, ["request_id"])


def compact_stream_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fold all changes of the streamed spend panel into its current table: the latest change per customer and month."""
    out_root = out_root or new_run_dir(spark, "panel-compaction")
    table = changelog.KeyedTable(spark, f"{out_root}/panel", CHANGES_SCHEMA, pnl.PANEL_KEY, "change_no")
    table.add(spark.read.parquet(table_path(root, "panel_changes")), "panel-changes")
    return table.compact()


def stream_monthly_spend(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The customer-month panel kept current from invoice lines read as a stream."""
    out_root = out_root or new_run_dir(spark, "stream-panel")
    return monthly_spend_stream(table_stream(spark, root, "invoice_lines"), out_root)


def stream_monitor_predictions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-customer prediction statistics kept current from the log read as a stream."""
    out_root = out_root or new_run_dir(spark, "stream-monitor")
    return monitor_stream(table_stream(spark, root, "prediction_log"), out_root)[0]


def stream_daily_feature_drift(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The daily drift report kept current from the log read as a stream."""
    out_root = out_root or new_run_dir(spark, "stream-drift")
    return drift_stream(table_stream(spark, root, "prediction_log"), out_root)


def stream_score_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Requests scored as they arrive, each logged exactly once."""
    from spendcast.operators import features as feat
    from spendcast.plans.forecasting import panel
    from spendcast.plans.models import fit_global_forest, fit_local_forests, materialise

    out_root = out_root or new_run_dir(spark, "stream-score")
    features = materialise(feat.observed_features(panel(spark, root)), f"{out_root}/features")
    global_model, _ = fit_global_forest(features, out_root)
    local = fit_local_forests(features, out_root)
    log = score_stream(table_stream(spark, root, "score_requests"), local, global_model, out_root)
    return log.select("request_id", "customer_id", "model_used", "prediction", "logged_at")
