"""Monitoring jobs over the prediction log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import monitor as mon
from spendcast.operators import panel as pnl
from spendcast.operators.registry import current_results
from spendcast.session import new_run_dir
from spendcast.sources.tables import SCHEMAS, read_or_empty, read_table, table_path

MEANS_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                             T.StructField("mean", T.DoubleType()),
                             T.StructField("n_values", T.LongType()),
                             T.StructField("run_at", T.TimestampType()),
                             T.StructField("run_id", T.StringType())])


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def parse_prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """The log with one numeric column per feature key."""
    return mon.flatten_features(prediction_log(spark, root))


def prediction_log_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric field of the log."""
    return mon.feature_means(prediction_log(spark, root))


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Write the alert lines as text, if there are any."""
    if not alerts.isEmpty():
        alerts.select("message").write.mode("overwrite").text(path)


def prediction_alerts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Volatility and implausible-mean alerts per customer; their lines also go to a text file."""
    alerts = mon.prediction_alerts(mon.prediction_stats(prediction_log(spark, root)))
    write_alerts(alerts, f"{out_root or new_run_dir(spark, 'alerts')}/alerts")
    return alerts


def daily_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily replay of the drift check."""
    return mon.daily_drift(prediction_log(spark, root))


def daily_monitor_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Daily replay of the per-customer statistics, stored by run day (reruns replace their day)."""
    out_root = out_root or new_run_dir(spark, "history")
    path = f"{out_root}/history"
    (mon.daily_history(prediction_log(spark, root)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(path))
    stored = spark.read.parquet(path)
    return stored.select("run_day", *mon.STATS_COLUMNS)


def actual_spend(spark: SparkSession, root: str) -> DataFrame:
    """The panel of both years' invoice lines."""
    lines = read_table(spark, root, "invoice_lines").unionByName(
        spark.read.schema(SCHEMAS["invoice_lines"]).parquet(table_path(root, "invoice_lines_2025")))
    return pnl.monthly_spend(lines)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of logged predictions against actual monthly spend, per daily run."""
    parsed = mon.flatten_features(prediction_log(spark, root), ["month"])
    return mon.accuracy_by_run(parsed, actual_spend(spark, root))


def degraded_model_alerts(spark: SparkSession, root: str, out_root: str | None = None,
                          limit: float = mon.DRIFT_THRESHOLD) -> DataFrame:
    """Live against training error of every customer's own model; a text file gets a line per degraded one."""
    parsed = mon.flatten_features(prediction_log(spark, root), ["month"])
    current = current_results(read_table(spark, root, "training_metrics"))
    found = mon.degraded_models(mon.with_actual_spend(parsed, actual_spend(spark, root)), current, limit)
    path = f"{out_root or new_run_dir(spark, 'degraded-models')}"
    found.write.mode("errorifexists").parquet(f"{path}/model_errors")
    found = spark.read.parquet(f"{path}/model_errors")
    message = F.format_string("customer %d: live error %.2f exceeds training error %.2f by more than %.0f%%", "customer_id",
                              "live_mse", "trained_mse", F.lit(100 * limit))
    write_alerts(found.where("degraded").select(message.alias("message")), f"{path}/alerts")
    return found


@dataclass
class MonitorResult:
    stats: DataFrame
    drift: DataFrame
    alerts: DataFrame
    means: DataFrame


def monitor_run(log: DataFrame, out_root: str, run_id: str | None = None,
                threshold: float = mon.DRIFT_THRESHOLD) -> MonitorResult | None:
    """One monitoring run: statistics to history, drift against the previous baseline,
    alerts, and this run's means as the next baseline. An empty log does nothing."""
    spark = log.sparkSession
    if log.isEmpty():
        return None
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    base_path = f"{out_root}/baseline"
    stored = read_or_empty(spark, base_path, MEANS_SCHEMA)
    # A repeated run keeps its place in time.
    run_at = stored.where(F.col("run_id") == run_id).agg(F.min("run_at")).first()[0] or datetime.now(timezone.utc)
    means = mon.feature_means(log).withColumn("run_at", F.lit(run_at)).withColumn("run_id", F.lit(run_id))
    earlier = stored.where((F.col("run_at") < F.lit(run_at)) & (F.col("run_id") != run_id))
    baseline = earlier.join(earlier.agg(F.max("run_at").alias("run_at")), "run_at")
    means.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(base_path)
    current = spark.read.parquet(base_path).where(F.col("run_id") == run_id)
    drift = mon.detect_drift(current, baseline, threshold).withColumn("run_id", F.lit(run_id))
    if not drift.isEmpty():
        drift.coalesce(1).write.mode("overwrite").json(f"{out_root}/drift/run_id={run_id}")
    stats = mon.prediction_stats(log).withColumn("run_id", F.lit(run_id))
    hist = f"{out_root}/history"
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(hist)
    stats = spark.read.parquet(hist).where(F.col("run_id") == run_id).select(*mon.STATS_COLUMNS)
    alerts = mon.prediction_alerts(stats)
    write_alerts(alerts, f"{out_root}/alerts/run_id={run_id}")
    return MonitorResult(stats, drift, alerts, current)


def monitor_prediction_log(spark: SparkSession, root: str, out_root: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """A monitoring run over the whole log; returns the per-customer statistics."""
    out_root = out_root or new_run_dir(spark, "monitor")
    result = monitor_run(prediction_log(spark, root), out_root, run_id)
    if result is None:
        return spark.createDataFrame([], mon.prediction_stats(prediction_log(spark, root)).schema)
    return result.stats
