"""Model-store and training-result jobs: listing, merge, registry, summaries, routing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import registry as reg
from spendcast.session import new_run_dir
from spendcast.sources import snapshots
from spendcast.sources.tables import SCHEMAS, read_or_empty, read_table

RESULTS_SCHEMA = SCHEMAS["training_metrics"]


def store_results(batch: DataFrame, store: str) -> DataFrame:
    """Merge a batch of training results into the results store at ``store``.

    Each merge writes a new version; the newest version is the current table.
    Merging the same batch again, or batches in another order, gives the same rows.
    """
    spark = batch.sparkSession
    stored = current_stored_results(spark, store)
    merged = reg.merge_results(stored, batch)
    version = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    merged.write.mode("errorifexists").parquet(f"{store}/version={version}")
    return current_stored_results(spark, store)


def current_stored_results(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType(RESULTS_SCHEMA.fields + [T.StructField("version", T.StringType())])
    versions = read_or_empty(spark, store, schema)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(newest, "version").select(*RESULTS_SCHEMA.fieldNames()[:4])


def current_results(spark: SparkSession, root: str) -> DataFrame:
    return reg.current_results(read_table(spark, root, "training_metrics"))


def merge_training_results(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One current row per customer from the appended training results, kept in a store."""
    out_root = out_root or new_run_dir(spark, "training-results")
    return store_results(read_table(spark, root, "training_metrics"), f"{out_root}/training_results")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a written registry; a missing registry is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no model registry at {path}") from err


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trained and skipped counts over the current training results."""
    return reg.training_summary(current_results(spark, root))


def local_vs_global_summary(spark: SparkSession, root: str, global_mse: float = reg.DEFAULT_GLOBAL_MSE,
                            out_root: str | None = None) -> DataFrame:
    """Per-customer error summary against one global error, also written as JSON."""
    summary = reg.local_vs_global(current_results(spark, root), global_mse)
    summary.write.json(f"{out_root or new_run_dir(spark, 'summary')}/summary")
    return summary


def mse_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per power-of-ten band of model error."""
    return reg.mse_distribution(current_results(spark, root))


def approx_mse_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of per-customer model error."""
    return reg.approx_quantiles(current_results(spark, root))


def latest_snapshot_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest output of each stage in the lineage manifest."""
    return snapshots.latest_versions(read_table(spark, root, "version_manifest"))
