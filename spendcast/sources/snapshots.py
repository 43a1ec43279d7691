"""Versioned snapshots and the lineage manifest.

Each stage writes its output under a new version folder and appends one
manifest row: stage, time, source, output, row count and columns. Row counts
come from an ``Observation`` on the write itself, so no second scan is made.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.dates import invoice_time
from spendcast.sources.files import exists, publish, remove_own
from spendcast.sources.tables import INVOICE_COLUMNS, SCHEMAS, read_or_empty, scan_csv

MANIFEST_SCHEMA = SCHEMAS["version_manifest"]


class ValidationError(ValueError):
    """The input cannot be used: a required column is missing or it has no rows."""


def version_of(run_time: datetime) -> str:
    return run_time.strftime("%Y%m%d_%H%M%S")


def validate_table(df: DataFrame, required=INVOICE_COLUMNS) -> None:
    """Fail with a message naming missing required columns, or an empty input."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise ValidationError("input has no rows")


def null_counts(df: DataFrame, required=INVOICE_COLUMNS) -> DataFrame:
    """One row per column: ``column_name, row_count, null_count`` (one scan)."""
    validate_table(df, required)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(df.columns))
    return wide.select(
        F.expr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)"),
        F.col("__rows").alias("row_count"),
    ).select("column_name", "row_count", F.col("null_count").cast("bigint"))


def write_observed(df: DataFrame, path: str, mode: str = "errorifexists",
                   partition_by=None, fmt: str = "parquet") -> int:
    """Write ``df`` and return the number of rows written, counted during the write."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def manifest_row(spark: SparkSession, stage: str, created_at: datetime, source: str, output: str,
                 row_count: int, columns: list[str]) -> DataFrame:
    name = f"{stage}_{version_of(created_at)}.json"
    return spark.createDataFrame(
        [(name, stage, created_at, source, output, row_count, list(columns))], MANIFEST_SCHEMA)


def append_manifest(row: DataFrame, manifest_path: str) -> None:
    row.write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return read_or_empty(spark, manifest_path, MANIFEST_SCHEMA)


def ingest_snapshot(df: DataFrame, root: str, run_time: datetime | None = None,
                    source: str = "", required=INVOICE_COLUMNS) -> DataFrame:
    """Store ``df`` unchanged as snapshot version ``run_time`` and record lineage.

    Fails, writing nothing, on a missing required column or an empty input;
    writing an existing version fails instead of overwriting it. Returns the
    row ``stage, version, created_at, row_count, columns``.
    """
    spark = df.sparkSession
    run_time = run_time or datetime.now(timezone.utc)
    validate_table(df, required)
    version = version_of(run_time)
    output = f"{root.rstrip('/')}/raw/version={version}"
    rows = write_observed(df, output, mode="errorifexists")
    append_manifest(manifest_row(spark, "ingest", run_time, source, output, rows, df.columns),
                    f"{root.rstrip('/')}/manifest")
    schema = T.StructType([
        T.StructField("stage", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("created_at", T.TimestampType()), T.StructField("row_count", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ])
    return spark.createDataFrame([("ingest", version, run_time, rows, list(df.columns))], schema)


def ingest_csv(spark: SparkSession, path: str, root: str, schema: T.StructType, run_time: datetime | None = None,
               strict_dates: str | None = None) -> DataFrame:
    """Store headed CSV files as a typed snapshot version and record lineage; returns the stored rows.

    The rows are written aside first. Only when every file has been read whole does the
    snapshot get its version, so a missing file or column, a value of the wrong type or an
    export without records fails and stores nothing. ``strict_dates`` names a column of
    invoice times; text there that is no time, or NULL, then fails the run as well.
    """
    run_time = run_time or datetime.now(timezone.utc)
    rows = scan_csv(spark, path, schema)
    output = f"{root.rstrip('/')}/raw/version={version_of(run_time)}"
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    staged = f"{root.rstrip('/')}/staged/{uuid.uuid4().hex}"
    seen = Observation()
    bad = invoice_time(strict_dates).isNull() if strict_dates else F.lit(False)
    try:
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad")).write.parquet(staged)
        if not seen.get["rows"]:
            raise ValidationError("input has no rows")
        if seen.get["bad"]:
            raise ValidationError(f"{seen.get['bad']} rows have no usable {strict_dates}")
        publish(spark, staged, output)
    except Exception:
        remove_own(spark, staged)
        raise
    append_manifest(manifest_row(spark, "ingest", run_time, path, output, seen.get["rows"], schema.fieldNames()),
                    f"{root.rstrip('/')}/manifest")
    return spark.read.schema(schema).parquet(output)


def latest_versions(manifest: DataFrame, stage: str | None = None) -> DataFrame:
    """Per stage, the newest manifest row: greatest created_at, then output, then file name.

    Asking for a stage the manifest does not hold is an error.
    """
    order = F.struct("created_at", "output", "manifest_file")
    best = (manifest.groupBy("stage")
            .agg(F.max_by(F.struct("output", "created_at", "row_count", "columns"), order).alias("b"))
            .select("stage", "b.output", "b.created_at", "b.row_count", "b.columns"))
    if stage is not None:
        best = best.where(F.col("stage") == F.lit(stage))
        if best.isEmpty():
            raise ValidationError(f"no manifest rows for stage {stage!r}")
    return best


def latest_output(manifest: DataFrame, stage: str) -> str:
    """Path of the newest output of ``stage`` (one row reaches the driver)."""
    return latest_versions(manifest, stage).first()["output"]
