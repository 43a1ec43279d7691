"""Readers for the raw input tables and small generic writers.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. Readers
return the declared columns only, so column pruning reaches the scan.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                   "unit_price", "customer_id", "country"]

SCHEMAS = {
    "invoice_lines": T.StructType([
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]),
    "expense_ledger": T.StructType([
        T.StructField("expense_date", T.StringType()),
        T.StructField("expense_title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("my_net_cost", T.DecimalType(18, 4)),
        T.StructField("original_cost", T.DecimalType(18, 4)),
    ]),
    "prediction_log": T.StructType([
        T.StructField("log_file", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("features", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("model_used", T.StringType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("avg_target", T.DoubleType()),
        T.StructField("max_target", T.DoubleType()),
        T.StructField("min_target", T.DoubleType()),
        T.StructField("count_records", T.LongType()),
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("rolling_3_mean", T.DoubleType()),
    ]),
    "model_sidecars": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("metadata_json", T.StringType()),
        T.StructField("model_file_exists", T.BooleanType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "training_metrics": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "version_manifest": T.StructType([
        T.StructField("manifest_file", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``, typed as declared in ``SCHEMAS``."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table exactly as stored, every column in stored order."""
    return spark.read.parquet(table_path(root, name))


# A quote inside a field is doubled, and blanks around text belong to it.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files; with no schema the types are inferred. A missing path fails.

    With a schema, each file's columns are found by its own header, in any order, and other
    columns are left out. A column of the schema that a file lacks fails, as does a value
    that does not fit its type. An empty field is NULL, a quoted one empty text.
    """
    if schema is None:
        return spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=True).csv(path)
    # No text equals this mark, so only unquoted empty fields become NULL.
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue=f"null-{uuid.uuid4()}", emptyValue="")
    layouts: dict[tuple[str, ...], list[str]] = {}
    files = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(8) as pool:
        for file, header in zip(files, pool.map(lambda file: tuple(reader.csv(file).columns), files)):
            layouts.setdefault(header, []).append(file)
    parts = []
    for header, named in layouts.items():
        missing = [name for name in schema.fieldNames() if name not in header]
        if missing:
            raise ValueError(f"missing required columns: {', '.join(missing)} in {named[0]}")
        typed = T.StructType([schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType())
                              for name in header])
        parts.append(reader.schema(typed).option("mode", "FAILFAST").csv(named).select(*schema.fieldNames()))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as headed CSV files under ``path``.

    Text may hold line breaks, so one task must read a file from its start; ``rows_per_file`` keeps files small.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str,
                  fmt: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty one with ``schema`` when nothing is stored yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
