"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import new_run_dir
from spendcast.sources.files import remove_own

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``: one file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that are needed only inside the ``with`` block and deleted after it."""
    folder = new_run_dir(spark, name)
    try:
        yield folder
    finally:
        remove_own(spark, folder)


def stored(df: DataFrame, name: str, within: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor never sends the job back to the beginning. The shuffle files behind it are
    deleted as soon as it is written. ``within`` is a folder of ``passing_tables``.
    """
    spark = df.sparkSession
    path = f"{within}/{name}" if within else new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def documents_of(df: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null read as empty) of a documents table."""
    return df.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def map_documents(docs: DataFrame, function: Callable, schema: str, key: str = "doc_id") -> DataFrame:
    """``docs.mapInPandas`` for functions that copy the id in ``key`` as the first output column.

    Pandas turns whole numbers beside a null into floats, which changes large ones, so ids
    travel as text. ``schema`` lists the columns after it.
    """
    kept = docs.withColumn(key, F.col(key).cast("string"))
    return kept.mapInPandas(function, f"{key} string, {schema}").withColumn(key, F.col(key).cast("long"))
