"""Erasing customers who ask for it: from the tables, their stored versions, logs and saved models.

Nothing is deleted in place. Every table and store is written anew without the customers,
so a run that stops midway is simply repeated; the new copy then takes the old one's place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.ids import folder_customer_id
from spendcast.sources.files import copy_files, data_folders
from spendcast.sources.tables import read_raw

#: The input tables that hold rows of customers.
CUSTOMER_TABLES = ["invoice_lines", "invoice_lines_2025", "prediction_log", "score_requests", "model_sidecars",
                   "training_metrics", "panel_changes"]


def owner(rows: DataFrame) -> Column | None:
    """Whose a row is: its ``customer_id``, else the customer its model folder names; None if the table has neither."""
    if "customer_id" in rows.columns:
        return rows["customer_id"].cast("long")
    return folder_customer_id(rows["folder"]) if "folder" in rows.columns else None


def listed(requests: DataFrame) -> DataFrame:
    """The distinct customers of ``requests``, by a name that no table has."""
    return requests.select(F.col("customer_id").cast("long").alias("_erased")).where("_erased is not null").distinct()


def without_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` but for those of the customers in ``requests``; rows of nobody stay, and so do repeated ones."""
    ids = listed(requests)
    return rows.join(ids, owner(rows) == ids["_erased"], "left_anti")


def erasure_counts(rows: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """One row: how many rows table ``name`` has, how many go, and of how many customers."""
    per_customer = rows.groupBy(owner(rows).alias("_owner")).agg(F.count(F.lit(1)).alias("n"))
    ids = listed(requests)
    gone = F.col("_erased").isNotNull()
    return per_customer.join(ids, F.col("_owner") == ids["_erased"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.when(gone, F.col("n"))), F.lit(0)).alias("rows_erased"),
        F.count_if(gone).alias("customers_erased")).select(F.lit(name).alias("table_name"), "*")


def erase_from_store(spark: SparkSession, store: str, requests: DataFrame, target: str) -> None:
    """Write a stored folder anew at ``target`` without the customers in ``requests``.

    The folder may hold any number of tables and versions: snapshots, panels, logs, model
    stores. Parquet data with customers is filtered version by version, which also removes
    their saved models; all other files are copied as they are.
    """
    for folder in data_folders(spark, store):
        source = f"{store}/{folder}".rstrip("/")
        data = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source).select("path")
        rows = None if data.isEmpty() else spark.read.parquet(source)
        if rows is None or owner(rows) is None:
            copy_files(spark, source, f"{target}/{folder}")
        else:
            without_customers(rows, requests).write.mode("overwrite").parquet(f"{target}/{folder}".rstrip("/"))


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, out_root: str, stores: dict[str, str] | None = None
                    ) -> DataFrame:
    """Write every customer table, and each of the named ``stores``, without the customers in ``requests``.

    The tables go to ``<out_root>/tables``, a store to ``<out_root>/stores/<name>``. Returns
    one row per table with what was erased.
    """
    counts = []
    for name in CUSTOMER_TABLES:
        rows = read_raw(spark, root, name)
        without_customers(rows, requests).write.mode("overwrite").parquet(f"{out_root}/tables/{name}.parquet")
        counts.append(erasure_counts(rows, requests, name))
    for name, store in (stores or {}).items():
        erase_from_store(spark, store, requests, f"{out_root}/stores/{name}")
    reduce(DataFrame.union, counts).write.mode("overwrite").parquet(f"{out_root}/report")
    return spark.read.parquet(f"{out_root}/report")
