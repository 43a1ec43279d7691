"""Keyed tables kept as append-only changelogs partitioned by micro-batch id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.files import remove_own
from spendcast.sources.tables import read_or_empty


def write_batch(changes: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows; writing the same batch again replaces it."""
    (changes.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batch(spark: SparkSession, path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """The rows stored for one batch; empty (with ``like``'s columns) when it stored none."""
    return read_or_empty(spark, f"{path}/batch_id={int(batch_id)}", like.schema)


def current(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key over all stored batches (empty when nothing is stored)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = read_or_empty(spark, path, full)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def latest_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest stored batch (for outputs rewritten whole each batch)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = read_or_empty(spark, path, full)
    newest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, "batch_id").select(*schema.fieldNames())


COMMITS = "number long, table string, batches array<string>"


class KeyedTable:
    """A keyed table fed by batches of changes, which compaction folds into one plain table.

    ``order`` names the column whose greatest value makes a change the current one. Each
    compaction writes a new table folder and then one commit row that names the table and
    the batches in it, so readers switch from the old files to the new ones at once. A run
    stopped before its commit leaves only a folder nobody reads; the next run starts over.
    Folded batches and replaced tables are removed after the commit if this object wrote
    them; those of earlier runs stay for the store's owner to delete, and are never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: str):
        self.spark, self.path, self.schema, self.keys, self.order = spark, path.rstrip("/"), schema, keys, order
        self.written: set[str] = set()

    def _batch_path(self, name: str) -> str:
        return f"{self.path}/batches/batch={name}"

    def add(self, changes: DataFrame, name: str) -> None:
        """Store one batch; storing the same batch again replaces it until it is folded in."""
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._batch_path(name))
        self.written.add(self._batch_path(name))

    def _commit(self):
        commits = read_or_empty(self.spark, f"{self.path}/commits", COMMITS)
        return commits.orderBy(F.desc("number")).first()

    def _batches(self, commit) -> tuple[list[str], list[str]]:
        """Names of the stored batches: those not folded in yet, and those that are."""
        stored = read_or_empty(self.spark, f"{self.path}/batches",
                               T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())]))
        names = {row["batch"] for row in stored.select("batch").distinct().collect()}
        folded = names.intersection(commit["batches"] if commit else [])
        return sorted(names - folded), sorted(folded)

    def _newest(self, commit, batches: list[str]) -> DataFrame:
        paths = [self._batch_path(name) for name in batches] + ([commit["table"]] if commit else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.order).alias("_r"))
        return newest.select(*[F.col(f"_r.{n}").alias(n) if n in values else F.col(n) for n in self.schema.fieldNames()])

    def current(self) -> DataFrame:
        """The newest row of every key, over the compacted table and all batches since."""
        commit = self._commit()
        return self._newest(commit, self._batches(commit)[0])

    def compact(self) -> DataFrame:
        """Fold all batches into a new table and return it."""
        commit = self._commit()
        batches, folded = self._batches(commit)
        if not batches:
            return self._newest(commit, [])
        table = f"{self.path}/tables/{uuid.uuid4().hex}"
        self._newest(commit, batches).write.parquet(table)
        self.written.add(table)
        number = commit["number"] + 1 if commit else 1
        self.spark.createDataFrame([(number, table, [*folded, *batches])], COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.path}/commits")
        for old in [*map(self._batch_path, batches), *([commit["table"]] if commit else [])]:
            if old in self.written:
                remove_own(self.spark, old)
                self.written.remove(old)
        return self.spark.read.schema(self.schema).parquet(table)
