"""Token counts kept in a cache keyed by content digest and tokenizer version.

A text is encoded once ever: documents are joined by digest to the stored counts,
and only distinct texts without one are encoded and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.pieces import PieceEncoder, model_bytes
from spendcast.llm.tables import documents_of, read_table, stored
from spendcast.session import new_run_dir, ship_package

TOKEN_LIMIT = 4096
CACHE_SCHEMA = "version string, digest string, n_tokens long"


def cached_token_counts(docs: DataFrame, model: bytes, cache_dir: str) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id, n_bytes, n_tokens``.

    ``cache_dir`` holds the counts of earlier runs and gets the new ones; it may be new.
    The tokenizer's version is the digest of its model file. Content is normalised only
    by reading null as empty, since any other change could change the count. A digest
    stored twice (by two runs at once) counts once. Repeated rows give repeated results;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = hashlib.sha256(model).hexdigest()
    keyed = documents_of(docs).withColumn("digest", F.sha2("text", 256))
    digests = stored(keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")),
                     "token-digests")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def known() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("version") == version)
                .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    misses = (digests.groupBy("digest").agg(F.min("doc_id").alias("miss_id"))
              .join(known().select("digest"), "digest", "left_anti")
              .withColumnRenamed("digest", "miss"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for batch in batches:
            counts = [len(encoder.encode(text)) for text in batch["text"]]
            yield pd.DataFrame({"version": version, "digest": batch["digest"].array, "n_tokens": counts})

    chosen = keyed.join(misses, F.col("doc_id").eqNullSafe(F.col("miss_id")) & (F.col("digest") == F.col("miss")),
                        "left_semi")
    chosen.select("digest", "text").mapInPandas(encode, CACHE_SCHEMA).dropDuplicates(["digest"]).write.mode("append").parquet(cache_dir)
    counts = stored(known(), "token-counts")
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    Without ``cache_dir`` the run starts a new cache in the shared folder.
    """
    counts = cached_token_counts(read_table(spark, root, "documents"), model_bytes(),
                                 cache_dir or new_run_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
