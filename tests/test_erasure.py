"""Erasing customers: what stays, stored versions and models, and repeated or split requests."""

from __future__ import annotations

from collections import Counter

import pytest
from spendcast.plans import erasure, forecasting, retraining
from spendcast.sources.tables import read_table


def rows_of(df):
    return Counter(map(repr, df.collect()))


def requests(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_stored_versions_and_models_go_too(spark, sf001, scratch):
    forecasting.ingest_invoice_snapshot(spark, sf001, f"{scratch}/old/snapshots")
    store = retraining.ModelStore(spark, f"{scratch}/old/models")
    store.add_export(read_table(spark, sf001, "invoice_lines"), "until-2024")
    gone = store.models().orderBy("customer_id").first().customer_id
    for _ in range(2):
        erasure.erase_from_store(spark, f"{scratch}/old", requests(spark, [gone]), f"{scratch}/new")
        left = retraining.ModelStore(spark, f"{scratch}/new/models")
        assert rows_of(left.models()) == rows_of(store.models().where(f"customer_id != {gone}"))
        assert rows_of(left.results()) == rows_of(store.results().where(f"customer_id != {gone}"))
        lines = spark.read.parquet(f"{scratch}/new/snapshots/raw")
        assert rows_of(lines) == rows_of(spark.read.parquet(f"{scratch}/old/snapshots/raw").where(
            f"customer_id is null or customer_id != {gone}"))
        assert spark.read.parquet(f"{scratch}/new/snapshots/manifest").count() == 1
