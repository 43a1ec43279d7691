"""CSV ingest, compaction of streamed changes and country indicators."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendcast.plans import forecasting
from spendcast.sources import snapshots
from spendcast.sources.files import exists
from spendcast.sources.tables import SCHEMAS, export_csv, table_path
from spendcast.streaming import changelog, jobs
from tests.oracle import assert_matches

LINES = SCHEMAS["invoice_lines"]
# Made-up lines with every kind of text that CSV could change.
ODD_TEXTS = ['say "hi", then go', "two\nlines", "dos\r\nlines", "old\rline", " blank ends ", 'end"', "", None, "back\\slash\\", '\\"',
             "café", '""', ",", "x" * 50_000, "#note", "null", "\t"]


def odd_lines(spark):
    from decimal import Decimal
    rows = [(str(i), "S", text, i - 3, "1/2/2024 3:04", Decimal("1.5000"), None if i % 3 else 2**53 + 1, text)
            for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:2], LINES)


def test_csv_ingest_keeps_every_row(spark, scratch):
    lines = odd_lines(spark)
    export_csv(lines.repartition(2), f"{scratch}/export")
    other_order = lines.select(F.lit("more").alias("extra"), *reversed(lines.columns))
    export_csv(other_order, f"{scratch}/export", mode="append")
    at = datetime(2024, 5, 6, 7, 8, 9)
    got = snapshots.ingest_csv(spark, f"{scratch}/export", f"{scratch}/store", LINES, run_time=at)
    assert got.schema == LINES
    assert Counter(map(tuple, got.collect())) == Counter(2 * list(map(tuple, lines.collect())))
    manifest = snapshots.read_manifest(spark, f"{scratch}/store/manifest").first()
    assert (manifest.stage, manifest.row_count, manifest.columns) == ("ingest", 2 * lines.count(), lines.columns)
    with pytest.raises(FileExistsError):
        snapshots.ingest_csv(spark, f"{scratch}/export", f"{scratch}/store", LINES, run_time=at)


@pytest.mark.parametrize("spoil", ["missing file", "missing column", "no rows", "bad number", "bad date"])
def test_a_bad_export_stores_nothing(spark, scratch, spoil):
    lines = odd_lines(spark)
    export_csv(lines, f"{scratch}/export")
    if spoil == "missing column":
        export_csv(lines.drop("country"), f"{scratch}/export", mode="append")
    elif spoil == "bad number":
        export_csv(lines.withColumn("quantity", F.lit("many")), f"{scratch}/export", mode="append")
    elif spoil == "no rows":
        export_csv(lines.limit(0).coalesce(1), f"{scratch}/empty")
    elif spoil == "bad date":
        export_csv(lines.withColumn("invoice_date", F.lit("2/30/2024 1:00")), f"{scratch}/export", mode="append")
    source = {"missing file": "nowhere", "no rows": "empty"}.get(spoil, "export")
    with pytest.raises(Exception):
        snapshots.ingest_csv(spark, f"{scratch}/{source}", f"{scratch}/store", LINES,
                             strict_dates="invoice_date" if spoil == "bad date" else None)
    assert not exists(spark, f"{scratch}/store/manifest")
    assert not exists(spark, f"{scratch}/store/raw")


def newest(changes):
    best = {}
    for r in changes:
        key = (r.customer_id, r.invoice_month)
        if key not in best or r.change_no > best[key][1]:
            best[key] = (r.target, r.change_no)
    return {(*k, *v) for k, v in best.items()}


def test_compaction_keeps_the_latest_change(spark, odd):
    changes = spark.read.parquet(table_path(odd, "panel_changes")).collect()
    got = jobs.compact_stream_tables(spark, odd).select("customer_id", "invoice_month", "target", "change_no").collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == newest(changes)


def test_compaction_survives_a_stop_and_merges_later_batches(spark, sf001, scratch, monkeypatch):
    changes = spark.read.parquet(table_path(sf001, "panel_changes"))
    table = lambda: changelog.KeyedTable(spark, scratch, jobs.CHANGES_SCHEMA, ["customer_id", "invoice_month"], "change_no")
    rows = lambda df: set(map(tuple, df.select("customer_id", "invoice_month", "target", "change_no").collect()))
    expected = newest(changes.collect())
    first = table()
    first.add(changes.where("batch_id % 3 = 2"), "late")
    first.add(changes.where("batch_id % 3 = 0"), "early")
    part = newest(changes.where("batch_id % 3 != 1").collect())
    with monkeypatch.context() as stop:
        stop.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            first.compact()
    assert exists(spark, f"{scratch}/batches/batch=early") and rows(table().current()) == part
    assert rows(first.compact()) == part
    assert not exists(spark, f"{scratch}/batches/batch=early")
    second = table()
    second.add(changes.where("batch_id % 3 = 1"), "middle")
    assert rows(second.current()) == expected == rows(second.compact()) == rows(table().compact()) == rows(table().current())


def test_country_indicators(spark, odd):
    got = forecasting.build_country_features(spark, odd)
    plain = forecasting.observed(spark, odd)
    assert got.columns == [*plain.columns, "indicators"]
    assert Counter(map(str, got.drop("indicators").collect())) == Counter(map(str, plain.collect()))
    assert_matches(got.select("customer_id", "invoice_month", "indicators"), forecasting.COUNTRY_INDICATORS_SQL, odd)


def test_indicators_without_a_limit_and_products(spark):
    rows = [(1, f"level {i:04d}", "1/2/2024 3:04") for i in range(3000)] + [(2, None, "1/2/2024 3:04"), (3, "level 0000", "1/2/2024 3:04")]
    lines = spark.createDataFrame(rows, "customer_id long, country string, invoice_date string").selectExpr(
        "*", "2L AS quantity", "CAST(1 AS DECIMAL(18,4)) AS unit_price")
    got = {r.customer_id: r for r in forecasting.country_features(lines, [("month", "target"), ("month", "absent")]).collect()}
    assert got[1].indicators == [f"country_level {i:04d}" for i in range(1, 3000)]
    assert got[2].indicators == got[3].indicators == []
    assert got[1].month_x_target == 6000.0 and "month_x_absent" not in got[1]


def test_csv_export_keeps_files_small(spark, scratch):
    rows = odd_lines(spark).coalesce(1)
    export_csv(rows, f"{scratch}/export", rows_per_file=5)
    read = snapshots.ingest_csv(spark, f"{scratch}/export", scratch, LINES)
    assert len(spark.read.text(f"{scratch}/export").inputFiles()) == -(-rows.count() // 5)
    assert Counter(read.collect()) == Counter(rows.collect())
