"""Product demand: months and features by hand, and models against plain guesses."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from spendcast.operators import demand as dm
from spendcast.plans import demand, forecasting
from spendcast.sources.tables import SCHEMAS


def lines(spark, rows):
    return spark.createDataFrame([("1", code, None, n, day, None, None, None) for code, n, day in rows], SCHEMAS["invoice_lines"])


def test_months_run_to_the_last_of_all_products(spark):
    # Made-up lines: a refund, a gap, a product whose only sale is in the last month, a bad date.
    table = lines(spark, [("A", 5, "2024-01-03 10:00:00"), ("A", -2, "2024-01-09 10:00:00"), ("A", 4, "2024-03-01 10:00:00"),
                          ("a", 7, "2024-04-30 23:59:00"), ("A", 9, "yesterday")])
    rows = dm.split_products(dm.demand_features(dm.monthly_units(table))).orderBy("stock_code", "invoice_month").collect()
    got = [(r.stock_code, r.invoice_month.month, r.target, r.lag_1, r.lag_2, r.roll_mean_3, r.is_forecast, r.n_rows) for r in rows]
    assert got == [("A", 2, 0, 3, 0, 3, False, 3), ("A", 3, 4, 0, 3, 1.5, False, 3), ("A", 4, 0, 4, 0, pytest.approx(7 / 3), False, 3),
                   ("A", 5, 0, 0, 4, pytest.approx(4 / 3), True, 3), ("a", 5, 0, 7, 0, 7, True, 0)]


def test_tables_without_months_to_learn_from(spark, scratch):
    assert demand.forecast_demand(lines(spark, []), f"{scratch}/none").count() == 0
    only, = demand.forecast_demand(lines(spark, [("A", 5, "2024-01-03 10:00:00")]), f"{scratch}/one").collect()
    assert tuple(only) == ("A", date(2024, 2, 1), 5, 0, None, None, "global", None)


def test_forecasts_of_the_invoice_lines(spark, sf001, scratch):
    source = forecasting.invoice_lines(spark, sf001)
    got = {r.stock_code: r for r in demand.forecast_demand(source, scratch, local_trees=20, global_trees=50).collect()}
    units = {(r.stock_code, r.invoice_month): r.units for r in dm.monthly_units(source).collect()}
    last = max(month for _, month in units)
    assert set(got) == {code for code, _ in units}
    split = spark.read.parquet(f"{scratch}/features")
    ranges = {r.stock_code: r for r in split.where("not is_test and not is_forecast").groupBy("stock_code").agg(
        F.min("target").alias("lo"), F.max("target").alias("hi")).collect()}
    for code, r in got.items():
        first = min(month for c, month in units if c == code)
        assert r.n_rows == (last.year - first.year) * 12 + last.month - first.month
        assert r.last_units == units.get((code, last), 0)
        assert (r.local_mse is None) == (r.global_mse is None) == (r.n_rows < dm.MIN_ROWS)
        if r.model_used == "local":
            assert r.local_mse < r.global_mse and ranges[code].lo <= r.forecast <= ranges[code].hi
    tests = split.where("is_test").groupBy("stock_code").agg(F.count("*").alias("n")).collect()
    assert all(t.n == max(1, got[t.stock_code].n_rows // 5) for t in tests)
    mean = split.where("not is_test and not is_forecast").agg(F.avg("target")).first()[0]
    guess = split.where("is_test").agg(F.sum(F.pow(F.col("target") - mean, 2))).first()[0]
    assert sum(got[t.stock_code].global_mse * t.n for t in tests) < guess
    assert spark.read.parquet(f"{scratch}/models/products").count() == len(tests)
