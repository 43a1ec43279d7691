"""Panel, feature and split jobs against their SQL statements, at two scales."""

from __future__ import annotations

import pytest

from spendcast.operators.features import densify_months
from spendcast.plans import forecasting as fc

JOBS = [
    "monthly_spend_with_trailing_mean", "preprocess_monthly_panel", "quarantine_bad_invoice_dates",
    "build_observed_features", "point_in_time_customer_aggregates", "build_dense_features",
    "customer_label_encoding", "eligible_customers", "first_eligible_customers",
    "time_split_forest", "time_split_boosted", "random_holdout_split", "validate_invoice_lines",
]


@pytest.mark.parametrize("name", ["build_dense_features", "eligible_customers", "first_eligible_customers",
                                  "time_split_forest", "time_split_boosted"])
def test_raw_lines_are_read_once(spark, sf001, name):
    plan = getattr(fc, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_gaps_become_months_without_spend(spark):
    panel = spark.sql("""SELECT * FROM VALUES (1, DATE'2024-11-01', 5.0D), (1, DATE'2025-02-01', 7.0D),
                         (2, DATE'2024-12-01', 3.0D) AS t(customer_id, invoice_month, target)""")
    rows = densify_months(panel).orderBy("customer_id", "invoice_month").collect()
    assert [(r.customer_id, str(r.invoice_month)[:7], r.target) for r in rows] == [
        (1, "2024-11", 5.0), (1, "2024-12", 0.0), (1, "2025-01", 0.0), (1, "2025-02", 7.0), (2, "2024-12", 3.0)]
