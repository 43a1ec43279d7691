"""Model store, training results, registry, summaries and routing."""

from __future__ import annotations

import pytest

from spendcast.operators import registry as reg
from spendcast.plans import registry as jobs
from spendcast.plans import sql_text
from tests.oracle import assert_matches

NAMES = ["merge_training_results", "training_summary",
         "local_vs_global_summary", "mse_distribution", "latest_snapshot_version"]


def test_merge_is_idempotent_and_order_free(spark, odd, scratch):
    metrics = jobs.read_table(spark, odd, "training_metrics")
    a, b = metrics.randomSplit([0.5, 0.5], seed=7)
    store1, store2 = f"{scratch}/s1", f"{scratch}/s2"
    jobs.store_results(a, store1)
    jobs.store_results(b, store1)
    jobs.store_results(b, store1)
    jobs.store_results(b, store2)
    jobs.store_results(a, store2)
    one = sorted(tuple(r) for r in jobs.current_stored_results(spark, store1).collect())
    two = sorted(tuple(r) for r in jobs.current_stored_results(spark, store2).collect())
    assert one == two
    assert len(one) == metrics.select("customer_id").distinct().count()


def test_approx_quantiles_rank_bounds(spark, odd):
    current = jobs.current_results(spark, odd)
    values = sorted(r.mse for r in reg.trained_errors(current).collect())
    n = len(values)
    q = jobs.approx_mse_quantiles(spark, odd).orderBy("quantile").collect()
    assert [r.quantile for r in q] == reg.QUANTILES
    import math
    for r in q:
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.mse]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    assert [r.mse for r in q] == sorted(r.mse for r in q)


def test_summary_hand_worked(spark):
    # Ties with the global error count as neither better nor worse; untrained and NaN rows are left out.
    rows = [(1, 10.0, "trained"), (2, 50.0, "trained"), (3, 30.0, "trained"), (4, 30.0, "trained"),
            (5, 70.0, "trained"), (6, None, "not_enough_data"), (7, 20.0, "trained"), (8, float("nan"), "trained")]
    current = spark.createDataFrame(rows, "customer_id bigint, mse double, status string")
    s = reg.local_vs_global(current, 30.0).first()
    assert s.global_mse == 30.0 and s.n_trained == 6
    assert s.mean_mse == pytest.approx(35.0)
    assert s.median_mse == pytest.approx(30.0)
    assert (s.n_better, s.n_worse) == (2, 2)


def test_missing_registry_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.read_registry(spark, f"{scratch}/nothing-here")
