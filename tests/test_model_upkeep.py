"""Retraining, choosing between saved models, backtests and degradation alerts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendcast.operators import learners
from spendcast.operators import monitor as mon
from spendcast.operators import panel as pnl
from spendcast.plans import forecasting, models, monitoring, retraining
from spendcast.sources.files import exists
from spendcast.sources.tables import read_table


def files_under(folder):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(folder) for f in names}


def test_only_changed_customers_are_retrained(spark, sf001, scratch):
    rows = {r.customer_id: r for r in retraining.retrain_changed_customers(spark, sf001, scratch).collect()}
    lines = read_table(spark, sf001, "invoice_lines")
    new = read_table(spark, sf001, "invoice_lines_2025").select(*lines.columns)
    usable = {r.customer_id for r in pnl.usable_lines(new).select("customer_id").distinct().collect()}
    assert {c for c, r in rows.items() if r.touched} == usable and 0 < len(usable) < len(rows)
    both = models.tr.local_forests(models.feat.observed_features(pnl.monthly_spend(lines.union(new)))).collect()
    assert set(rows) == {r.customer_id for r in both}
    for r in both:
        got = rows[r.customer_id]
        assert (got.status, got.n_train, got.n_test) == (r.status, r.n_train, r.n_test)
        assert got.mse == (r.mse if r.mse is None else pytest.approx(r.mse))
    before = files_under(scratch)
    again = {r.customer_id: r for r in retraining.retrain_changed_customers(spark, sf001, scratch).collect()}
    assert again == rows and files_under(scratch) == before
    store = retraining.ModelStore(spark, scratch)
    stored = {r.customer_id for r in store.models().collect() if learners.loads(bytes(r.model))}
    assert stored == {c for c, r in rows.items() if r.status == "trained"}


def test_new_models_serve_only_where_they_win(spark, sf01, scratch):
    got = {r.customer_id: r for r in retraining.promote_retrained_models(spark, sf01, scratch).collect()}
    store = retraining.ModelStore(spark, f"{scratch}/store")
    fitted = {(r.customer_id, r.export): r for r in spark.read.parquet(f"{scratch}/store/models").collect() if r.status == "trained"}
    assert set(got) == {c for c, export in fitted if str(export) == "2025"}
    lines = read_table(spark, sf01, "invoice_lines")
    new = read_table(spark, sf01, "invoice_lines_2025").select(*lines.columns)
    old_months = {(r.customer_id, r.invoice_month) for r in pnl.monthly_spend(lines).collect()}
    months = {}
    for r in models.feat.observed_features(pnl.monthly_spend(lines.union(new))).orderBy("invoice_month").collect():
        months.setdefault(r.customer_id, []).append(r)
    error = lambda model, rows: sum((learners.predict(learners.loads(bytes(model)), models.tr.np.array(
        [[float(r[c]) for c in models.feat.OBSERVED_FEATURES]]))[0] - r.target) ** 2 for r in rows) / len(rows)
    for c, r in got.items():
        test = [m for m in months[c][len(months[c]) * 8 // 10:] if (c, m.invoice_month) not in old_months]
        own = fitted.get((c, "until-2024"))
        assert (r.n_test, r.old_model) == (len(test), f"customer_{c}_model" if own else "global_model")
        assert r.promoted == (bool(test) and r.new_mse < r.old_mse)
        if test:
            assert r.new_mse == pytest.approx(error(fitted[c, "2025"].model, test))
            assert own is None or r.old_mse == pytest.approx(error(own.model, test))
    assert {r.promoted for r in got.values()} == {True, False} and {r.old_model == "global_model" for r in got.values()} == {True, False}
    registry = {r.customer_id: r for r in spark.read.parquet(f"{scratch}/store/registry").collect()}
    for c, r in registry.items():
        served = "2025" if c in got and got[c].promoted else "until-2024" if (c, "until-2024") in fitted else None
        assert r.model_path == (f"{scratch}/store/models/export={served}" if served else f"{scratch}/models/global")
    again = {r.customer_id: r for r in retraining.promote_retrained_models(spark, sf01, scratch).collect()}
    assert again == got and store.serving().count() == sum(r.model_name != "global_model" for r in registry.values())


def test_requests_are_scored_by_the_better_saved_model(spark, sf001, scratch, monkeypatch):
    features = models.materialise(forecasting.observed(spark, sf001), f"{scratch}/features")
    choices = {r.customer_id: r for r in models.fit_best_models(features, scratch, n_trees=10, max_depth=4).collect()}
    assert len({r.use_local for r in choices.values()}) == 2
    assert all(r.use_local == (r.local_mse < r.global_mse) for r in choices.values())
    for fit in ("fit_best_models", "fit_local_forests", "fit_global_forest"):
        monkeypatch.delattr(models, fit)
    score = lambda out: models.score_requests_best_model(spark, sf001, f"{scratch}/{out}", scratch)
    got = score("a").collect()
    requests = read_table(spark, sf001, "score_requests")
    assert sorted(r.request_id for r in got) == sorted(r.request_id for r in requests.collect())
    for r in got:
        own = r.customer_id in choices and choices[r.customer_id].use_local
        assert r.model_used == (f"customer_{r.customer_id}_model" if own else "global_model") and r.prediction is not None
    assert sorted(map(str, score("a").collect())) == sorted(map(str, got))
    assert spark.read.parquet(f"{scratch}/a/prediction_log").count() == 2 * len(got)
    local = models.materialise(spark.read.parquet(f"{scratch}/models/local"), f"{scratch}/copy")
    local.where(~F.col("customer_id").isin([c for c, r in choices.items() if r.use_local])).write.mode("overwrite").parquet(
        f"{scratch}/models/local")
    with pytest.raises(Exception, match="cannot be loaded"):
        score("b")


def test_degraded_models(spark, sf001, scratch):
    # A made-up log: customer 1 errs by 10 and 20, customer 2 by exactly the limit; others do not count.
    log = [(1, 110.0, "customer_1_model"), (1, 80.0, "customer_1_model"), (1, 900.0, "global_model"), (1, 900.0, None),
           (2, 113.0, "customer_2_model"), (3, 110.0, "customer_3_model"), (4, 110.0, "customer_1_model")]
    scored = spark.createDataFrame([(*row, 100.0) for row in log] + [(1, 5.0, "customer_1_model", None)],
                                   "customer_id long, prediction double, model_used string, actual double")
    current = spark.createDataFrame([(1, 100.0, "trained"), (2, 130.0, "trained"), (3, float("nan"), "trained"), (4, 1.0, "trained")],
                                    "customer_id long, mse double, status string")
    got = {tuple(r) for r in mon.degraded_models(scored, current, limit=0.3).collect()}
    assert got == {(1, 2, 250.0, 100.0, True), (2, 1, 169.0, 130.0, False)}
    found = monitoring.degraded_model_alerts(spark, sf001, f"{scratch}/a")
    lines = spark.read.text(f"{scratch}/a/alerts").count() if exists(spark, f"{scratch}/a/alerts") else 0
    assert found.count() > 0 and lines == found.where("degraded").count()
    monitoring.degraded_model_alerts(spark, sf001, f"{scratch}/b", limit=1e12)
    assert not exists(spark, f"{scratch}/b/alerts")
