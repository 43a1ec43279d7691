"""Model jobs: per-customer fits, global models, scoring, forecasting and end-to-end runs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.operators import features as feat
from spendcast.operators import learners
from spendcast.operators import training as tr
from spendcast.plans import forecasting as fc
from spendcast.plans import models as mdl
from spendcast.plans import runs


@pytest.fixture(scope="module")
def observed01(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("observed"))
    return mdl.materialise(feat.observed_features(fc.panel(spark, sf01)), path)


def test_local_forests_laws(spark, sf01, observed01, tmp_path):
    models = mdl.fit_local_forests(observed01, str(tmp_path))
    rows = {r.customer_id: r for r in models.collect()}
    split = {r.customer_id: r for r in fc.time_split_forest(spark, sf01)
             .groupBy("customer_id").agg(F.count_if(~F.col("is_test")).alias("tr"),
                                         F.count_if("is_test").alias("te")).collect()}
    assert set(rows) == {r.customer_id for r in observed01.select("customer_id").distinct().collect()}
    for cid, r in rows.items():
        if cid in split:
            assert r.status == "trained" and (r.n_train, r.n_test) == (split[cid].tr, split[cid].te)
        else:
            assert r.status == "not_enough_data" and r.mse is None and r.n_train is None
    pdf = observed01.toPandas()
    for cid, r in rows.items():
        if r.status != "trained":
            continue
        X = pdf[pdf.customer_id == cid][feat.OBSERVED_FEATURES].to_numpy(dtype=float)
        p = learners.predict(learners.loads(r.model), np.vstack([X, X * 3 - 100]))
        assert p.min() >= r.train_min - 1e-6 and p.max() <= r.train_max + 1e-6
    shuffled = mdl.materialise(tr.local_forests(observed01.repartition(3)), str(tmp_path / "again"))
    again = {r.customer_id: r.mse for r in shuffled.collect()}
    assert all(again[c] == pytest.approx(r.mse) for c, r in rows.items() if r.mse is not None)


def test_local_forests_take_small_groups_without_data_frames(spark, capsys):
    months = [f"2024-{m:02d}-01" for m in range(12, 0, -1)]
    rows = spark.createDataFrame([(7, m, float(i * i), i % 5, None if i == 3 else i / 2) for i, m in enumerate(months)],
                                 "customer_id long, invoice_month string, target double, a int, b double") \
        .withColumn("invoice_month", F.to_date("invoice_month"))
    fitted = tr.local_forests(rows, ["a", "b"], n_trees=20)
    X = np.array([[i % 5, tr.MISSING if i == 3 else i / 2] for i in range(11, -1, -1)])
    y = np.array([float(i * i) for i in range(11, -1, -1)])
    model = learners.fit_forest(X[:9], y[:9], 20, 6, seed=[42, 7])
    row = fitted.first()
    assert (row.status, row.n_train, row.n_test) == ("trained", 9, 3)
    assert row.mse == pytest.approx(np.mean((learners.predict(model, X[9:]) - y[9:]) ** 2))
    fitted.explain()
    assert "FlatMapGroupsInArrow" in capsys.readouterr().out


def test_own_models_are_applied_on_all_cores_and_only_where_they_exist(spark):
    months = [(c, f"2024-{m:02d}-01", float(c * m), m, m / 2, c * 100 + m) for c in range(1, 5) for m in range(1, 13)]
    rows = spark.createDataFrame(months, "customer_id long, month string, target double, a int, b double, request_id long") \
        .withColumn("invoice_month", F.to_date("month"))
    models = tr.local_forests(rows.where("customer_id < 3"), ["a", "b"], n_trees=5).cache()
    scored = tr.score_local(rows.where("customer_id < 3"), models, ["a", "b"])
    errors = tr.local_errors(rows, models, ["a", "b"])
    for found in (scored, errors):
        assert found.rdd.getNumPartitions() == tr.fit_partitions(rows)
    got = {r.request_id: r.prediction for r in scored.collect()}
    expected = {}
    for model in models.collect():
        own = [m for m in months if m[0] == model.customer_id]
        predicted = learners.predict(learners.loads(model.model), np.array([[m[3], m[4]] for m in own], float))
        assert [got[m[5]] for m in own] == pytest.approx(list(predicted))
        expected[model.customer_id] = np.mean((predicted - [m[2] for m in own]) ** 2)
    assert {r.customer_id: r.mse for r in errors.collect()} == pytest.approx(expected)


def test_local_boosted_short_histories_are_mean_models(spark, sf01):
    res = mdl.train_local_boosted(spark, sf01).collect()
    dense = fc.build_dense_features(spark, sf01).toPandas().sort_values(["customer_id", "invoice_month"])
    assert 0 < len(res) <= 100
    for r in res:
        y = dense[dense.customer_id == r.customer_id].target.to_numpy()
        n_test = max(1, len(y) // 5)
        assert (r.n_train, r.n_test) == (len(y) - n_test, n_test)
        assert r.n_train < 40
        expected = np.mean((y[-n_test:] - y[:-n_test].mean()) ** 2)
        assert r.status == "trained" and r.mse == pytest.approx(expected, rel=1e-9)
        assert r.trained_at is not None


def test_local_linear_matches_least_squares(spark, sf01, observed01):
    got = {r.customer_id: r for r in mdl.train_local_linear(spark, sf01).collect()}
    pdf = observed01.toPandas()
    sizes = pdf.groupby("customer_id").size()
    assert set(got) == set(sizes[sizes >= 20].index)
    for cid, r in got.items():
        part = pdf[pdf.customer_id == cid]
        A = np.column_stack([part[feat.OBSERVED_FEATURES].to_numpy(dtype=float), np.ones(len(part))])
        y = part.target.to_numpy()
        coef, *_ = np.linalg.lstsq(A, y, rcond=None)
        assert r.train_mse == pytest.approx(np.mean((y - A @ coef) ** 2), rel=1e-6, abs=1e-6)
        assert r.n_rows == len(part) and len(r.coefficients) == 10


def test_global_forest_laws_and_reload(spark, observed01, tmp_path):
    model, row = mdl.fit_global_forest(observed01, str(tmp_path), n_trees=20, max_depth=8)
    r = row.first()
    assert r.n_train + r.n_test == observed01.count()
    split = spark.read.parquet(str(tmp_path / "global_split"))
    train = split.where(~F.col("is_test"))
    lo, hi, mean_y = train.agg(F.min("target"), F.max("target"), F.avg("target")).first()
    test = split.where("is_test")
    scored = tr.score_global(model, test, feat.OBSERVED_FEATURES)
    pmin, pmax = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-6 <= pmin and pmax <= hi + 1e-6
    baseline = test.agg(F.avg(F.pow(F.col("target") - F.lit(mean_y), 2))).first()[0]
    assert r.mse < baseline
    reloaded = mdl.load_global_forest(str(tmp_path / "models/global"))
    again = tr.score_global(reloaded, test, feat.OBSERVED_FEATURES).select("prediction").collect()
    assert [a.prediction for a in again] == [b.prediction for b in scored.select("prediction").collect()]


def test_scoring_routes_and_stays_in_range(spark, sf001, tmp_path):
    features = mdl.materialise(feat.observed_features(fc.panel(spark, sf001)), str(tmp_path / "f"))
    model, _ = mdl.fit_global_forest(features, str(tmp_path), n_trees=10, max_depth=4)
    local = mdl.fit_local_forests(features, str(tmp_path))
    requests = mdl.read_table(spark, sf001, "score_requests")
    scored = mdl.score_requests(requests, local, model, None)
    assert scored.count() == requests.count()
    trained = {r.customer_id: r for r in local.where("status = 'trained'").collect()}
    for r in scored.collect():
        if r.customer_id in trained:
            t = trained[r.customer_id]
            assert r.model_used == f"customer_{r.customer_id}_model"
            assert t.train_min - 1e-6 <= r.prediction <= t.train_max + 1e-6
        else:
            assert r.model_used == "global_model"
    twice = {r.request_id: r.prediction for r in mdl.score_requests(requests, local, model, None).collect()}
    assert all(twice[r.request_id] == pytest.approx(r.prediction) for r in scored.collect())


def test_scoring_with_saved_models_trains_nothing(spark, sf001, tmp_path, monkeypatch):
    first = mdl.score_requests_routed(spark, sf001, str(tmp_path / "first"))
    for fit in ("fit_global_forest", "fit_local_forests"):
        monkeypatch.delattr(mdl, fit)
    again = mdl.score_requests_routed(spark, sf001, str(tmp_path / "again"), models_root=str(tmp_path / "first"))
    columns = ["request_id", "model_used", "prediction"]
    assert sorted(map(tuple, again.select(columns).collect())) == sorted(map(tuple, first.select(columns).collect()))


def test_missing_routed_model_fails(spark, sf001, tmp_path):
    features = mdl.materialise(feat.observed_features(fc.panel(spark, sf001)), str(tmp_path / "f"))
    local = mdl.fit_local_forests(features, str(tmp_path))
    broken = local.withColumn("model", F.lit(None).cast("binary"))
    requests = mdl.read_table(spark, sf001, "score_requests")
    rows = requests.join(local.where("status = 'trained'").select("customer_id"), "customer_id")
    with pytest.raises(Exception, match="cannot be loaded"):
        tr.score_local(rows, broken.where("status = 'trained'")).collect()


def test_next_month_features(spark, sf001):
    panel = fc.panel(spark, sf001).toPandas()
    rows = {r.customer_id: r for r in mdl.next_month_features(fc.panel(spark, sf001)).collect()}
    assert set(rows) == set(panel.customer_id)
    for cid, part in panel.groupby("customer_id"):
        part = part.sort_values("invoice_month")
        r = rows[cid]
        last = part.invoice_month.iloc[-1]
        assert (r.forecast_month.year * 12 + r.forecast_month.month) == (last.year * 12 + last.month + 1)
        assert r.lag_1 == pytest.approx(part.target.iloc[-1])
        expected = part.target.iloc[-3:].mean() if len(part) >= 3 else 0.0
        assert r.rolling_3_mean == pytest.approx(expected)
        assert r.count_records == len(part)
        assert r.day_of_week == r.forecast_month.weekday()


def test_paired_evaluation_laws(spark, sf001, tmp_path):
    paired = mdl.paired_evaluation(spark, sf001, str(tmp_path), rounds=15).collect()
    local = {r.customer_id: r for r in spark.read.parquet(str(tmp_path / "models/local_boosted")).collect()}
    assert paired and len(paired) <= 100
    for r in paired:
        assert r.n_test == local[r.customer_id].n_test and r.local_mse == pytest.approx(local[r.customer_id].mse)
        assert r.global_mse is not None and r.global_mse >= 0
    split = spark.read.parquet(str(tmp_path / "paired_split"))
    assert split.where("is_test").count() >= sum(r.n_test for r in paired)


def test_experiment_summary(spark, sf001, tmp_path):
    s = runs.experiment_multi_customer_models(spark, sf001, str(tmp_path), rounds=15).first()
    local = spark.read.parquet(str(tmp_path / "models/local_boosted"))
    trained = local.where("status = 'trained'")
    assert s.n_trained == trained.count()
    assert s.n_better + s.n_worse <= s.n_trained
    assert s.mean_mse == pytest.approx(trained.agg(F.avg("mse")).first()[0])
    assert spark.read.parquet(str(tmp_path / "registry")).count() == s.n_trained


def test_full_run_resumes(spark, sf001, tmp_path):
    first = runs.full_forecast_run(spark, sf001, str(tmp_path), n_trees=10, max_depth=4).collect()
    assert [r.stage for r in first] == runs.STAGES and all(r.status == "ran" for r in first)
    again = runs.full_forecast_run(spark, sf001, str(tmp_path), n_trees=10, max_depth=4).collect()
    assert all(r.status == "skipped" for r in again)
    assert [r.row_count for r in again] == [r.row_count for r in first]


def test_sized_follows_rows_alone(spark):
    assert tr.sized(spark.range(5_000)).rdd.getNumPartitions() == 5
    assert tr.sized(spark.range(50_000)).rdd.getNumPartitions() == 8
    parts = lambda df: tr.sized(df, small_partitions=3).rdd.glom().collect()
    assert parts(spark.range(4_000).repartition(7)) == parts(spark.range(4_000).orderBy(F.desc("id")))
    assert tr.sized(spark.range(999)).rdd.getNumPartitions() == 1
    assert tr.sized(spark.range(0)).rdd.getNumPartitions() == 1
    assert tr.sized(spark.range(10_000), rows_per_partition=1_000,
                    min_rows_per_partition=10_000).rdd.getNumPartitions() == 10


def test_assemble_keeps_feature_columns(spark):
    df = spark.createDataFrame([(1, 3, None), (2, None, 2.5)], "id bigint, month int, lag_1 double")
    out = tr.assemble(df, ["month", "lag_1"], missing=-1.0)
    assert out.columns == ["id", "month", "lag_1", "features"]
    assert dict(out.dtypes)["month"] == "int"
    rows = {r.id: r for r in out.collect()}
    assert rows[1].lag_1 is None and list(rows[1].features) == [3.0, -1.0]
    assert rows[2].month is None and list(rows[2].features) == [-1.0, 2.5]


def test_customers_with_few_months_never_reach_python(spark, tmp_path):
    months = [(c, m) for c, n in ((1, 9), (2, 10)) for m in range(n)]
    rows = spark.createDataFrame(months, "customer_id long, m int").select(
        "customer_id", F.add_months(F.lit("2023-01-01").cast("date"), F.col("m")).alias("invoice_month"),
        F.col("m").cast("double").alias("target"))
    plan = tr.local_forests(feat.observed_features(rows))
    found = {r.customer_id: (r.status, r.n_train, r.n_test) for r in plan.collect()}
    assert found == {1: ("not_enough_data", None, None), 2: ("trained", 8, 2)}
    assert plan.where("status = 'not_enough_data'").select("trained_at").first()[0] is not None


def test_global_forest_partitions_stay_small(spark, monkeypatch):
    sizes = []

    class Recorder(tr.RandomForestRegressor):
        def fit(self, data):
            sizes.append(data.rdd.getNumPartitions())

    monkeypatch.setattr(tr, "RandomForestRegressor", Recorder)
    rows = spark.range(1_000_000).select(F.col("id").alias("target"), *[F.col("id").alias(c) for c in feat.OBSERVED_FEATURES])
    tr.global_forest(rows, n_trees=1)
    assert sizes == [10]
