"""Monitoring jobs against their SQL statements, golden values and replay laws."""

from __future__ import annotations

import pytest

from spendcast.functions.text import is_json_object
from spendcast.operators import monitor as mon
from spendcast.plans import monitoring as jobs

NAMES = ["parse_prediction_log", "prediction_log_feature_means", "monitor_prediction_log",
         "prediction_alerts", "daily_monitor_history", "daily_feature_drift"]


def _golden_log(spark):
    # Two made-up log records in the shape the predictor writes.
    feats = ['{"day_of_week": 2, "week_of_year": 45, "month": 11, "avg_target": 250, "max_target": 600, '
             '"min_target": 50, "count_records": 12, "lag_1": 300, "rolling_3_mean": 200}',
             '{"day_of_week": 5, "week_of_year": 45, "month": 11, "avg_target": 80, "max_target": 90, '
             '"min_target": 70, "count_records": 4, "lag_1": 85, "rolling_3_mean": 100}']
    rows = [("pred_700_20250310_101500.json", "2025-03-10 10:15:00", 700, feats[0], 320.5,
             "customer_700_model"),
            ("pred_900_20250310_101500.json", "2025-03-10 10:15:00", 900, feats[1], 79.5,
             "global_model")]
    return spark.createDataFrame(rows, "log_file string, ts string, customer_id bigint, features string, "
                                       "prediction double, model_used string") \
        .selectExpr("log_file", "CAST(ts AS TIMESTAMP) AS logged_at", "customer_id", "features",
                    "prediction", "model_used")


def test_golden_monitor_run(spark, scratch):
    log = _golden_log(spark)
    means = {r.feature: r.mean for r in mon.feature_means(log).collect()}
    assert means["customer_id"] == pytest.approx(800)
    assert means["prediction"] == pytest.approx(200)
    assert means["feat_count_records"] == pytest.approx(8)
    assert means["feat_rolling_3_mean"] == pytest.approx(150)
    result = jobs.monitor_run(log, scratch, run_id="r1")
    stats = {r.customer_id: r for r in result.stats.collect()}
    assert stats[700].std_prediction is None
    assert stats[700].mean_prediction == stats[700].min_prediction == stats[700].max_prediction
    assert stats[900].model_type == "global_model"
    assert result.alerts.count() == 0
    assert result.drift.count() == 0
    again = jobs.monitor_run(log, scratch, run_id="r2")
    assert again.drift.count() == 0


def test_drift_edge_cases(spark):
    prev = spark.createDataFrame([("a", 100.0), ("b", 100.0), ("c", 0.0), ("d", -100.0), ("e", None)],
                                 "feature string, mean double")
    cur = spark.createDataFrame([("a", 130.0), ("b", 131.0), ("c", 1.0), ("d", 100.0), ("e", 5.0),
                                 ("f", 9.0)], "feature string, mean double")
    drifted = {r.feature: r.drift_score for r in mon.detect_drift(cur, prev).collect()}
    assert set(drifted) == {"b", "c"}
    assert drifted["c"] == pytest.approx(100000, rel=1e-6)


def test_history_laws(spark, sf001):
    hist = jobs.daily_monitor_history(spark, sf001)
    last_day = hist.agg({"run_day": "max"}).first()[0]
    last = {r.customer_id: r for r in hist.where(hist.run_day == last_day).collect()}
    whole = {r.customer_id: r for r in jobs.monitor_prediction_log(spark, sf001).collect()}
    assert set(last) == set(whole)
    for cid, row in whole.items():
        assert last[cid].num_samples == row.num_samples
        assert last[cid].model_type == row.model_type
    by_customer = {}
    for r in hist.orderBy("run_day").collect():
        prev = by_customer.get(r.customer_id)
        assert prev is None or r.num_samples >= prev
        by_customer[r.customer_id] = r.num_samples


def test_accuracy_has_one_row_per_day(spark, sf001):
    acc = jobs.prediction_accuracy(spark, sf001)
    rows = acc.orderBy("run_day").collect()
    assert rows and all(r.n_matched <= r.n_predictions for r in rows)
    assert rows[1].previous_mse == pytest.approx(rows[0].mse)


def test_drift_is_found_between_runs_whose_ids_do_not_sort(spark, scratch):
    def log(prediction):
        return spark.createDataFrame([("a.json", 700, "{}", prediction, "global_model")],
                                     "log_file string, customer_id bigint, features string, prediction double, "
                                     "model_used string").selectExpr(
            "log_file", "timestamp'2025-01-01 00:00:00' AS logged_at", "customer_id", "features", "prediction",
            "model_used")

    jobs.monitor_run(log(100.0), scratch, run_id="r9")
    drift = jobs.monitor_run(log(500.0), scratch, run_id="r10").drift.collect()
    assert [(r.feature, r.previous_mean, r.current_mean) for r in drift] == [("prediction", 100.0, 500.0)]


def test_only_one_whole_json_object_counts(spark):
    # Made-up feature texts, some deliberately broken.
    texts = ['\n {"a": 1}\n', '{"a": 1}}', '{"a": 1} {"b": 2}', "{'a': 1}", '{"c": "5"}', "{}", '{"a": 1', "[1]", None,
             '{"a": 1}, {"b": 2}', ""]
    log = spark.createDataFrame([(t,) for t in texts], "features string").selectExpr(
        "'f' AS log_file", "current_timestamp() AS logged_at", "1L AS customer_id", "1.0D AS prediction",
        "'m' AS model_used", "features")
    assert mon.feature_keys(log) == ["a"]
    good = {r.features for r in log.where(is_json_object(log.features)).collect()}
    assert good == {texts[0], texts[4], texts[5]}


def test_a_prediction_is_never_scored_against_another_year(spark):
    parsed = spark.createDataFrame([(7, 100.0, 3.0), (8, 50.0, 3.0)], "customer_id long, prediction double, feat_month "
                                   "double").selectExpr("*", "timestamp'2025-02-10 08:00:00' AS logged_at")
    panel = spark.createDataFrame([(7, "2025-03-01", 90.0), (8, "2024-03-01", 50.0)],
                                  "customer_id long, m string, target double").selectExpr(
        "customer_id", "date(m) AS invoice_month", "target")
    row, = mon.accuracy_by_run(parsed, panel).collect()
    assert (row.n_predictions, row.n_matched, row.mse, row.mae) == (2, 1, 100.0, 10.0)


def test_features_need_no_list_and_names_may_be_odd(spark):
    # Made-up feature texts.
    texts = ['{"lag_1": 2, "Lag_1": 4, "a.b": 1}', '{"lag_1": 4, "new `one`": 7, "x": "Infinity", "y": true}', None]
    log = spark.createDataFrame([(t, float(i), 1) for i, t in enumerate(texts)], "features string, prediction double, "
                                "customer_id long").selectExpr("*", "timestamp'2025-01-01 00:00:00' AS logged_at")
    got = {r.feature: (r.mean, r.n_values) for r in mon.feature_means(log).collect()}
    assert got == {"customer_id": (1.0, 3), "prediction": (1.0, 3), "feat_lag_1": (3.0, 2), "feat_Lag_1": (4.0, 1),
                   "feat_a.b": (1.0, 1), "feat_new `one`": (7.0, 1)}


def test_median_of_equal_values(spark):
    from spendcast.operators.ranking import exact_median

    for values, median in (([5.0] * 100 + [1.0], 5.0), ([1.0, 2.0, 3.0, 10.0], 2.5), ([4.0], 4.0), ([1.0] * 3 + [9.0] * 3, 5.0),
                           ([None], None)):
        assert exact_median(spark.createDataFrame([(v,) for v in values], "v double"), "v").first()[0] == median
