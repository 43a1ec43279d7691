"""Streams equal their batch jobs, also when restarted from the checkpoint midway."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from spendcast.operators import monitor as mon
from spendcast.plans import forecasting, monitoring
from spendcast.sources.tables import SCHEMAS, read_table
from spendcast.streaming import jobs as st

CHUNKS = 6


def _chunks(root: str, name: str, folder: str) -> list[str]:
    """Split a table into files in table order, as they would arrive."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(CHUNKS):
        path = os.path.join(folder, f"part-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


def _rows(df, sort_cols):
    return sorted((tuple(r) for r in df.select(*sort_cols).collect()), key=lambda t: tuple(str(x) for x in t))


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-7, abs=1e-6)
            else:
                assert u == v


def test_panel_stream_equals_batch_after_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    paths = _chunks(sf001, "invoice_lines", landing)
    out = os.path.join(scratch, "out")
    _arrive(paths[:3])
    st.monthly_spend_stream(st.file_stream(spark, landing, SCHEMAS["invoice_lines"], max_files=1), out)
    _arrive(paths[3:])
    live = st.monthly_spend_stream(st.file_stream(spark, landing, SCHEMAS["invoice_lines"], max_files=1), out)
    again = st.monthly_spend_stream(st.file_stream(spark, landing, SCHEMAS["invoice_lines"], max_files=1), out)
    cols = ["customer_id", "invoice_month", "target"]
    batch = _rows(forecasting.panel(spark, sf001), cols)
    _close_rows(_rows(live, cols), batch)
    _close_rows(_rows(again, cols), batch)
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert bad == forecasting.quarantine_bad_invoice_dates(spark, sf001).count()


def test_monitor_stream_equals_batch_after_restart(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    paths = _chunks(odd, "prediction_log", landing)
    out = os.path.join(scratch, "out")
    _arrive(paths[:2])
    st.monitor_stream(st.file_stream(spark, landing, SCHEMAS["prediction_log"], max_files=1), out)
    _arrive(paths[2:])
    stats, alerts = st.monitor_stream(st.file_stream(spark, landing, SCHEMAS["prediction_log"], max_files=2), out)
    cols = mon.STATS_COLUMNS
    _close_rows(_rows(stats, cols), _rows(monitoring.monitor_prediction_log(spark, odd), cols))
    acols = ["customer_id", "alert_type", "value"]
    _close_rows(_rows(alerts, acols), _rows(monitoring.prediction_alerts(spark, odd), acols))


def test_drift_stream_equals_batch_after_restart(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    paths = _chunks(odd, "prediction_log", landing)
    out = os.path.join(scratch, "out")
    _arrive(paths[:3])
    st.drift_stream(st.file_stream(spark, landing, SCHEMAS["prediction_log"], max_files=1), out)
    _arrive(paths[3:])
    live = st.drift_stream(st.file_stream(spark, landing, SCHEMAS["prediction_log"], max_files=1), out)
    cols = ["run_day", "feature", "previous_mean", "current_mean", "drift_score", "status"]
    _close_rows(_rows(live, cols), _rows(monitoring.daily_feature_drift(spark, odd), cols))


def test_score_stream_logs_each_request_once(spark, sf001, scratch):
    from spendcast.operators import features as feat
    from spendcast.plans import models

    out = os.path.join(scratch, "out")
    features = models.materialise(feat.observed_features(forecasting.panel(spark, sf001)), f"{out}/features")
    global_model, _ = models.fit_global_forest(features, out, n_trees=10, max_depth=4)
    local = models.fit_local_forests(features, out)
    landing = os.path.join(scratch, "landing")
    paths = _chunks(sf001, "score_requests", landing)
    _arrive(paths[:2])
    st.score_stream(st.file_stream(spark, landing, SCHEMAS["score_requests"], max_files=1), local, global_model, out)
    _arrive(paths[2:])
    log = st.score_stream(st.file_stream(spark, landing, SCHEMAS["score_requests"], max_files=1), local,
                          global_model, out)
    requests = read_table(spark, sf001, "score_requests")
    assert log.count() == requests.count() == log.select("request_id").distinct().count()
    batch = models.score_requests(requests, local, global_model, None)
    cols = ["request_id", "customer_id", "model_used", "prediction"]
    _close_rows(_rows(log, cols), _rows(batch, cols))
