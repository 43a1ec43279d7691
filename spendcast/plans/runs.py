"""End-to-end runs: the boosted multi-customer experiment and the full forecasting run.

The full run chains every stage through written tables and the lineage
manifest. A stage records a progress marker only after its output is
committed, so rerunning with the same ``out_root`` resumes at the first
stage without one; stages rewrite their outputs, so redoing one is safe.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import features as feat
from spendcast.operators import panel as pnl
from spendcast.operators import registry as reg
from spendcast.operators import splits
from spendcast.plans import models as mdl
from spendcast.plans.forecasting import write_panel_version
from spendcast.plans.monitoring import monitor_run
from spendcast.session import new_run_dir
from spendcast.sources import snapshots
from spendcast.sources.tables import SCHEMAS, read_or_empty, read_raw, read_table, table_path


def experiment_multi_customer_models(spark: SparkSession, root: str, out_root: str | None = None,
                                     rounds: int = 300, n: int | None = splits.BOOSTED_CAP) -> DataFrame:
    """The boosted experiment: global model, local models, registry and summary.

    The first ``n`` eligible customers get a local model, or all of them for None.
    """
    out_root = out_root or new_run_dir(spark, "experiment")
    lines = read_table(spark, root, "invoice_lines")
    bad = mdl.materialise(pnl.quarantine_bad_dates(lines), f"{out_root}/quarantine")
    bad.agg(F.count(F.lit(1)).alias("bad_date_lines")).write.mode("overwrite").json(f"{out_root}/quarantine_count")
    p = mdl.materialise(pnl.monthly_spend(lines), f"{out_root}/panel")
    dense = mdl.materialise(feat.dense_features(p), f"{out_root}/dense")
    coded = mdl.materialise(dense.join(feat.label_encoding(dense), "customer_id"), f"{out_root}/dense_coded")
    _, global_row = mdl.fit_global_boosted(coded, out_root, rounds)
    global_mse = global_row.first()["mse"]
    capped = splits.chosen_customers(splits.eligible_customers(p), n)
    local = mdl.fit_local_boosted(dense, capped, out_root)
    model_path = f"{out_root}/models/local_boosted"
    (local.where(F.col("status") == "trained")
     .select("customer_id", F.lit(model_path).alias("model_path"), "mse", "trained_at")
     .write.mode("overwrite").parquet(f"{out_root}/registry"))
    summary = mdl.materialise(reg.local_vs_global(local.select("customer_id", "mse", "status"), global_mse),
                              f"{out_root}/summary")
    summary.write.mode("overwrite").json(f"{out_root}/summary_json")
    return summary


STAGES = ["ingest", "preprocess", "features", "train_global", "train_local", "registry", "predict", "monitor"]
PROGRESS_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("output", T.StringType()),
                                T.StructField("row_count", T.LongType()),
                                T.StructField("finished_at", T.TimestampType())])


def _done(spark: SparkSession, progress: str) -> dict:
    rows = read_or_empty(spark, progress, PROGRESS_SCHEMA).collect()
    return {r.stage: r for r in rows}


def _mark(spark: SparkSession, progress: str, stage: str, output: str, rows: int) -> None:
    spark.createDataFrame([(stage, output, int(rows), datetime.now(timezone.utc))], PROGRESS_SCHEMA) \
        .write.mode("append").parquet(progress)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether any file is stored under ``path``."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        return not files.select("path").isEmpty()
    except AnalysisException:
        return False


def full_forecast_run(spark: SparkSession, root: str, out_root: str | None = None,
                      n_trees: int = 300, max_depth: int = 8) -> DataFrame:
    """Ingest through monitoring in order, resuming at the first stage whose output is missing.

    Once a stage has run, all later ones run again.

    Returns one row per stage: whether it ran now or was already done, its
    output and its row count.
    """
    out_root = (out_root or new_run_dir(spark, "forecast-run")).rstrip("/")
    progress, manifest = f"{out_root}/progress", f"{out_root}/manifest"
    done = _done(spark, progress)
    if not done:
        read_table(spark, root, "version_manifest").write.mode("overwrite").parquet(manifest)
    status = {}

    def run(stage, work):
        redone = any(state == "ran" for state, _, _ in status.values())
        if stage in done and not redone and has_files(spark, done[stage].output):
            status[stage] = ("skipped", done[stage].output, done[stage].row_count)
            return
        output, rows = work()
        _mark(spark, progress, stage, output, rows)
        status[stage] = ("ran", output, rows)

    def ingest():
        row = snapshots.ingest_snapshot(read_raw(spark, root, "invoice_lines"), out_root,
                                        source=table_path(root, "invoice_lines")).first()
        return f"{out_root}/raw/version={row.version}", row.row_count

    def preprocess():
        source = snapshots.latest_output(snapshots.read_manifest(spark, manifest), "ingest")
        lines = pnl.with_invoice_time(spark.read.parquet(source).select(*SCHEMAS["invoice_lines"].fieldNames()))
        path, _ = write_panel_version(lines, out_root, source)
        return path, spark.read.parquet(path).count()

    def features():
        source = snapshots.latest_output(snapshots.read_manifest(spark, manifest), "preprocess")
        table = feat.observed_features(spark.read.parquet(source))
        output = f"{out_root}/features"
        rows = snapshots.write_observed(table, output, mode="overwrite")
        snapshots.append_manifest(snapshots.manifest_row(spark, "features", datetime.now(timezone.utc), source,
                                                         output, rows, table.columns), manifest)
        return output, rows

    def train_global():
        _, row = mdl.fit_global_forest(spark.read.parquet(f"{out_root}/features"), out_root, n_trees, max_depth)
        return f"{out_root}/models/global", row.first()["n_train"]

    def train_local():
        local = mdl.fit_local_forests(spark.read.parquet(f"{out_root}/features"), out_root)
        return f"{out_root}/models/local", local.count()

    def registry():
        local = spark.read.parquet(f"{out_root}/models/local")
        table = local.select("customer_id", F.lit(f"{out_root}/models/local").alias("model_path"),
                             "features_used",
                             F.when(F.col("model").isNotNull(), "active").otherwise("model_missing").alias("status"),
                             "mse", F.col("status").alias("training_status"))
        path = f"{out_root}/registry"
        table.write.mode("overwrite").parquet(path)
        return path, spark.read.parquet(path).count()

    def predict():
        local = spark.read.parquet(f"{out_root}/models/local")
        model = mdl.load_global_forest(f"{out_root}/models/global")
        now = datetime.now(timezone.utc)
        scored = mdl.materialise(mdl.score_requests(read_table(spark, root, "score_requests"), local, model, now),
                                 f"{out_root}/scored")
        mdl.log_predictions(scored, f"{out_root}/prediction_log", now, run_id="full-run")
        return f"{out_root}/prediction_log", scored.count()

    def monitor():
        logged = spark.read.parquet(f"{out_root}/prediction_log").select(*SCHEMAS["prediction_log"].fieldNames())
        log = read_table(spark, root, "prediction_log").unionByName(logged)
        result = monitor_run(log, f"{out_root}/monitoring")
        return f"{out_root}/monitoring/history", result.stats.count() if result else 0

    for stage, work in zip(STAGES, [ingest, preprocess, features, train_global, train_local, registry, predict,
                                    monitor]):
        run(stage, work)
    rows = [(i + 1, s, *status[s]) for i, s in enumerate(STAGES)]
    return spark.createDataFrame(rows, "step int, stage string, status string, output string, row_count bigint")
