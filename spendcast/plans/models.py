"""Model jobs: global and per-customer fits, scoring, forecasting and paired evaluation.

Feature tables are written once per job into its run folder and read back,
so the fits, counts and scoring passes do not recompute them from the raw
lines. Models are saved under the run folder: MLlib directories for the
global models, a Parquet table of model rows for the per-customer ones.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import calendar_features
from spendcast.functions.ids import model_name
from spendcast.operators import features as feat
from spendcast.operators import splits
from spendcast.operators import training as tr
from spendcast.plans.forecasting import panel
from spendcast.session import new_run_dir
from spendcast.sources.tables import read_table

RESULT_COLUMNS = ["customer_id", "status", "n_train", "n_test", "mse"]


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_json(spark: SparkSession, record: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(record),)], "value string").write.mode("overwrite").text(path)


def _split_counts(split: DataFrame) -> tuple[int, int]:
    r = split.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
    return int(r["tr"]), int(r["te"])


def fit_global_forest(features: DataFrame, out_root: str, n_trees: int = 300, max_depth: int = 8):
    """Fit, evaluate and save the global forest; returns (model, summary row DataFrame)."""
    spark = features.sparkSession
    split = materialise(splits.random_split(features), f"{out_root}/global_split")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = tr.global_forest(train, n_trees=n_trees, max_depth=max_depth)
    mse = tr.holdout_mse(tr.score_global(model, test, feat.OBSERVED_FEATURES)).first()["mse"]
    n_train, n_test = _split_counts(split)
    path = f"{out_root}/models/global"
    model.write().overwrite().save(path)
    _write_json(spark, {"model_path": path, "type": "global", "metric": {"mse": mse},
                        "features_used": feat.OBSERVED_FEATURES}, f"{out_root}/models/global_metadata")
    row = spark.createDataFrame(
        [("global_model", "global", mse, n_train, n_test, feat.OBSERVED_FEATURES)],
        "model_name string, type string, mse double, n_train bigint, n_test bigint, features_used array<string>")
    return model, row


def load_global_forest(path: str):
    return RandomForestRegressionModel.load(path)


def load_global_boosted(path: str):
    return GBTRegressionModel.load(path)


def train_global_forest(spark: SparkSession, root: str, out_root: str | None = None,
                        n_trees: int = 300, max_depth: int = 8) -> DataFrame:
    """One random forest over all customers' observed features, with holdout error."""
    out_root = out_root or new_run_dir(spark, "global-forest")
    features = materialise(feat.observed_features(panel(spark, root)), f"{out_root}/features")
    return fit_global_forest(features, out_root, n_trees, max_depth)[1]


def fit_local_forests(features: DataFrame, out_root: str) -> DataFrame:
    """Fit, save and return the per-customer forest rows (results with models)."""
    models = materialise(tr.local_forests(features), f"{out_root}/models/local")
    models.select("customer_id", "mse", "status").write.mode("overwrite").parquet(f"{out_root}/metrics")
    return models


def saved_or_new_forests(features: DataFrame, out_root: str, models_root: str | None):
    """The global forest and the per-customer ones: those saved under ``models_root``, if given, else new fits."""
    if models_root:
        return (load_global_forest(f"{models_root}/models/global"),
                features.sparkSession.read.parquet(f"{models_root}/models/local"))
    return fit_global_forest(features, out_root)[0], fit_local_forests(features, out_root)


def train_local_forests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One forest per eligible customer, scored on its later months; every customer's outcome."""
    out_root = out_root or new_run_dir(spark, "local-forests")
    features = materialise(feat.observed_features(panel(spark, root)), f"{out_root}/features")
    return fit_local_forests(features, out_root).select(*RESULT_COLUMNS)


def train_local_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model per customer with at least 20 observed months."""
    return tr.local_linear(feat.observed_features(panel(spark, root)))


def dense_with_codes(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    dense = materialise(feat.dense_features(panel(spark, root)), f"{out_root}/dense")
    codes = feat.label_encoding(dense)
    return materialise(dense.join(codes, "customer_id"), f"{out_root}/dense_coded")


def fit_global_boosted(dense: DataFrame, out_root: str, rounds: int = 300):
    """Fit, evaluate and save the global boosted model on a random 20% holdout."""
    spark = dense.sparkSession
    split = materialise(splits.random_split(dense), f"{out_root}/boosted_split")
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = tr.global_boosted(train, rounds=rounds)
    scored = tr.score_global(model, test, feat.BOOSTED_GLOBAL_FEATURES, missing=tr.MISSING)
    mse = tr.holdout_mse(scored).first()["mse"]
    n_train, n_test = _split_counts(split)
    path = f"{out_root}/models/global_boosted"
    model.write().overwrite().save(path)
    _write_json(spark, {"model_path": path, "mse": mse}, f"{out_root}/models/global_boosted_metrics")
    row = spark.createDataFrame(
        [("global_model", "global_boosted", mse, n_train, n_test, feat.BOOSTED_GLOBAL_FEATURES)],
        "model_name string, type string, mse double, n_train bigint, n_test bigint, features_used array<string>")
    return model, row


def train_global_boosted(spark: SparkSession, root: str, out_root: str | None = None,
                         rounds: int = 300) -> DataFrame:
    """One boosted model over all customers' dense features plus the customer code."""
    out_root = out_root or new_run_dir(spark, "global-boosted")
    return fit_global_boosted(dense_with_codes(spark, root, out_root), out_root, rounds)[1]


def fit_local_boosted(dense: DataFrame, capped: DataFrame, out_root: str) -> DataFrame:
    rows = dense.join(capped.select("customer_id"), "customer_id", "left_semi")
    models = materialise(tr.local_boosted(rows), f"{out_root}/models/local_boosted")
    models.select("customer_id", "mse", "trained_at").write.mode("overwrite").parquet(f"{out_root}/metrics")
    return models


def train_local_boosted(spark: SparkSession, root: str, out_root: str | None = None,
                        n: int | None = splits.BOOSTED_CAP) -> DataFrame:
    """A boosted model for each of the first ``n`` eligible customers (None: all), scored on its last months."""
    out_root = out_root or new_run_dir(spark, "local-boosted")
    p = panel(spark, root)
    dense = materialise(feat.dense_features(p), f"{out_root}/dense")
    capped = splits.chosen_customers(splits.eligible_customers(p), n)
    return fit_local_boosted(dense, capped, out_root).select(*RESULT_COLUMNS, "trained_at")


def next_month_features(panel_df: DataFrame) -> DataFrame:
    """Each customer's feature row for the month after its last active month."""
    every = Window.partitionBy("customer_id")
    latest = Window.partitionBy("customer_id").orderBy(F.col("invoice_month").desc())
    last3 = latest.rowsBetween(0, 2)
    rows = panel_df.select(
        "customer_id", "invoice_month", "target",
        F.row_number().over(latest).alias("_rn"),
        F.avg("target").over(every).alias("avg_target"), F.max("target").over(every).alias("max_target"),
        F.min("target").over(every).alias("min_target"), F.count("target").over(every).alias("count_records"),
        F.when(F.count("target").over(last3) == 3, F.avg("target").over(last3)).otherwise(0.0)
        .alias("rolling_3_mean"))
    last = rows.where(F.col("_rn") == 1)
    month = F.add_months("invoice_month", 1)
    return last.select("customer_id", month.alias("forecast_month"), *calendar_features(month),
                       "avg_target", "max_target", "min_target", "count_records",
                       F.col("target").alias("lag_1"), "rolling_3_mean")


def score_routed(rows: DataFrame, local_models: DataFrame, global_model, key: str) -> DataFrame:
    """Score ``rows`` with the customer's own model where it has one, else the global model."""
    trained = local_models.where(F.col("status") == "trained").select("customer_id", F.lit(True).alias("_local"))
    routed = rows.join(trained, "customer_id", "left").withColumn("_local", F.coalesce("_local", F.lit(False)))
    routed = routed.withColumn("model_used", model_name("customer_id", F.col("_local")))
    local_rows = routed.where(F.col("_local"))
    local_pred = tr.score_local(local_rows, local_models.where(F.col("status") == "trained"),
                                feat.OBSERVED_FEATURES, key=key)
    local_out = local_rows.join(local_pred, key)
    global_out = tr.score_global(global_model, routed.where(~F.col("_local")), feat.OBSERVED_FEATURES)
    return local_out.unionByName(global_out).drop("_local")


def log_predictions(scored: DataFrame, log_root: str, logged_at: datetime, run_id: str | None = None) -> None:
    """Add every scored row to the prediction log as the part of one run.

    Logging a run again under its ``run_id`` replaces its part, so a resumed job leaves one
    row per request. Without one, each call is a run of its own.
    """
    feats = F.to_json(F.create_map(*[x for c in feat.OBSERVED_FEATURES for x in (F.lit(c), F.col(c).cast("double"))]))
    stamp = logged_at.strftime("%Y%m%d_%H%M%S")
    record = scored.select(
        F.concat(F.lit("pred_"), F.coalesce(F.col("customer_id").cast("string"), F.lit("unknown")),
                 F.lit(f"_{stamp}.json")).alias("log_file"),
        F.lit(logged_at).cast("timestamp").alias("logged_at"), "customer_id", feats.alias("features"),
        "prediction", "model_used")
    record.withColumn("run_id", F.lit(run_id or f"{stamp}-{uuid.uuid4().hex}")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(log_root)


def forecast_next_month(spark: SparkSession, root: str, out_root: str | None = None,
                        run_time: datetime | None = None, models_root: str | None = None) -> DataFrame:
    """Next-month spend forecast per customer with its own model when trained, else the global one.

    ``models_root`` names the output folder of an earlier run whose models to use; without it they are trained.
    """
    out_root = out_root or new_run_dir(spark, "forecast")
    run_time = run_time or datetime.now(timezone.utc)
    p = materialise(panel(spark, root), f"{out_root}/panel")
    features = materialise(feat.observed_features(p), f"{out_root}/features")
    global_model, local = saved_or_new_forests(features, out_root, models_root)
    rows = next_month_features(p).withColumn("request_id", F.col("customer_id"))
    scored = score_routed(rows, local, global_model, "request_id").drop("request_id")
    cols = ["customer_id", "forecast_month", "day_of_week", "week_of_year", "month", "avg_target", "max_target",
            "min_target", "count_records", "lag_1", "rolling_3_mean", "model_used", "prediction"]
    forecasts = materialise(scored.select(*cols), f"{out_root}/forecasts")
    log_predictions(forecasts, f"{out_root}/prediction_log", run_time)
    return forecasts


def score_requests_routed(spark: SparkSession, root: str, out_root: str | None = None,
                          run_time: datetime | None = None, models_root: str | None = None) -> DataFrame:
    """Score every request with its routed model and append the results to the prediction log.

    ``models_root`` names the output folder of an earlier run whose models to use; without it they are trained.
    """
    out_root = out_root or new_run_dir(spark, "score")
    run_time = run_time or datetime.now(timezone.utc)
    features = feat.observed_features(panel(spark, root))
    if not models_root:
        features = materialise(features, f"{out_root}/features")
    global_model, local = saved_or_new_forests(features, out_root, models_root)
    scored = materialise(score_requests(read_table(spark, root, "score_requests"), local, global_model, run_time),
                         f"{out_root}/scored")
    log_predictions(scored, f"{out_root}/prediction_log", run_time)
    return scored.select("request_id", "customer_id", "model_used", "prediction", "logged_at")


def score_requests(requests: DataFrame, local: DataFrame, global_model, run_time: datetime) -> DataFrame:
    """Routed predictions for ``requests`` stamped with ``run_time``."""
    scored = score_routed(requests, local, global_model, "request_id")
    return scored.withColumn("logged_at", F.lit(run_time).cast("timestamp"))


def paired_evaluation(spark: SparkSession, root: str, out_root: str | None = None,
                      rounds: int = 300, n: int | None = splits.BOOSTED_CAP) -> DataFrame:
    """Local and global boosted models compared on the same later months per customer.

    The first ``n`` eligible customers are compared, or all of them for None.
    """
    out_root = out_root or new_run_dir(spark, "paired")
    p = materialise(panel(spark, root), f"{out_root}/panel")
    dense = dense_with_codes(spark, root, out_root)
    eligible = splits.eligible_customers(p)
    capped = splits.chosen_customers(eligible, n)
    ok = eligible.where("eligible_boosted").select("customer_id")
    tail = splits.time_split_tail(dense.join(ok, "customer_id", "left_semi")) \
        .select("customer_id", "invoice_month", "is_test")
    labelled = materialise(dense.join(tail, ["customer_id", "invoice_month"], "left")
                           .withColumn("is_test", F.coalesce("is_test", F.lit(False))), f"{out_root}/paired_split")
    model = tr.global_boosted(labelled.where(~F.col("is_test")), rounds=rounds)
    test = labelled.where(F.col("is_test")).join(capped.select("customer_id"), "customer_id", "left_semi")
    scored = tr.score_global(model, test, feat.BOOSTED_GLOBAL_FEATURES, missing=tr.MISSING)
    global_err = scored.groupBy("customer_id").agg(
        F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("global_mse"))
    local = fit_local_boosted(dense.drop("cust_enc"), capped, out_root)
    return (local.select("customer_id", F.col("n_test").cast("bigint"), F.col("mse").alias("local_mse"))
            .join(global_err, "customer_id", "left"))


def route_best_model(spark: SparkSession, root: str, out_root: str | None = None,
                     n: int | None = splits.BOOSTED_CAP) -> DataFrame:
    """Per customer, the local model only where it beat the global model on the paired holdout."""
    from spendcast.operators.registry import route_best_model as route
    out_root = out_root or new_run_dir(spark, "best-route")
    routes = route(paired_evaluation(spark, root, out_root, n=n))
    return materialise(routes, f"{out_root}/registry_routes")


def fit_best_models(features: DataFrame, out_root: str, n_trees: int = 300, max_depth: int = 8) -> DataFrame:
    """Fit and save every customer's forest, a global one, and the choice between them per customer.

    The global forest learns from all rows but the later months that local models are tested
    on, so both are compared on rows that neither has seen. Returns the choices:
    ``customer_id, local_mse, global_mse, use_local`` for each customer with a local model.
    """
    local = fit_local_forests(features, out_root)
    split = splits.time_split_head(features).withColumn(
        "is_test", F.col("is_test") & (F.col("n_rows") >= splits.FOREST_MIN_MONTHS))
    split = materialise(split, f"{out_root}/best_split")
    model = tr.global_forest(split.where(~F.col("is_test")), n_trees=n_trees, max_depth=max_depth)
    model.write().overwrite().save(f"{out_root}/models/global")
    errors = tr.score_global(model, split.where("is_test"), feat.OBSERVED_FEATURES).groupBy("customer_id").agg(
        F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("global_mse"))
    choices = local.where("status = 'trained'").select("customer_id", F.col("mse").alias("local_mse")).join(
        errors, "customer_id", "left")
    return materialise(choices.withColumn("use_local", F.coalesce(F.col("local_mse") < F.col("global_mse"), F.lit(False))),
                       f"{out_root}/models/choices")


def score_with_best_models(requests: DataFrame, models_root: str, log_root: str | None = None,
                           run_time: datetime | None = None) -> DataFrame:
    """Score requests from what ``fit_best_models`` saved under ``models_root``; nothing is trained.

    A chosen model that is missing, or a missing global one, fails the run. Every scored
    request goes to the prediction log at ``log_root``, if given.
    """
    spark = requests.sparkSession
    choices = spark.read.parquet(f"{models_root}/models/choices").where("use_local").select("customer_id")
    local = spark.read.parquet(f"{models_root}/models/local").select("customer_id", "model")
    chosen = choices.join(local, "customer_id", "left").withColumn("status", F.lit("trained"))
    scored = score_routed(requests, chosen, load_global_forest(f"{models_root}/models/global"), "request_id")
    if log_root:
        scored = materialise(scored, f"{log_root}/scored-{uuid.uuid4().hex}")
        log_predictions(scored, f"{log_root}/prediction_log", run_time or datetime.now(timezone.utc))
    return scored.select("request_id", "customer_id", "model_used", "prediction")


def score_requests_best_model(spark: SparkSession, root: str, out_root: str | None = None,
                              models_root: str | None = None) -> DataFrame:
    """Score every request with the customer's own model where it beat the global one, else with the global one.

    ``models_root`` names the output folder of an earlier run whose models to use; without it they are trained first.
    """
    out_root = out_root or new_run_dir(spark, "score-best")
    if not models_root:
        models_root = out_root
        fit_best_models(materialise(feat.observed_features(panel(spark, root)), f"{out_root}/features"), out_root)
    return score_with_best_models(read_table(spark, root, "score_requests"), models_root, out_root)
