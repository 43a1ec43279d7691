"""Monitoring of logged predictions: statistics, feature means, drift, alerts, accuracy.

The monitor rereads the whole (growing) log on each run. Daily replays are
computed without re-scanning the log per day: the log is aggregated once per
(customer, day) or per day, and cumulative windows over days give every
run's numbers. A customer holding a large share of the log therefore costs
one row per day after the map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.text import is_json_object
from spendcast.functions.dates import utc_day
from spendcast.operators.features import OBSERVED_FEATURES

DRIFT_THRESHOLD = 0.30
DRIFT_EPSILON = 1e-5
MAX_STD = 500.0
MEAN_LO = 0.0
MEAN_HI = 3000.0
STATS_COLUMNS = ["customer_id", "model_type", "mean_prediction", "std_prediction",
                 "min_prediction", "max_prediction", "num_samples"]


def nan_to_null(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def feature_values(features: F.Column) -> F.Column:
    """The numbers of a JSON object by name, as a map of variants; NULL for any other text."""
    values = F.when(is_json_object(features), F.try_variant_get(F.try_parse_json(features), "$", "map<string,variant>"))
    return F.map_filter(values, lambda _, v: F.regexp_like(F.schema_of_variant(v), F.lit("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")))


def monitored_values(log: DataFrame) -> DataFrame:
    """The log as rows ``run_day, feature, value``: the customer id, the prediction and every feature.

    Features need no list beforehand, so one that a later record brings is monitored from
    then on; names may hold any character and differ only in case.
    """
    named = F.transform(F.map_entries(feature_values(F.col("features"))), lambda e: F.struct(
        F.concat(F.lit("feat_"), e["key"]).alias("feature"), F.try_variant_get(e["value"], "$", "double").alias("value")))
    own = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in ("customer_id", "prediction")])
    rows = with_run_day(log).select("run_day", F.explode(F.concat(own, F.coalesce(named, F.array()))).alias("x"))
    return rows.select("run_day", "x.feature", nan_to_null(F.col("x.value")).alias("value"))


def feature_keys(log: DataFrame, col: str = "features") -> list[str]:
    """Keys whose value is a JSON number in at least one record, in feature order.

    One aggregate over the log; only key names reach the driver.
    """
    names = log.select(F.explode(F.map_keys(feature_values(F.col(col)))).alias("key")).distinct()
    numeric = [r["key"] for r in names.collect()]
    known = [k for k in OBSERVED_FEATURES if k in numeric]
    return known + sorted(k for k in numeric if k not in OBSERVED_FEATURES)


def flatten_features(log: DataFrame, keys: list[str] | None = None, col: str = "features") -> DataFrame:
    """One ``feat_<key>`` double column per numeric key, NULL when absent or unusable."""
    keys = feature_keys(log, col) if keys is None else keys
    base = [F.col(c) for c in ("log_file", "logged_at", "customer_id")]
    base += [nan_to_null("prediction").alias("prediction"), F.col("model_used"),
             is_json_object(F.col(col)).alias("parse_ok")]
    parsed = log.select(*base, feature_values(F.col(col)).alias("_values"))
    value = lambda key: F.try_variant_get(F.try_element_at("_values", F.lit(key)), "$", "double")
    return parsed.select(*parsed.columns[:-1], *[nan_to_null(value(k)).alias(f"feat_{k}") for k in keys])


def feature_means(log: DataFrame) -> DataFrame:
    """Mean and count of non-NULL values of every monitored field of the log (one pass)."""
    return monitored_values(log).groupBy("feature").agg(F.avg("value").alias("mean"), F.count("value").alias("n_values"))


def _first_model_key():
    # Earliest row first; among equal times the smallest model name, NULL last.
    return F.struct(F.col("logged_at"), F.col("model_used").isNull(), F.col("model_used"))


def prediction_stats(log: DataFrame) -> DataFrame:
    """Per customer: first model used, mean, sample deviation, min, max and row count."""
    p = nan_to_null("prediction")
    return log.groupBy("customer_id").agg(
        F.min_by("model_used", _first_model_key()).alias("model_type"),
        F.avg(p).alias("mean_prediction"),
        F.stddev_samp(p).alias("std_prediction"),
        F.min(p).alias("min_prediction"),
        F.max(p).alias("max_prediction"),
        F.count(F.lit(1)).alias("num_samples"),
    ).select(*STATS_COLUMNS)


def detect_drift(current: DataFrame, previous: DataFrame, threshold: float = DRIFT_THRESHOLD,
                 absolute: bool = False) -> DataFrame:
    """Columns whose mean moved by more than ``threshold`` relative to the previous run.

    The denominator is the signed previous mean (plus a small epsilon), so a
    negative baseline never drifts unless ``absolute`` is set. Columns missing
    on either side are skipped.
    """
    prev = previous.select("feature", F.col("mean").alias("previous_mean"))
    cur = current.select("feature", F.col("mean").alias("current_mean"))
    denom = F.col("previous_mean") + F.lit(DRIFT_EPSILON)
    if absolute:
        denom = F.abs(F.col("previous_mean")) + F.lit(DRIFT_EPSILON)
    score = F.try_divide(F.abs(F.col("current_mean") - F.col("previous_mean")), denom)
    return (prev.join(cur, "feature")
            .where(F.col("previous_mean").isNotNull() & F.col("current_mean").isNotNull())
            .select("feature", "previous_mean", "current_mean", score.alias("drift_score"))
            .where(F.col("drift_score") > threshold)
            .withColumn("status", F.lit("DRIFT DETECTED")))


def alert_candidates(stats: DataFrame, max_std: float = MAX_STD, lo: float = MEAN_LO,
                     hi: float = MEAN_HI) -> DataFrame:
    """Both alert kinds for every customer, with ``active`` telling whether it fires."""
    vol_msg = F.format_string("customer %d: prediction deviation %.2f exceeds %.2f",
                              F.col("customer_id"), F.col("std_prediction"), F.lit(max_std))
    sus_msg = F.format_string("customer %d: mean prediction %.2f outside [%.2f, %.2f]",
                              F.col("customer_id"), F.col("mean_prediction"), F.lit(lo), F.lit(hi))
    vol = F.struct(F.lit("volatility").alias("alert_type"), F.col("std_prediction").alias("value"),
                   vol_msg.alias("message"),
                   F.coalesce(F.col("std_prediction") > max_std, F.lit(False)).alias("active"))
    sus = F.struct(F.lit("suspicious_mean").alias("alert_type"), F.col("mean_prediction").alias("value"),
                   sus_msg.alias("message"),
                   F.coalesce((F.col("mean_prediction") > hi) | (F.col("mean_prediction") < lo),
                              F.lit(False)).alias("active"))
    return stats.select("customer_id", F.explode(F.array(vol, sus)).alias("a")).select(
        "customer_id", "a.alert_type", "a.value", "a.message", "a.active")


def prediction_alerts(stats: DataFrame, max_std: float = MAX_STD, lo: float = MEAN_LO,
                      hi: float = MEAN_HI) -> DataFrame:
    """A volatility alert when the deviation exceeds ``max_std``; a suspicious-mean alert
    when the mean is above ``hi`` or below ``lo``. Both can fire; NULLs fire nothing."""
    return alert_candidates(stats, max_std, lo, hi).where("active").drop("active")


def with_run_day(log: DataFrame, col: str = "logged_at") -> DataFrame:
    return log.withColumn("run_day", utc_day(col))


def _day_range(days: DataFrame) -> DataFrame:
    """One row: first and last run day."""
    return days.agg(F.min("run_day").alias("first_day"), F.max("run_day").alias("last_day"))


def daily_history(log: DataFrame) -> DataFrame:
    """Every daily run's per-customer statistics, as if the monitor ran at each day's end.

    The log is reduced to one row per (customer, day); cumulative windows over
    each customer's days then give every run. Deviations are combined from
    per-day moments around a per-customer shift, which keeps them stable.
    """
    p = nan_to_null("prediction")
    daily = with_run_day(log).groupBy("customer_id", "run_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("n"),
        F.sum(p).alias("s"),
        (F.coalesce(F.var_samp(p), F.lit(0.0)) * (F.count(p) - 1)).alias("m2"),
        F.min(p).alias("lo"), F.max(p).alias("hi"),
        F.min(_first_model_key()).alias("first_key"),
    )
    cust = Window.partitionBy("customer_id")
    daily = daily.withColumn("shift", F.coalesce(F.sum("s").over(cust) / F.sum("n").over(cust), F.lit(0.0)))
    mean_i = F.col("s") / F.col("n")
    daily = daily.select(
        "customer_id", "run_day", "rows", "n", "lo", "hi", "first_key",
        F.when(F.col("n") > 0, F.col("s") - F.col("n") * F.col("shift")).otherwise(0.0).alias("s1"),
        F.when(F.col("n") > 0, F.col("m2") + F.col("n") * F.pow(mean_i - F.col("shift"), 2))
        .otherwise(0.0).alias("s2"),
        "shift")
    span = _day_range(daily)
    grid = (daily.groupBy("customer_id").agg(F.min("run_day").alias("start"))
            .crossJoin(F.broadcast(span))
            .select("customer_id", F.explode(F.sequence("start", "last_day")).alias("run_day")))
    filled = grid.join(daily, ["customer_id", "run_day"], "left")
    w = (Window.partitionBy("customer_id").orderBy("run_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum("n").over(w)
    s1 = F.sum("s1").over(w)
    s2 = F.sum("s2").over(w)
    shift = F.max("shift").over(Window.partitionBy("customer_id"))
    cum = filled.select(
        "run_day", "customer_id",
        F.min("first_key").over(w).getField("model_used").alias("model_type"),
        F.when(n > 0, shift + s1 / n).alias("mean_prediction"),
        F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), (s2 - s1 * s1 / n) / (n - 1)))).alias("std_prediction"),
        F.min("lo").over(w).alias("min_prediction"),
        F.max("hi").over(w).alias("max_prediction"),
        F.sum("rows").over(w).cast("bigint").alias("num_samples"),
    )
    return cum


def daily_sums(log: DataFrame) -> DataFrame:
    """Sum and count of every monitored field per day: ``run_day, feature, s, n``."""
    return monitored_values(log).groupBy("run_day", "feature").agg(F.sum("value").alias("s"), F.count("value").alias("n"))


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Cumulative mean per feature at the end of each day on which it occurs."""
    w = Window.partitionBy("feature").orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("run_day", "feature", F.try_divide(F.sum("s").over(w), F.sum("n").over(w)).alias("mean"),
                       F.sum("n").over(w).alias("n_values"))


def daily_drift(log: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Each day's run compared with the previous day's cumulative means."""
    return drift_from_daily_means(means_from_sums(daily_sums(log)), threshold)


def drift_from_daily_means(means: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Drift rows from cumulative per-day means ``run_day, feature, mean``."""
    w = Window.partitionBy("feature").orderBy("run_day")
    pairs = means.select("run_day", "feature", F.lag("mean").over(w).alias("previous_mean"),
                         F.col("mean").alias("current_mean"))
    score = F.try_divide(F.abs(F.col("current_mean") - F.col("previous_mean")),
                         F.col("previous_mean") + F.lit(DRIFT_EPSILON))
    return (pairs.where(F.col("previous_mean").isNotNull() & F.col("current_mean").isNotNull())
            .select("run_day", "feature", "previous_mean", "current_mean", score.alias("drift_score"))
            .where(F.col("drift_score") > threshold)
            .withColumn("status", F.lit("DRIFT DETECTED")))


def with_actual_spend(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """Log rows with ``actual``, the spend of the forecast month; NULL where there is none to compare with.

    A prediction forecasts the month ``feat_month`` of the year it was logged in and is
    matched with the customer's spend in exactly that month, or not at all.
    """
    month = F.col("feat_month")
    valid = month.isin(*map(float, range(1, 13))) & (F.abs("prediction") < float("inf"))
    rows = parsed.withColumn(
        "invoice_month", F.when(valid, F.make_date(F.year("logged_at"), month.cast("int"), F.lit(1))))
    return rows.join(panel.select("customer_id", "invoice_month", F.col("target").alias("actual")),
                     ["customer_id", "invoice_month"], "left")


def degraded_models(scored: DataFrame, current: DataFrame, limit: float = DRIFT_THRESHOLD) -> DataFrame:
    """Customers whose own model errs more on logged predictions than it did at training.

    ``scored`` comes from ``with_actual_spend``, ``current`` holds the current training
    results. Only predictions of the customer's own model count. ``degraded`` says whether
    the live error exceeds the trained one by more than ``limit``, as a share.
    """
    own = scored.where(F.col("model_used") == F.concat(F.lit("customer_"), F.col("customer_id").cast("string"), F.lit("_model")))
    live = own.where("actual is not null").groupBy("customer_id").agg(
        F.count("*").alias("n_matched"), F.avg(F.pow(F.col("prediction") - F.col("actual"), 2)).alias("live_mse"))
    trained = current.where((F.col("status") == "trained") & nan_to_null("mse").isNotNull()).select(
        "customer_id", F.col("mse").alias("trained_mse"))
    return live.join(trained, "customer_id").withColumn("degraded", F.col("live_mse") > (1 + limit) * F.col("trained_mse"))


def accuracy_by_run(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """MSE, MAE and MAPE of logged predictions against actual monthly spend, per daily run.

    There is one run per calendar day from the first to the last with rows; it covers every
    row logged by the end of that day. MAPE skips zero actuals. ``previous_mse`` is the
    preceding day's MSE.
    """
    scored = with_run_day(with_actual_spend(parsed, panel))
    err = F.col("prediction") - F.col("actual")
    per_day = scored.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("n_pred"),
        F.count("actual").alias("n_matched"),
        F.sum(F.pow(err, 2)).alias("se"),
        F.sum(F.abs(err)).alias("ae"),
        F.sum(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))).alias("ape"),
        F.count(F.when(F.col("actual") != 0, F.lit(1))).alias("n_ape"),
    )
    days = per_day.agg(F.explode(F.sequence(F.min("run_day"), F.max("run_day"))).alias("run_day"))
    per_day = days.join(per_day, "run_day", "left")
    w = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.select(
        "run_day",
        F.sum("n_pred").over(w).alias("n_predictions"),
        F.sum("n_matched").over(w).alias("n_matched"),
        F.try_divide(F.sum("se").over(w), F.sum("n_matched").over(w)).alias("mse"),
        F.try_divide(F.sum("ae").over(w), F.sum("n_matched").over(w)).alias("mae"),
        F.try_divide(F.sum("ape").over(w), F.sum("n_ape").over(w)).alias("mape"),
    )
    return cum.withColumn("previous_mse", F.lag("mse").over(Window.orderBy("run_day")))
