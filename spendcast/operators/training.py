"""Training and scoring: per-customer models in grouped tasks, global models in MLlib.

Per-customer fits are ``groupBy(customer_id).applyInArrow``: one task gets a
customer's feature rows (its months), fits a small NumPy model and returns one
result row with the serialised model. Rows are hash-repartitioned on the key
first, so CPU-heavy fits spread over all cores instead of the few tasks that
byte-based coalescing would leave. Global models are MLlib estimators over
all customers' rows.

Scoring routes requests on the slim registry first; local models then meet
their requests in a cogroup, so each model is shipped and decoded once per
group. Customers with many requests are split into several groups (salting),
each receiving a copy of the model.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import learners
from spendcast.operators.features import BOOSTED_GLOBAL_FEATURES, DENSE_FEATURES, OBSERVED_FEATURES
from spendcast.session import ship_package

MISSING = -1.0e12  # stands for a missing value in tree features; below any real value

RESULT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("train_min", T.DoubleType()),
    T.StructField("train_max", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("features_used", T.ArrayType(T.StringType())),
    T.StructField("model", T.BinaryType()),
])


def fit_partitions(df: DataFrame) -> int:
    """Task count for CPU-heavy grouped fits: a few tasks per available core."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism * 4)


def _matrix(rows: pa.Table, cols: list[str], missing: float = MISSING) -> np.ndarray:
    X = np.stack([rows[c].to_numpy().astype("float64") for c in cols], axis=1)
    X[np.isnan(X)] = missing
    return X


def _grouped_fit(features: DataFrame, cols: list[str], test_rows, fit, min_rows: int = 1) -> DataFrame:
    """A model for every customer with ``min_rows`` rows or more; the others never reach Python.

    ``test_rows`` gives how many of a customer's ``n`` rows, its last ones, are for testing; ``fit``
    gets the customer and the features and targets of the rest. Groups come as Arrow tables:
    they are small, so making data frames of them would take a good part of the time.
    """
    result = pa.schema([("customer_id", pa.int64()), ("status", pa.string()), ("n_train", pa.int64()), ("n_test", pa.int64()),
                        ("mse", pa.float64()), ("train_min", pa.float64()), ("train_max", pa.float64()),
                        ("trained_at", pa.timestamp("us", "UTC")), ("features_used", pa.list_(pa.string())),
                        ("model", pa.binary())])

    def fit_one(rows: pa.Table) -> pa.Table:
        row = {"customer_id": rows["customer_id"][0].as_py(), "trained_at": datetime.now(timezone.utc)}
        try:
            by_month = np.argsort(rows["invoice_month"].to_numpy(), kind="stable")
            X = _matrix(rows, cols)[by_month]
            y = rows["target"].to_numpy().astype("float64")[by_month]
            n_test = test_rows(len(y))
            n_train = len(y) - n_test
            if n_train < 1:
                raise ValueError("no training rows")
            model = fit(row["customer_id"], X[:n_train], y[:n_train])
            err = float(np.mean((learners.predict(model, X[n_train:]) - y[n_train:]) ** 2))
            row |= {"status": "trained", "n_train": n_train, "n_test": n_test, "mse": err, "features_used": cols,
                    "train_min": float(y[:n_train].min()), "train_max": float(y[:n_train].max()), "model": learners.dumps(model)}
        except Exception as exc:  # a failing customer must not stop the others
            row["status"] = f"error:{exc}"
        return pa.Table.from_pylist([row], result)

    ship_package(features.sparkSession)
    spread = features.select("customer_id", "invoice_month", "target", *cols).repartition(fit_partitions(features), "customer_id")
    if min_rows > 1:
        counted = spread.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
        spread = counted.where(F.col("_rows") >= min_rows).drop("_rows")
    return spread.groupBy("customer_id").applyInArrow(fit_one, RESULT_SCHEMA)


def local_forests(features: DataFrame, feature_cols=OBSERVED_FEATURES, n_trees: int = 200,
                  max_depth: int = 6, seed: int = 42, min_rows: int = 10,
                  train_share: float = 0.8) -> DataFrame:
    """One forest per customer with at least ``min_rows`` rows, fitted on its earlier months.

    Train rows are the first ``floor(train_share * n)``; the mse is over the
    rest. Fewer rows give ``not_enough_data``; a failed fit gives
    ``error:<message>`` and the other customers still finish. Each customer's
    random stream is seeded by (seed, customer), so results do not depend on
    partitioning or on other customers.
    """
    cols = list(feature_cols)
    tenths = int(round(train_share * 10))

    def fit(customer: int, X: np.ndarray, y: np.ndarray):
        return learners.fit_forest(X, y, n_trees, max_depth, seed=[seed, customer])

    given = {"customer_id": F.col("customer_id"), "status": F.lit("not_enough_data"), "trained_at": F.current_timestamp()}
    few = features.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") < min_rows).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA])
    return _grouped_fit(features, cols, lambda n: n - (n * tenths) // 10, fit, min_rows).unionByName(few)


def local_boosted(features: DataFrame, feature_cols=DENSE_FEATURES, rounds: int = 300, rate: float = 0.05,
                  max_depth: int = 6, min_leaf: int = 20, feature_fraction: float = 0.9,
                  seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """One boosted model per customer; the last ``max(1, floor(test_share * n))`` months are test."""
    cols = list(feature_cols)
    tenths = int(round(test_share * 10))

    def fit(customer: int, X: np.ndarray, y: np.ndarray):
        return learners.fit_boosted(X, y, rounds, rate, max_depth, min_leaf, feature_fraction, seed=[seed, customer])

    return _grouped_fit(features, cols, lambda n: max(1, (n * tenths) // 10), fit)


def local_linear(features: DataFrame, feature_cols=OBSERVED_FEATURES, min_rows: int = 20) -> DataFrame:
    """Least squares with intercept per customer with at least ``min_rows`` rows, on all rows."""
    cols = list(feature_cols)
    schema = "customer_id bigint, n_rows bigint, train_mse double, coefficients array<double>"

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=["customer_id", "n_rows", "train_mse", "coefficients"])
        X = pdf[cols].astype("float64").fillna(0.0).to_numpy()
        y = pdf["target"].to_numpy(dtype="float64")
        coef, fitted = learners.fit_linear(X, y)
        return pd.DataFrame([{"customer_id": int(pdf["customer_id"].iloc[0]), "n_rows": len(pdf),
                              "train_mse": float(np.mean((y - fitted) ** 2)), "coefficients": coef.tolist()}])

    ship_package(features.sparkSession)
    spread = features.select("customer_id", "target", *cols).repartition(fit_partitions(features), "customer_id")
    return spread.groupBy("customer_id").applyInPandas(fit_one, schema)


def assemble(df: DataFrame, cols, missing: float | None = 0.0, out: str = "features") -> DataFrame:
    """``df`` plus a feature vector column for MLlib; NULL features become ``missing``.

    The vector is built from double copies of the feature columns, so the
    columns themselves keep their types.
    """
    cols = list(cols)
    typed_cols = [f"_vec_{c}" for c in cols]
    typed = df.withColumns({t: F.col(c).cast("double") for t, c in zip(typed_cols, cols)})
    if missing is not None:
        typed = typed.fillna(missing, subset=typed_cols)
    assembled = VectorAssembler(inputCols=typed_cols, outputCol=out, handleInvalid="keep").transform(typed)
    return assembled.drop(*typed_cols)


def sized(df: DataFrame, rows_per_partition: int = 200_000, min_rows_per_partition: int = 1_000,
          small_partitions: int = 8) -> DataFrame:
    """Repartition by content for an iterative fit (one count job).

    One partition per ``rows_per_partition`` rows, but up to ``small_partitions`` while each
    still holds ``min_rows_per_partition`` rows: tree fits are CPU-bound per level, so a small
    table on one partition leaves every other core idle. Sampling follows partitions and
    their order, so both depend on the rows alone: equal rows give equal models on any cluster.
    """
    n = df.count()
    parts = max(math.ceil(n / rows_per_partition), min(small_partitions, n // min_rows_per_partition), 1)
    spread = F.xxhash64(*df.columns)
    return df.repartition(parts, spread).sortWithinPartitions(spread)


def global_forest(train: DataFrame, feature_cols=OBSERVED_FEATURES, n_trees: int = 300, max_depth: int = 8,
                  seed: int = 42, max_bins: int = 32, max_memory_mb: int = 64, rows_per_partition: int = 100_000):
    """MLlib random forest over all customers' rows; every feature a candidate at every split.

    ``max_memory_mb`` bounds each task's split-statistics buffer; several tasks
    share one executor heap, so it stays well below MLlib's default. MLlib caches a
    count and a node per row and tree, over 2 KB a row with 300 trees, so partitions
    have fewer rows than in other fits.
    """
    data = sized(assemble(train, feature_cols).select("features", F.col("target").alias("label")), rows_per_partition).cache()
    rf = RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all",
                               subsamplingRate=1.0, bootstrap=True, maxBins=max_bins, maxMemoryInMB=max_memory_mb,
                               cacheNodeIds=True)
    model = rf.fit(data)
    data.unpersist()
    return model


def global_boosted(train: DataFrame, feature_cols=BOOSTED_GLOBAL_FEATURES, rounds: int = 300,
                   rate: float = 0.05, max_depth: int = 6, min_leaf: int = 20,
                   feature_fraction: float = 0.9, seed: int = 42, max_bins: int = 32, max_memory_mb: int = 64):
    """MLlib gradient-boosted trees; missing lags take a value below every real one."""
    data = sized(assemble(train, feature_cols, missing=MISSING).select("features", F.col("target").alias("label")))
    data = data.cache()
    gbt = GBTRegressor(maxIter=rounds, stepSize=rate, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                       featureSubsetStrategy=str(feature_fraction), subsamplingRate=1.0, seed=seed,
                       maxBins=max_bins, maxMemoryInMB=max_memory_mb, cacheNodeIds=False, checkpointInterval=10)
    model = gbt.fit(data)
    data.unpersist()
    return model


def score_global(model, rows: DataFrame, feature_cols, missing: float = 0.0) -> DataFrame:
    """``rows`` plus ``prediction`` from an MLlib model."""
    out = model.transform(assemble(rows, feature_cols, missing=missing))
    return out.drop("features")


def holdout_mse(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: mean squared error and row count."""
    return scored.agg(F.avg(F.pow(F.col(target) - F.col(prediction), 2)).alias("mse"),
                      F.count(F.lit(1)).alias("n"))


def _with_models(rows: DataFrame, models: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Each group of ``rows`` that has any, given to ``function`` with the rows of ``models`` of the same keys.

    Models are small but take long to apply, so both sides are dealt over all cores. Groups
    come as Arrow tables, as in the fits.
    """
    ship_package(rows.sparkSession)
    result = pa.schema([("id", pa.int64()), ("value", pa.float64())])
    names = [column.split()[0] for column in schema.split(", ")]

    def apply(group: pa.Table, model: pa.Table) -> pa.Table:
        found = function(group, model) if group.num_rows else result.empty_table()
        return found.cast(result).rename_columns(names)

    left, right = (side.repartition(fit_partitions(side), *keys).groupBy(*keys) for side in (rows, models))
    return left.cogroup(right).applyInArrow(apply, schema)


def score_local(requests: DataFrame, models: DataFrame, feature_cols=OBSERVED_FEATURES,
                rows_per_group: int = 50_000, key: str = "request_id") -> DataFrame:
    """Predictions of each customer's own model for its requests.

    ``requests`` need ``customer_id``, ``key`` and the feature columns;
    ``models`` one row per customer with ``model``. A request whose model is
    absent fails the run. Customers with more than ``rows_per_group`` requests
    are split into several groups, each receiving a copy of the model.
    """
    cols = list(feature_cols)
    counts = requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    salts = counts.select("customer_id", F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_group))
                          .cast("int").alias("_salts"))
    salted = (requests.join(salts, "customer_id")
              .withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.col("_salts")).cast("int"))
              .select("customer_id", "_salt", key, *cols))
    copies = (models.select("customer_id", "model").join(salts, "customer_id")
              .select("customer_id", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"), "model"))

    def score(reqs: pa.Table, mdl: pa.Table) -> pa.Table:
        if not mdl.num_rows or not mdl["model"][0].is_valid:
            raise RuntimeError(f"routed model for customer {reqs['customer_id'][0]} cannot be loaded")
        model = learners.loads(mdl["model"][0].as_py())
        return pa.table({"id": reqs[key], "value": learners.predict(model, _matrix(reqs, cols, 0.0))})

    return _with_models(salted, copies, ["customer_id", "_salt"], score, f"{key} long, prediction double")


def local_errors(rows: DataFrame, models: DataFrame, feature_cols=OBSERVED_FEATURES) -> DataFrame:
    """Mean squared error of each customer's own model over its ``rows``, which are its months.

    Customers without rows or without a model are left out, and never reach Python.
    """
    cols = list(feature_cols)

    def measure(tested: pa.Table, mdl: pa.Table) -> pa.Table:
        by_month = np.argsort(tested["invoice_month"].to_numpy(), kind="stable")
        predicted = learners.predict(learners.loads(mdl["model"][0].as_py()), _matrix(tested, cols)[by_month])
        error = np.mean((predicted - tested["target"].to_numpy().astype("float64")[by_month]) ** 2)
        return pa.table({"id": tested["customer_id"][:1], "value": [float(error)]})

    tested = rows.select("customer_id", "invoice_month", "target", *cols).join(models.select("customer_id"), "customer_id", "left_semi")
    return _with_models(tested, models.select("customer_id", "model"), ["customer_id"], measure, "customer_id long, mse double")
