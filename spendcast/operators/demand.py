"""Monthly unit sales per product, their features, and one forest per product.

A product's months run from its first sale to the last month of all sales. One more month
is added after them, so the forecast row gets its features by the same rules as the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import month_start
from spendcast.operators import learners
from spendcast.operators.features import DENSE_FEATURES, dense_features
from spendcast.operators.panel import with_invoice_time
from spendcast.operators.training import fit_partitions
from spendcast.session import ship_package

MIN_ROWS = 12
PRODUCT_MODELS = ("stock_code string, n_train long, n_test long, local_mse double, local_forecast double, model binary")


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units per product and month over all lines with a good date; refunds subtract."""
    dated = with_invoice_time(lines).where("invoice_ts is not null")
    return dated.groupBy("stock_code", month_start(F.to_date("invoice_ts")).alias("invoice_month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def demand_features(units: DataFrame) -> DataFrame:
    """Gap-filled features per product and month, and a row for the month to forecast, marked ``is_forecast``."""
    end = units.agg(F.add_months(F.max("invoice_month"), 1).alias("forecast_month"))
    ahead = units.select("stock_code").distinct().crossJoin(F.broadcast(end)).select("stock_code", "forecast_month", F.lit(0.0))
    known = units.select("stock_code", "invoice_month", F.col("units").cast("double").alias("target"))
    rows = dense_features(known.union(ahead).withColumnRenamed("stock_code", "customer_id"))
    return (rows.withColumnRenamed("customer_id", "stock_code").fillna(0.0).crossJoin(F.broadcast(end))
            .withColumn("is_forecast", F.col("invoice_month") == F.col("forecast_month")).drop("forecast_month"))


def split_products(features: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Add ``n_rows`` and ``is_test``: the last fifth of a product's rows, if it has ``min_rows``."""
    sizes = features.where("not is_forecast").groupBy("stock_code").agg(
        F.count("*").alias("n_rows"), F.sort_array(F.collect_list("invoice_month")).alias("months"))
    first = F.get("months", F.col("n_rows").cast("int") - F.greatest(F.lit(1), F.floor(F.col("n_rows") / 5)).cast("int"))
    first_test = sizes.select("stock_code", "n_rows", F.when(F.col("n_rows") >= min_rows, first).alias("first_test"))
    return features.join(first_test, "stock_code", "left").select(
        *features.columns, F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce(~F.col("is_forecast") & (F.col("invoice_month") >= F.col("first_test")), F.lit(False)).alias("is_test"))


def product_forests(split: DataFrame, n_trees: int = 200, max_depth: int = 6, seed: int = 42,
                    min_rows: int = MIN_ROWS) -> DataFrame:
    """A forest for each product with enough rows, its error over the test rows and its forecast.

    Each product's random stream follows from its code, so results don't depend on other products.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        code, rows = rows["stock_code"].iloc[0], rows.sort_values("invoice_month")
        X, y = rows[DENSE_FEATURES].to_numpy("float64"), rows["target"].to_numpy("float64")
        ahead, test = rows["is_forecast"].to_numpy(bool), rows["is_test"].to_numpy(bool)
        train = ~(ahead | test)
        model = learners.fit_forest(X[train], y[train], n_trees, max_depth, seed=[seed, zlib.crc32(code.encode())])
        error = np.mean((learners.predict(model, X[test]) - y[test]) ** 2)
        return pd.DataFrame([(code, int(train.sum()), int(test.sum()), float(error),
                              float(learners.predict(model, X[ahead])[0]), learners.dumps(model))],
                            columns=["stock_code", "n_train", "n_test", "local_mse", "local_forecast", "model"])

    ship_package(split.sparkSession)
    rows = split.where(F.col("n_rows") >= min_rows).select("stock_code", "invoice_month", "target", "is_forecast", "is_test",
                                                           *DENSE_FEATURES)
    return rows.repartition(fit_partitions(rows), "stock_code").groupBy("stock_code").applyInPandas(fit, PRODUCT_MODELS)
