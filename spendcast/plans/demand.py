"""Demand jobs: next month's unit sales of every product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import demand
from spendcast.operators import training as tr
from spendcast.operators.features import DENSE_FEATURES
from spendcast.plans.models import materialise
from spendcast.session import new_run_dir
from spendcast.sources.tables import read_table


def forecast_demand(lines: DataFrame, out_root: str, local_trees: int = 200, global_trees: int = 300) -> DataFrame:
    """Forecast each product with its own forest where that beats the global one on its latest months.

    The global forest learns from all rows but those months. Both kinds of model are saved under
    ``out_root``. Without any month to learn from, forecasts are NULL.
    """
    split = materialise(demand.split_products(demand.demand_features(demand.monthly_units(lines))), f"{out_root}/features")
    local = materialise(demand.product_forests(split, local_trees), f"{out_root}/models/products").drop("model")
    train, asked = split.where("not is_test and not is_forecast"), split.where("is_test or is_forecast")
    if train.isEmpty():
        scored = asked.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = tr.global_forest(train, DENSE_FEATURES, n_trees=global_trees)
        model.write().overwrite().save(f"{out_root}/models/global")
        scored = tr.score_global(model, asked, DENSE_FEATURES)
    ahead = F.col("is_forecast")
    overall = scored.groupBy("stock_code").agg(
        F.max(F.when(ahead, F.col("invoice_month"))).alias("forecast_month"),
        F.max(F.when(ahead, F.col("lag_1"))).cast("long").alias("last_units"), F.max("n_rows").alias("n_rows"),
        F.avg(F.when(~ahead, F.pow(F.col("target") - F.col("prediction"), 2))).alias("global_mse"),
        F.max(F.when(ahead, F.col("prediction"))).alias("global_forecast"))
    own = F.coalesce(F.col("local_mse") < F.col("global_mse"), F.lit(False))
    return materialise(overall.join(local, "stock_code", "left").select(
        "stock_code", "forecast_month", "last_units", "n_rows", "local_mse", "global_mse",
        F.when(own, "local").otherwise("global").alias("model_used"),
        F.when(own, F.col("local_forecast")).otherwise(F.col("global_forecast")).alias("forecast")), f"{out_root}/forecasts")


def forecast_product_demand(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Next month's unit sales of every product, by the better of its own model and the global one."""
    return forecast_demand(read_table(spark, root, "invoice_lines"), out_root or new_run_dir(spark, "product-demand"))
