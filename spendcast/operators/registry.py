"""Model store listing, training results, the registry, summaries and routing.

The registry holds one slim row per customer. Routing joins requests to it
on ``customer_id`` and never to model payloads, so each model travels once,
at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from spendcast.functions.text import is_json_object
from spendcast.operators.monitor import nan_to_null
from spendcast.operators.ranking import exact_median

DEFAULT_GLOBAL_MSE = 742184.5620119626
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]

METADATA_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("features_used", T.ArrayType(T.StringType())),
])


def _integer_text(c: F.Column) -> F.Column:
    """An integer from text such as ``12347`` or ``12347.0``; NULL otherwise."""
    d = c.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def current_results(metrics: DataFrame) -> DataFrame:
    """One row per customer: the training result with the greatest ``recorded_at``.

    Ties on time are broken by status then mse, so the choice is deterministic
    and merging batches in any order gives the same rows.
    """
    order = F.struct("recorded_at", "status", F.coalesce(nan_to_null("mse"), F.lit(float("-inf"))))
    best = metrics.groupBy("customer_id").agg(
        F.max_by(F.struct("mse", "status", "recorded_at"), order).alias("b"))
    return best.select("customer_id", "b.mse", "b.status", "b.recorded_at")


def merge_results(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the stored current rows; newer ``recorded_at`` wins."""
    cols = ["customer_id", "mse", "status", "recorded_at"]
    return current_results(stored.select(*cols).unionByName(batch.select(*cols)))


def training_summary(current: DataFrame) -> DataFrame:
    """Customers trained and skipped among the current results."""
    return current.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("status") == "trained").alias("n_trained"),
        F.count_if(F.col("status") != "trained").alias("n_skipped"),
        F.count_if(F.col("status") == "not_enough_data").alias("n_not_enough_data"),
        F.count_if(F.col("status").startswith("error:")).alias("n_error"))


def trained_errors(current: DataFrame) -> DataFrame:
    """Current rows with status ``trained`` and a real mse."""
    return current.where((F.col("status") == "trained") & nan_to_null("mse").isNotNull())


def local_vs_global(current: DataFrame, global_mse: float = DEFAULT_GLOBAL_MSE) -> DataFrame:
    """Trained count, mean and exact median error, and how many beat ``global_mse``."""
    trained = trained_errors(current)
    g = F.lit(float(global_mse))
    counts = trained.agg(
        F.count(F.lit(1)).alias("n_trained"), F.avg("mse").alias("mean_mse"),
        F.count_if(F.col("mse") < g).alias("n_better"), F.count_if(F.col("mse") > g).alias("n_worse"))
    return counts.crossJoin(exact_median(trained, "mse")).select(
        g.alias("global_mse"), "n_trained", "mean_mse", F.col("median").alias("median_mse"),
        "n_better", "n_worse")


def mse_distribution(current: DataFrame) -> DataFrame:
    """Counts and shares of trained customers per power-of-ten band of error."""
    trained = trained_errors(current)
    band = F.when(F.col("mse") > 0, F.floor(F.log10("mse")).cast("int"))
    counts = trained.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_customers"))
    total = trained.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "band", F.when(F.col("band").isNotNull(), F.pow(F.lit(10.0), F.col("band"))).alias("lower"),
        "n_customers", (F.col("n_customers") / F.col("_total")).alias("share"))


def approx_quantiles(current: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate error quantiles from a mergeable sketch (bounded memory per task)."""
    trained = trained_errors(current)
    q = trained.agg(F.percentile_approx("mse", list(quantiles), accuracy).alias("v"),
                    F.count(F.lit(1)).alias("n"))
    return (q.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                                           F.col("v").alias("mse"))).alias("z"))
            .select(F.col("z.quantile").alias("quantile"), F.col("z.mse").alias("mse")))
