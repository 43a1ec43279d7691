"""Keeping per-customer models current: a store of models that an export changes only where it must.

The store holds the monthly sums of every export, one row per model ever fitted, and one
result row per customer and export. The newest result names the model that counts, so new
exports only add files, and models of untouched customers stay as they are. A refitted
model serves once a comparison with the serving one, on months new to both, favours it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.ids import model_name
from spendcast.operators import features as feat
from spendcast.operators import panel as pnl
from spendcast.operators import splits
from spendcast.operators import training as tr
from spendcast.plans.models import fit_global_forest, load_global_forest, materialise
from spendcast.session import new_run_dir
from spendcast.sources.files import exists
from spendcast.sources.tables import SCHEMAS, read_or_empty, read_table, table_path

SPEND_SCHEMA = "customer_id long, invoice_month date, spend decimal(38,4), export string"
RESULTS_SCHEMA = ("customer_id long, status string, n_train long, n_test long, mse double, features_used array<string>, "
                  "model_path string, number long, export string")
DECISIONS_SCHEMA = ("customer_id long, old_model string, n_test long, old_mse double, new_mse double, promoted boolean, "
                    "export string")


class ModelStore:
    """Per-customer forests under ``path``, brought up to date one export at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _all_results(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/results", RESULTS_SCHEMA)

    def results(self) -> DataFrame:
        """The current result of every customer, with the path of the models it belongs to."""
        stored = self._all_results()
        values = F.struct(*[name for name in stored.columns if name != "customer_id"])
        newest = stored.groupBy("customer_id").agg(F.max_by(values, "number").alias("r"))
        return newest.select("customer_id", "r.*")

    def models(self) -> DataFrame:
        """The current model rows of all trained customers."""
        stored = self.spark.read.parquet(f"{self.path}/models")
        current = self.results().where("status = 'trained'").select("customer_id", "export")
        return stored.join(current, ["customer_id", "export"])

    def add_export(self, lines: DataFrame, export: str) -> None:
        """Refit the customers that ``lines`` has usable lines of, on all their lines so far.

        The results are written last and commit the export: one that is in them already
        changes nothing, and one that was stopped before is done again.
        """
        if not self._all_results().where(F.col("export") == export).isEmpty():
            return
        pnl.monthly_sums(pnl.usable_lines(lines)).withColumn("spend", F.col("spend").cast("decimal(38,4)")) \
            .write.mode("overwrite").parquet(f"{self.path}/spend/export={export}")
        spend = self.spark.read.schema(SPEND_SCHEMA).parquet(f"{self.path}/spend")
        touched = spend.where(F.col("export") == export).select("customer_id").distinct()
        sums = spend.join(touched, "customer_id", "left_semi").groupBy("customer_id", "invoice_month").agg(
            F.sum("spend").alias("spend"))
        folder = f"{self.path}/models/export={export}"
        features = materialise(feat.observed_features(pnl.as_panel(sums)), f"{self.path}/features/export={export}")
        tr.local_forests(features).write.mode("overwrite").parquet(folder)
        number = self._all_results().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        self.spark.read.schema(tr.RESULT_SCHEMA).parquet(folder).select(
            "customer_id", "status", "n_train", "n_test", "mse", "features_used",
            F.when(F.col("status") == "trained", F.lit(folder)).alias("model_path"), F.lit(number).cast("long").alias("number"),
            F.lit(export).alias("export")).write.mode("append").parquet(f"{self.path}/results")

    def decisions(self) -> DataFrame:
        """Every comparison made so far of a refitted model with the one that served."""
        return read_or_empty(self.spark, f"{self.path}/decisions", DECISIONS_SCHEMA)

    def serving(self) -> DataFrame:
        """The export whose model serves each customer, and its path: the newest that was promoted.

        Models of the first export serve without a comparison. Customers not listed have the global model.
        """
        fitted = self._all_results().where("status = 'trained'").select("customer_id", "export", "number", "model_path")
        judged = fitted.join(self.decisions().select("customer_id", "export", "promoted"), ["customer_id", "export"], "left")
        allowed = judged.where(F.coalesce("promoted", F.col("number") == 1))
        return allowed.groupBy("customer_id").agg(F.max_by(F.struct("export", "model_path"), "number").alias("s")).select(
            "customer_id", "s.*")

    def models_of(self, exports: DataFrame) -> DataFrame:
        """The stored model rows named by ``customer_id`` and ``export``."""
        return self.spark.read.parquet(f"{self.path}/models").join(exports.select("customer_id", "export"), ["customer_id", "export"])

    def promote(self, export: str, global_path: str) -> DataFrame:
        """Let the newest export's models serve where they beat the serving ones; one row per refitted customer.

        The test rows are the later months held back from the refit, as far as no earlier
        export has a line of the customer in them, so no compared model was trained on them.
        Without such rows, or with equal errors, the old model stays. ``global_path`` holds the
        global forest, which serves customers without a model of their own. Decisions are made
        once per export; the ``registry`` then lists which model serves whom.
        """
        if self.decisions().where(F.col("export") == export).isEmpty():
            self._compare(export, global_path).write.mode("overwrite").parquet(f"{self.path}/decisions/export={export}")
        self._register(export, global_path)
        return self.decisions().where(F.col("export") == export).drop("export")

    def _compare(self, export: str, global_path: str) -> DataFrame:
        refitted = self._all_results().where((F.col("export") == export) & (F.col("status") == "trained")).select(
            "customer_id", "export")
        served = self.serving().join(refitted.select("customer_id"), "customer_id", "left_semi")
        sums = (self.spark.read.schema(SPEND_SCHEMA).parquet(f"{self.path}/spend")
                .join(refitted.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id", "invoice_month")
                .agg(F.sum("spend").alias("spend"), F.bool_or(F.col("export") != export).alias("known")))
        rows = splits.time_split_head(feat.observed_features(pnl.as_panel(sums)))
        test = materialise(rows.where("is_test and not known"), f"{self.path}/compared/export={export}")
        errors = tr.local_errors(test, self.models_of(refitted)).withColumnRenamed("mse", "new_mse")
        own = tr.local_errors(test, self.models_of(served)).withColumnRenamed("mse", "own_mse")
        shared = tr.score_global(load_global_forest(global_path), test.join(served, "customer_id", "left_anti"),
                                 feat.OBSERVED_FEATURES)
        shared = shared.groupBy("customer_id").agg(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("global_mse"))
        compared = refitted.select("customer_id").join(served.select("customer_id", F.lit(True).alias("has_own")), "customer_id", "left")
        for found in (test.groupBy("customer_id").agg(F.count("*").alias("n_test")), errors, own, shared):
            compared = compared.join(found, "customer_id", "left")
        old_mse = F.coalesce("own_mse", "global_mse")
        return compared.select("customer_id", model_name("customer_id", F.coalesce("has_own", F.lit(False))).alias("old_model"),
                               F.coalesce("n_test", F.lit(0)).alias("n_test"), old_mse.alias("old_mse"), "new_mse",
                               F.coalesce(F.col("new_mse") < old_mse, F.lit(False)).alias("promoted"))

    def _register(self, export: str, global_path: str) -> None:
        own = self.results().select("customer_id").join(self.serving(), "customer_id", "left")
        own.select("customer_id", model_name("customer_id", F.col("model_path").isNotNull()).alias("model_name"),
                   F.coalesce("model_path", F.lit(global_path)).alias("model_path")) \
            .write.mode("overwrite").parquet(f"{self.path}/registry/as_of={export}")


def retrain_changed_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train on last years' lines, then refit only the customers that the new export touches."""
    store = ModelStore(spark, out_root or new_run_dir(spark, "retraining"))
    store.add_export(read_table(spark, root, "invoice_lines"), "until-2024")
    store.add_export(spark.read.schema(SCHEMAS["invoice_lines"]).parquet(table_path(root, "invoice_lines_2025")), "2025")
    return store.results().select("customer_id", (F.col("export") == "2025").alias("touched"), "status", "n_train", "n_test",
                                  "mse")


def promote_retrained_models(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Retrain on the new export, and let each new model serve only where it beats the one serving now."""
    out_root = out_root or new_run_dir(spark, "promotion")
    store = ModelStore(spark, f"{out_root}/store")
    lines = read_table(spark, root, "invoice_lines")
    store.add_export(lines, "until-2024")
    if not exists(spark, f"{out_root}/models/global_metadata/_SUCCESS"):
        fit_global_forest(materialise(feat.observed_features(pnl.monthly_spend(lines)), f"{out_root}/features"), out_root)
    store.add_export(spark.read.schema(SCHEMAS["invoice_lines"]).parquet(table_path(root, "invoice_lines_2025")), "2025")
    return store.promote("2025", f"{out_root}/models/global")
