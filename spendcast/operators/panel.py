"""Invoice lines to the customer-month spend panel.

The panel is the aggregation at the heart of forecasting: one row per
(customer, month) holding that month's spend. Lines are summed map-side
before the shuffle, so a customer holding a large share of all lines only
contributes one partial row per month and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import invoice_time, month_start
from spendcast.sources.tables import INVOICE_COLUMNS

PANEL_KEY = ["customer_id", "invoice_month"]


def with_invoice_time(lines: DataFrame, col: str = "invoice_date") -> DataFrame:
    """Add ``invoice_ts``, the parsed invoice time (NULL when unparseable)."""
    return lines.withColumn("invoice_ts", invoice_time(col))


def line_total(quantity: str = "quantity", price: str = "unit_price"):
    """Exact quantity times unit price; NULL when either is NULL. Refunds stay negative."""
    return (F.col(quantity).cast("decimal(20,0)") * F.col(price)).alias("line_total")


def quarantine_bad_dates(lines: DataFrame, col: str = "invoice_date") -> DataFrame:
    """Lines whose date text is not a good invoice time, with the reason.

    ``reason`` is ``null_date`` for a NULL date, else ``unparseable_date``.
    """
    return (lines.where(invoice_time(col).isNull())
            .select(*[F.col(c) for c in lines.columns],
                    F.when(F.col(col).isNull(), F.lit("null_date"))
                    .otherwise(F.lit("unparseable_date")).alias("reason")))


def usable_lines(lines: DataFrame) -> DataFrame:
    """Lines that enter the panel: a known customer and a good invoice time."""
    return (with_invoice_time(lines)
            .where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()))


def monthly_sums(usable: DataFrame, *aggregates) -> DataFrame:
    """Exact spend per customer and month of ``usable_lines`` (NULL if all line totals are), plus other ``aggregates``."""
    return usable.groupBy("customer_id", month_start(F.to_date("invoice_ts")).alias("invoice_month")).agg(
        F.sum(line_total()).alias("spend"), *aggregates)


def as_panel(sums: DataFrame) -> DataFrame:
    """Monthly sums as panel rows: ``spend`` becomes ``target``, other columns stay."""
    return sums.select("customer_id", "invoice_month", F.coalesce("spend", F.lit(0)).cast("double").alias("target"),
                       *[c for c in sums.columns if c not in (*PANEL_KEY, "spend")])


def monthly_spend(lines: DataFrame) -> DataFrame:
    """The customer-month panel: ``customer_id, invoice_month, target``.

    Lines without a customer or with a bad date are dropped. ``target`` is the
    exact decimal sum of line totals (NULL totals ignored, 0 if all NULL),
    returned as double.
    """
    return as_panel(monthly_sums(usable_lines(lines)))


def with_previous_months(panel: DataFrame, key: str = "customer_id", order: str = "invoice_month",
                         target: str = "target", n: int = 3) -> DataFrame:
    """Add ``prev_target`` and ``trailing_<n>_mean`` over previous *active* months.

    The trailing mean needs all ``n`` previous rows, else it is NULL.
    """
    w = Window.partitionBy(key).orderBy(order)
    frame = w.rowsBetween(-n, -1)
    return panel.select(
        *panel.columns,
        F.lag(target, 1).over(w).alias("prev_target"),
        F.when(F.count(target).over(frame) == n, F.avg(target).over(frame))
        .alias(f"trailing_{n}_mean"))


def required_columns_missing(df: DataFrame, required=INVOICE_COLUMNS) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]
