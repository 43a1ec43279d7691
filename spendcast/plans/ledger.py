"""Expense-register report jobs. Each reads the raw register from ``root``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.text import KeywordRule
from spendcast.operators import ledger as lg
from spendcast.operators.categories import categorised
from spendcast.session import new_run_dir
from spendcast.sources.tables import export_csv, read_table

# Keyword of the named-purpose page in these jobs; any one lower-case word works.
PAGE_KEYWORD = "niece"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return lg.load_ledger(read_table(spark, root, "expense_ledger"))


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The typed, normalised register."""
    return ledger(spark, root)


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals over every row."""
    return lg.ledger_totals(ledger(spark, root))


def ledger_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Both costs per month, rounded to cents."""
    return lg.monthly_totals(ledger(spark, root))


def ledger_category_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Both costs per month and category."""
    return lg.category_month_totals(ledger(spark, root))


def ledger_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Net cost per month across the twelve pivot categories, with unlisted ones in ``other``."""
    return lg.category_pivot(ledger(spark, root), "net_cost", other=True)


def _page(spark: SparkSession, root: str, rule: KeywordRule, month: date | None, out_root: str | None) -> DataFrame:
    """The monthly table of one page; its other parts are written as CSV folders.

    ``totals`` adds up the page, ``detail`` lists its rows (of ``month``, if given), and the
    pages that count dated rows only also get ``titles``, their spending per title.
    """
    rows = ledger(spark, root)
    dated_only = rule.name in lg.DATED_ONLY
    out_root = out_root or new_run_dir(spark, f"page-{rule.name}")
    export_csv(lg.group_totals(rows, rule, dated_only), f"{out_root}/totals")
    export_csv(lg.group_detail(rows, rule, month), f"{out_root}/detail")
    if dated_only:
        export_csv(lg.title_breakdown(rows, (rule,)), f"{out_root}/titles")
    return lg.group_monthly(rows, rule)


def ledger_rent_utilities_page(spark: SparkSession, root: str, month: date | None = None,
                               out_root: str | None = None) -> DataFrame:
    """Monthly rent-and-utilities spending, with totals, rows and titles written as CSV."""
    return _page(spark, root, lg.RENT_UTILITIES, month, out_root)


def ledger_misc_page(spark: SparkSession, root: str, month: date | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Monthly miscellaneous spending (groceries, dining, travel, fuel, ...), with its CSV files."""
    return _page(spark, root, lg.MISC, month, out_root)


def ledger_car_page(spark: SparkSession, root: str, month: date | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Monthly car spending, with totals and rows written as CSV."""
    return _page(spark, root, lg.CAR, month, out_root)


def ledger_named_keyword_page(spark: SparkSession, root: str, keyword: str = PAGE_KEYWORD,
                              month: date | None = None, out_root: str | None = None) -> DataFrame:
    """Monthly spending whose description names ``keyword``, with totals and rows written as CSV."""
    return _page(spark, root, lg.named_rule(keyword), month, out_root)


def ledger_gym_page(spark: SparkSession, root: str, month: date | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Monthly gym spending, with totals and rows written as CSV."""
    return _page(spark, root, lg.GYM, month, out_root)


def ledger_expense_script_report(spark: SparkSession, root: str, keyword: str = PAGE_KEYWORD,
                                 out_root: str | None = None) -> DataFrame:
    """Totals of the four summary groups and their combined total.

    Two listings are written as CSV folders: ``matching_rows`` of each group, and
    ``nonstandard_dates``, the raw rows whose date text is not M/d/yyyy.
    """
    rows = ledger(spark, root)
    out_root = out_root or new_run_dir(spark, "expense-report")
    export_csv(lg.labelled(rows, lg.script_rules(keyword), "group_label")
               .select("group_label", "title", "description", "net_cost", "original_cost"), f"{out_root}/matching_rows")
    export_csv(lg.nonstandard_dates(read_table(spark, root, "expense_ledger")), f"{out_root}/nonstandard_dates")
    return lg.script_report(rows, keyword)


def ledger_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the five preset groups."""
    return lg.preset_group_totals(ledger(spark, root))


def ledger_group_detail(spark: SparkSession, root: str, group: str = "car", month: date | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Rows of one preset group, optionally one month, by date; also written as CSV."""
    detail = lg.group_detail(ledger(spark, root), lg.PRESETS[group], month)
    export_csv(detail, f"{out_root or new_run_dir(spark, 'detail')}/detail")
    return detail


def ledger_title_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Spending per title within rent-and-utilities and miscellaneous."""
    return lg.title_breakdown(ledger(spark, root))


def ledger_monthly_costs_long(spark: SparkSession, root: str) -> DataFrame:
    """Rent-and-utilities and miscellaneous monthly costs as one row per cost type."""
    rows = ledger(spark, root)
    both = (lg.group_monthly(rows, lg.RENT_UTILITIES).withColumn("group_name", F.lit("rent_utilities"))
            .unionByName(lg.group_monthly(rows, lg.MISC).withColumn("group_name", F.lit("misc"))))
    return lg.unpivot_costs(both)


def ledger_available_months(spark: SparkSession, root: str) -> DataFrame:
    """Months for the page selectors, overall and per group."""
    return lg.available_months(ledger(spark, root))


def compare_ledger_groups(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net rent-and-utilities beside miscellaneous."""
    return lg.compare_groups(ledger(spark, root))


def categorise_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Every expense with a category, suggested from its title and description where it has none of its own."""
    raw = read_table(spark, root, "expense_ledger").withColumn("categories", F.trim("categories"))
    return categorised(lg.load_ledger(raw)).select("expense_date", "title", "description", "net_cost", "original_cost",
                                                   "category", "suggested")
