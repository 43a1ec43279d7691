"""Expense-register reports: pivots, keyword groups, pages and summaries.

A keyword group is a ``KeywordRule``; groups overlap, so a row carries the
set of groups it matches, never a first match. Reports over several groups
explode that set once and aggregate in a single pass over the register.
Money stays decimal throughout, so sums do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.dates import date_label, ledger_date, month_label, month_start
from spendcast.functions.text import KeywordRule, format_money, match_rule, normalize_category

# Keyword groups of the expense reports (lower-case substrings per column).
RENT_UTILITIES_WORDS = ["rent", "electricity", "gas", "insurance", "wifi", "phone", "internet",
                        "utility", "utilities"]
MISC_WORDS = ["groceries", "misc", "petrol", "restaurant", "travel", "dining", "food", "shopping"]
CAR_INSURANCE_WORDS = ["gieco", "progressive"]

RENT_UTILITIES = KeywordRule("rent_utilities", {"title": RENT_UTILITIES_WORDS,
                                                "description": RENT_UTILITIES_WORDS})
MISC = KeywordRule("misc", {"title": MISC_WORDS, "description": MISC_WORDS})
CAR = KeywordRule("car", {"description": ["car"]})
GYM = KeywordRule("gym", {"description": ["gym"], "title": ["gym", "planet fitness"]})
GYM_SCRIPT = KeywordRule("gym_script", {"description": ["gym"], "title": ["gym"]})
CAR_INSURANCE = KeywordRule("car_insurance", {"title": CAR_INSURANCE_WORDS,
                                              "description": CAR_INSURANCE_WORDS})

PRESETS = {r.name: r for r in (RENT_UTILITIES, MISC, CAR, GYM, CAR_INSURANCE)}
# Groups whose totals add up their monthly table, so undated rows do not count.
DATED_ONLY = {"rent_utilities", "misc"}

# Pivot columns of the monthly category report, in display order.
PIVOT_CATEGORIES = ["Rent", "Wifi/phone", "Electricity", "Gas", "Insurance", "Groceries",
                    "Restaurant", "Travel", "Petrol", "Gym", "Misc", "Other_misc"]

MONEY = T.DecimalType(28, 4)


def named_rule(keyword: str, name: str = "named") -> KeywordRule:
    """The group of rows whose description contains ``keyword``."""
    if not keyword:
        raise ValueError("a keyword is required")
    return KeywordRule(name, {"description": [keyword.lower()]})


def script_rules(keyword: str) -> list[tuple[str, KeywordRule]]:
    """The four groups of the batch expense summary, with their report labels."""
    return [("Car Expenses", CAR), ("Named Expenses", named_rule(keyword)),
            ("Gym Membership", GYM_SCRIPT), ("Car Insurance", CAR_INSURANCE)]


def load_ledger(raw: DataFrame) -> DataFrame:
    """Typed, normalised register rows; undated rows are kept with NULL dates."""
    d = ledger_date("expense_date")
    return raw.select(
        d.alias("expense_date"),
        month_start(d).alias("month"),
        month_label(d).alias("month_label"),
        date_label(d).alias("date_label"),
        F.col("expense_title").alias("title"),
        F.col("description"),
        normalize_category("categories").alias("category"),
        F.col("my_net_cost").alias("net_cost"),
        F.col("original_cost").alias("original_cost"),
    )


def _sums(net: str = "net_cost", orig: str = "original_cost"):
    return [F.coalesce(F.sum(net), F.lit(0)).cast(MONEY).alias("net_cost"),
            F.coalesce(F.sum(orig), F.lit(0)).cast(MONEY).alias("original_cost")]


def ledger_totals(ledger: DataFrame, categories=PIVOT_CATEGORIES) -> DataFrame:
    """Net and original totals over every row, the pivot category count and money labels."""
    t = ledger.agg(*_sums())
    return t.select(F.col("net_cost").alias("net_total"), F.col("original_cost").alias("original_total"),
                    F.lit(len(categories)).cast("int").alias("n_categories"),
                    format_money("net_cost").alias("net_label"),
                    format_money("original_cost").alias("original_label"))


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Both costs per month, rounded half-to-even to cents, in month order."""
    m = ledger.where(F.col("month").isNotNull()).groupBy("month").agg(*_sums())
    return m.select("month", month_label("month").alias("month_label"),
                    F.bround("net_cost", 2).cast("decimal(28,2)").alias("net_cost"),
                    F.bround("original_cost", 2).cast("decimal(28,2)").alias("original_cost")
                    ).orderBy("month")


def category_month_totals(ledger: DataFrame) -> DataFrame:
    """Both costs per (month, category), long form; rows without either are left out."""
    return (ledger.where(F.col("month").isNotNull() & F.col("category").isNotNull())
            .groupBy("month", "category").agg(*_sums()))


def category_pivot(ledger: DataFrame, measure: str = "net_cost", categories=PIVOT_CATEGORIES,
                   other: bool = False) -> DataFrame:
    """Month by fixed category list, zero-filled; unlisted categories only in ``other``.

    A month whose rows are all unlisted still appears as a row of zeros.
    """
    dated = ledger.where(F.col("month").isNotNull())
    listed = F.col("category").isin(list(categories))
    cols = [F.coalesce(F.sum(F.when(F.col("category") == F.lit(c), F.col(measure))), F.lit(0))
            .cast(MONEY).alias(c) for c in categories]
    if other:
        cols.append(F.coalesce(F.sum(F.when(~listed | F.col("category").isNull(), F.col(measure))),
                               F.lit(0)).cast(MONEY).alias("other"))
    return dated.groupBy("month").agg(*cols).orderBy("month")


def group_rows(ledger: DataFrame, rule: KeywordRule, month=None) -> DataFrame:
    """Rows matching ``rule``; with ``month`` only that month's rows."""
    rows = ledger.where(match_rule(rule))
    if month is not None:
        rows = rows.where(F.col("month") == F.lit(month).cast("date"))
    return rows


def group_monthly(ledger: DataFrame, rule: KeywordRule) -> DataFrame:
    """Both costs per month over the dated rows matching ``rule``."""
    m = (group_rows(ledger, rule).where(F.col("month").isNotNull())
         .groupBy("month").agg(*_sums()))
    return m.select("month", month_label("month").alias("month_label"), "net_cost", "original_cost")


def group_totals(ledger: DataFrame, rule: KeywordRule, dated_only: bool = False) -> DataFrame:
    """Both costs over the rows matching ``rule`` (only dated ones with ``dated_only``)."""
    rows = group_rows(ledger, rule)
    if dated_only:
        rows = rows.where(F.col("month").isNotNull())
    return rows.agg(*_sums())


def _labels(spark: SparkSession, names: list[str], column: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{column} string, _ord int")


def labelled(ledger: DataFrame, rules: list[tuple[str, KeywordRule]], column: str = "group_name",
             dated_only=frozenset()) -> DataFrame:
    """One row per (row, matching group label); a row in several groups repeats."""
    tags = [F.when(match_rule(rule) & (F.col("month").isNotNull() if label in dated_only else F.lit(True)),
                   F.lit(label)) for label, rule in rules]
    return ledger.withColumn(column, F.explode(F.array_compact(F.array(*tags))))


def multi_group_totals(ledger: DataFrame, rules: list[tuple[str, KeywordRule]],
                       column: str = "group_name", dated_only=frozenset()) -> DataFrame:
    """Both costs per group in one pass; every group is present, 0 when nothing matches."""
    sums = labelled(ledger, rules, column, dated_only).groupBy(column).agg(*_sums())
    names = _labels(ledger.sparkSession, [label for label, _ in rules], column)
    return (F.broadcast(names).join(sums, column, "left")
            .select(column, "_ord",
                    F.coalesce("net_cost", F.lit(0)).cast(MONEY).alias("net_cost"),
                    F.coalesce("original_cost", F.lit(0)).cast(MONEY).alias("original_cost")))


def preset_group_totals(ledger: DataFrame) -> DataFrame:
    """Totals of the five preset groups; rent and misc count dated rows only."""
    rules = list(PRESETS.items())
    return (multi_group_totals(ledger, rules, "group_name", frozenset(DATED_ONLY))
            .orderBy("_ord").drop("_ord"))


def script_report(ledger: DataFrame, keyword: str) -> DataFrame:
    """Totals of the four summary groups plus a combined row counting overlaps once per group."""
    groups = multi_group_totals(ledger, script_rules(keyword), "group_label")
    total = groups.agg(F.lit("Total Combined").alias("group_label"), F.lit(99).alias("_ord"),
                       F.sum("net_cost").cast(MONEY).alias("net_cost"),
                       F.sum("original_cost").cast(MONEY).alias("original_cost"))
    return groups.unionByName(total).orderBy("_ord").drop("_ord")


def group_detail(ledger: DataFrame, rule: KeywordRule = CAR, month=None) -> DataFrame:
    """Matching rows for a page listing and export, by date with undated rows last."""
    return (group_rows(ledger, rule, month)
            .select("date_label", "title", "description", "net_cost", "original_cost", "expense_date")
            .orderBy(F.col("expense_date").asc_nulls_last()))


def title_breakdown(ledger: DataFrame, rules=(RENT_UTILITIES, MISC)) -> DataFrame:
    """Both costs per (group, title), highest net first within each group."""
    pairs = [(r.name, r) for r in rules]
    sums = (labelled(ledger.where(F.col("title").isNotNull()), pairs)
            .groupBy("group_name", "title").agg(*_sums()))
    return sums.orderBy("group_name", F.col("net_cost").desc(), "title")


def unpivot_costs(monthly: DataFrame, ids=("group_name", "month")) -> DataFrame:
    """Two cost columns become ``cost_type`` and ``amount`` rows."""
    renamed = monthly.select(*ids, F.col("net_cost").alias("My Net Cost"),
                             F.col("original_cost").alias("Original Cost"))
    return renamed.unpivot(list(ids), ["My Net Cost", "Original Cost"], "cost_type", "amount")


def available_months(ledger: DataFrame, rules=(RENT_UTILITIES, MISC, CAR, GYM)) -> DataFrame:
    """Distinct dated months, over the register (scope ``all``) and per group."""
    pairs = [("all", None)] + [(r.name, r) for r in rules]
    tags = [F.when(F.lit(True) if rule is None else match_rule(rule), F.lit(label)) for label, rule in pairs]
    return (ledger.where(F.col("month").isNotNull())
            .select(F.explode(F.array_compact(F.array(*tags))).alias("scope"), "month")
            .distinct()
            .select("scope", "month", month_label("month").alias("month_label")))


def compare_groups(ledger: DataFrame, a: KeywordRule = RENT_UTILITIES, b: KeywordRule = MISC) -> DataFrame:
    """Monthly net cost of two groups side by side, 0 where a group has no rows."""
    ma, mb = match_rule(a), match_rule(b)
    m = (ledger.where(F.col("month").isNotNull() & (ma | mb))
         .groupBy("month")
         .agg(F.coalesce(F.sum(F.when(ma, F.col("net_cost"))), F.lit(0)).cast(MONEY).alias(f"{a.name}_net"),
              F.coalesce(F.sum(F.when(mb, F.col("net_cost"))), F.lit(0)).cast(MONEY).alias(f"{b.name}_net")))
    return m.select("month", month_label("month").alias("month_label"), f"{a.name}_net", f"{b.name}_net")


def nonstandard_dates(raw: DataFrame, col: str = "expense_date") -> DataFrame:
    """Raw rows whose date text is not in M/d/yyyy."""
    good = F.to_date(F.when(F.col(col).rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
                            F.try_to_timestamp(F.col(col), F.lit("M/d/yyyy"))))
    return raw.where(good.isNull())
