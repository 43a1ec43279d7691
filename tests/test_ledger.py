"""Ledger reports: the SQL statements at two scales and a hand-worked register."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from spendcast.operators import ledger as lg
from spendcast.plans import ledger as jobs
from spendcast.sources.tables import scan_csv

UNORDERED = ["load_ledger", "ledger_totals", "ledger_category_month_totals",
             "ledger_rent_utilities_page", "ledger_misc_page", "ledger_car_page",
             "ledger_named_keyword_page", "ledger_gym_page", "ledger_group_totals",
             "ledger_group_detail", "ledger_monthly_costs_long", "ledger_available_months",
             "compare_ledger_groups"]
ORDERED = ["ledger_monthly_totals", "ledger_title_breakdown", "ledger_expense_script_report"]


def test_group_detail_is_date_ordered_with_undated_last(spark, odd):
    dates = [r["expense_date"] for r in jobs.ledger_group_detail(spark, odd).collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated)
    assert all(d is None for d in dates[len(dated):])


def test_page_files_hold_totals_rows_and_titles(spark, odd, scratch):
    page = jobs.ledger_misc_page(spark, odd, month=date(2025, 3, 1), out_root=f"{scratch}/misc").collect()
    totals = scan_csv(spark, f"{scratch}/misc/totals").first()
    assert Decimal(str(totals.net_cost)) == sum(r.net_cost for r in page)
    titles = scan_csv(spark, f"{scratch}/misc/titles").collect()
    assert titles and {r.group_name for r in titles} == {"misc"}
    detail = scan_csv(spark, f"{scratch}/misc/detail").collect()
    assert len(detail) == lg.group_rows(jobs.ledger(spark, odd), lg.MISC, date(2025, 3, 1)).count()
    assert all(str(r.expense_date).startswith("2025-03") for r in detail)


def test_expense_report_lists_rows_and_odd_dates(spark, odd, scratch):
    report = {r.group_label: r.net_cost for r in jobs.ledger_expense_script_report(spark, odd, out_root=scratch).collect()}
    sums = defaultdict(Decimal)
    for r in scan_csv(spark, f"{scratch}/matching_rows").collect():
        sums[r.group_label] += Decimal(str(r.net_cost or 0))
    assert all(sums[label] == cost for label, cost in report.items() if label != "Total Combined")
    raw = jobs.read_table(spark, odd, "expense_ledger")
    assert scan_csv(spark, f"{scratch}/nonstandard_dates").count() == lg.nonstandard_dates(raw).count() > 0


@pytest.fixture()
def small_register(spark):
    # A made-up five-row register: a gap month, a shared car/insurance row, a bad date.
    rows = [("1/5/2025", "Rent", "january rent", "RENT", "500", "1000"),
            ("1/9/2025", "Progressive", "car insurance", "insurance", "60", "120"),
            ("2/1/2025", "Planet Fitness", None, "GYM", "10", "10"),
            ("4/2/2025", "Gift", "birthday card", "Presents", "15", "15"),
            ("junk", "Groceries", "food", "groceries", "20", "40")]
    raw = spark.createDataFrame(rows, "expense_date string, expense_title string, description string, "
                                      "categories string, my_net_cost string, original_cost string")
    raw = raw.selectExpr("expense_date", "expense_title", "description", "categories",
                         "CAST(my_net_cost AS DECIMAL(18,4)) AS my_net_cost",
                         "CAST(original_cost AS DECIMAL(18,4)) AS original_cost")
    return lg.load_ledger(raw)


def test_hand_worked_register(small_register):
    led = small_register
    t = lg.ledger_totals(led).first()
    assert (t.net_total, t.original_total, t.n_categories) == (Decimal("605"), Decimal("1185"), 12)
    assert t.net_label == "$605.00"
    pivot = lg.category_pivot(led).collect()
    assert len(pivot) == 3
    assert sum(sum(r[c] for c in lg.PIVOT_CATEGORIES) for r in pivot) == Decimal("570")
    assert all(r[c] == 0 for r in pivot if r.month.month == 4 for c in lg.PIVOT_CATEGORIES)
    totals = {r.group_name: (r.net_cost, r.original_cost) for r in lg.preset_group_totals(led).collect()}
    assert totals["car"] == (Decimal("75"), Decimal("135"))
    assert totals["car_insurance"] == (Decimal("60"), Decimal("120"))
    assert totals["gym"] == (Decimal("10"), Decimal("10"))
    assert totals["rent_utilities"] == (Decimal("560"), Decimal("1120"))
    assert totals["misc"] == (Decimal("0"), Decimal("0"))
    misc_all = lg.group_totals(led, lg.MISC).first()
    assert (misc_all.net_cost, misc_all.original_cost) == (Decimal("20"), Decimal("40"))
    script = {r.group_label: (r.net_cost, r.original_cost) for r in lg.script_report(led, "niece").collect()}
    assert script["Gym Membership"] == (Decimal("0"), Decimal("0"))
    assert script["Total Combined"] == (Decimal("135"), Decimal("255"))


def test_category_normalisation_and_labels(spark):
    raw = spark.createDataFrame(
        [("3/4/2025", "WIFI/PHONE"), ("2025-03-04", " Groceries"), ("2/30/2024", None), ("TBD", "rent ")],
        "expense_date string, categories string").selectExpr(
        "expense_date", "'t' AS expense_title", "'d' AS description", "categories",
        "CAST(1 AS DECIMAL(18,4)) AS my_net_cost", "CAST(1 AS DECIMAL(18,4)) AS original_cost")
    rows = lg.load_ledger(raw).collect()
    assert [r.category for r in rows] == ["Wifi/phone", " groceries", None, "Rent "]
    assert [r.month_label for r in rows] == ["Mar 2025", "Mar 2025", None, None]
    assert rows[0].date_label == "2025-03-04"


def test_money_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-5"),)], "v decimal(28,4)")
    from spendcast.functions.text import format_money
    assert [r[0] for r in df.select(format_money("v")).collect()] == ["$0.12", "$-5.00"]
