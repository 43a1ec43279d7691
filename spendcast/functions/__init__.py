"""Column expressions shared by the operators (all JVM-side built-ins)."""

from spendcast.functions.dates import (
    calendar_features, date_label, invoice_time, ledger_date, month_label,
    month_start, run_stamp, utc_day,
)
from spendcast.functions.text import KeywordRule, format_money, match_rule, normalize_category

__all__ = [
    "calendar_features", "date_label", "invoice_time", "ledger_date", "month_label",
    "month_start", "run_stamp", "utc_day",
    "KeywordRule", "format_money", "match_rule", "normalize_category",
]
