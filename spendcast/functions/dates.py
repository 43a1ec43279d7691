"""Date parsing and calendar expressions.

Raw dates arrive as text in a few known layouts. A value is good only when its
whole text matches one layout and names a real calendar time; the anchored
pattern rejects blanks and stray characters, the strict parser rejects
impossible days such as 2/30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times: M/d/yyyy H:mm (month, day, hour one or two digits, minutes two)
# or yyyy-MM-dd HH:mm:ss.
INVOICE_LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
)

# Ledger dates: M/d/yyyy (month and day one or two digits) or yyyy-MM-dd.
LEDGER_LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
)


def _parse(text: Column, layouts) -> Column:
    options = [F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))
               for pattern, fmt in layouts]
    return F.coalesce(*options)


def invoice_time(col: str | Column = "invoice_date") -> Column:
    """Invoice time as a timestamp, NULL when the text is not a good invoice time."""
    text = F.col(col) if isinstance(col, str) else col
    return _parse(text, INVOICE_LAYOUTS)


def ledger_date(col: str | Column = "expense_date") -> Column:
    """Expense date as a date, NULL when the text is not a real date."""
    text = F.col(col) if isinstance(col, str) else col
    return F.to_date(_parse(text, LEDGER_LAYOUTS))


def month_start(col: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_label(col: str | Column) -> Column:
    """English three-letter month and year, e.g. ``Mar 2025``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "MMM yyyy")


def date_label(col: str | Column) -> Column:
    """ISO date text, ``yyyy-MM-dd``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")


def run_stamp(col: str | Column) -> Column:
    """Run stamp text such as ``20251124_151415``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyyMMdd_HHmmss")


def utc_day(col: str | Column) -> Column:
    """Calendar day (UTC) of an instant, independent of the session time zone."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def calendar_features(col: str | Column) -> list[Column]:
    """``day_of_week`` (Monday 0), ISO ``week_of_year`` and ``month`` of a date."""
    day = F.col(col) if isinstance(col, str) else col
    return [
        F.weekday(day).cast("int").alias("day_of_week"),
        F.weekofyear(day).cast("int").alias("week_of_year"),
        F.month(day).cast("int").alias("month"),
    ]
