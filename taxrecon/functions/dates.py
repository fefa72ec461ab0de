"""Months and dates of postings and filed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import strip


def month_of(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_label(m: Column | str) -> Column:
    """Display label such as ``Sep-24``; labels are for output only and are never parsed back."""
    return F.date_format(F.col(m) if isinstance(m, str) else m, "MMM-yy")


def parse_payment_date(s: Column) -> Column:
    """Day-month-year with or without leading zeros and a four-digit year; NULL otherwise."""
    return F.try_to_date(strip(s), "d-M-yyyy")


def fy_quarter(m: Column | str) -> Column:
    """Financial-year quarter of a month: 1 for April-June ... 4 for January-March."""
    month = F.month(F.col(m) if isinstance(m, str) else m)
    return (F.floor((month + F.lit(8)) % F.lit(12) / F.lit(3)) + F.lit(1)).cast("int")
