"""Money arithmetic in exact decimals: rounding of computed tax, signs and parsing of typed amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import strip

MONEY = "decimal(18,2)"
RATE = "decimal(7,4)"

# Added before truncation so that any fraction of at least 0.0001 rounds away from zero.
_ROUND_AWAY = Decimal("0.9999")
_PERCENT = Decimal("0.01")


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def round_away(x: Column) -> Column:
    """Whole rupees: trunc(x + 0.9999) for x >= 0, trunc(x - 0.9999) below 0, as a long."""
    return F.when(x >= 0, x + F.lit(_ROUND_AWAY)).otherwise(x - F.lit(_ROUND_AWAY)).cast("long")


def percent_of(amount: Column, rate: Column) -> Column:
    """amount * rate / 100, exact (multiplying by 0.01 keeps the decimal scale small)."""
    return amount * rate * F.lit(_PERCENT)


def tax_on(amount: Column, rate: Column) -> Column:
    """Whole-rupee tax at a percent rate."""
    return round_away(percent_of(amount, rate))


def apply_sign(amount: Column, reference: Column) -> Column:
    """abs(amount), negated when the reference amount is negative."""
    return F.when(reference < 0, -F.abs(amount)).otherwise(F.abs(amount))


def parse_amount(s: Column) -> Column:
    """Amount typed with Indian digit grouping; commas dropped, U+2212 read as a minus.

    Returns NULL when the text is not a number (blank, NIL, a letter O for zero ...).
    """
    cleaned = F.translate(strip(s), "−,", "-")
    return cleaned.try_cast(MONEY)


def parse_number(s: Column, type_: str) -> Column:
    """A typed-in sheet cell as a number when it is a plain decimal number, else NULL."""
    t = strip(s)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast(type_))
