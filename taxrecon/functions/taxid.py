"""Tax ids (PAN) of ledgers: taken from the PAN cell or from inside the GST id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.config import PAN_NOT_FOUND
from taxrecon.functions.text import strip


def _digits(c: Column) -> Column:
    return F.coalesce(F.regexp_count(c, F.lit("[0-9]")), F.lit(0))


def resolve_pan(pan: Column | str, gstin: Column | str) -> Column:
    """The stripped PAN if it holds at least four digits; else characters 3-12 of the stripped
    GST id if it has at least 12 characters and that slice holds four digits; else
    ``PAN not found``. Case is kept."""
    p = strip(F.col(pan) if isinstance(pan, str) else pan)
    g = strip(F.col(gstin) if isinstance(gstin, str) else gstin)
    inner = F.substring(g, 3, 10)
    return (
        F.when(_digits(p) >= 4, p)
        .when((F.coalesce(F.length(g), F.lit(0)) >= 12) & (_digits(inner) >= 4), inner)
        .otherwise(F.lit(PAN_NOT_FOUND))
    )


def pan_type(pan: Column | str) -> Column:
    """Fourth character of the upper-cased PAN (``P`` for an individual); ``''`` if shorter."""
    return F.substring(F.upper(strip(F.col(pan) if isinstance(pan, str) else pan)), 4, 1)
