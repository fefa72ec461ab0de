"""Recognisers for the blocks of a filed quarterly return: section headings and vendor banners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.config import SECTION_HEADING_PATTERN, VENDOR_BANNER_PATTERN
from taxrecon.functions.text import WS, strip

HEADING_RE = SECTION_HEADING_PATTERN.format(ws=WS)
BANNER_RE = VENDOR_BANNER_PATTERN.format(ws=WS)


def section_heading(text: Column, pattern: str = HEADING_RE) -> Column:
    """Section of a heading paragraph (``194c- x`` gives ``194C``), NULL if it is not one."""
    s = strip(text)
    return F.when(s.rlike(pattern), F.upper(F.regexp_extract(s, pattern, 1)))


def stripped_cells(cells: Column) -> Column:
    return F.transform(cells, lambda x: strip(x))


def is_banner(cells: Column) -> Column:
    """A merged banner row: all stripped cells equal."""
    return F.coalesce(F.size(F.array_distinct(stripped_cells(cells))) == 1, F.lit(False))


def banner_vendor(first_cell: Column, pattern: str = BANNER_RE) -> Column:
    """``struct(vendor, pan)`` from a ``Name : PAN`` banner cell, NULL if it does not match."""
    s = strip(first_cell)
    return F.when(
        s.rlike(pattern),
        F.struct(
            strip(F.regexp_extract(s, pattern, 1)).alias("vendor"),
            F.regexp_extract(s, pattern, 2).alias("pan"),
        ),
    )
