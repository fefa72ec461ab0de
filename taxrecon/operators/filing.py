"""Deduction rows of filed quarterly returns, read from their document blocks.

A return is a sequence of paragraphs and table rows. A section heading paragraph sets the section
of the tables after it; inside a deduction table a merged banner row names the vendor and tax id
of the rows below it. Both are carried forward with skew-safe prefix scans per document, so one
very long document is spread over many tasks like any other data.

Rows and tables that cannot be read are returned by ``rejected_filing_rows`` instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.config import (
    FILING_AMOUNT_HEADER,
    FILING_CHALLAN_DATE_HEADER,
    FILING_CHALLAN_NO_HEADER,
    FILING_DATE_HEADER,
    FILING_HEADERS,
    FILING_PAYMENT_MARK,
    FILING_TAX_HEADER,
)
from taxrecon.functions import (
    banner_vendor,
    is_banner,
    is_blank,
    month_of,
    parse_amount,
    parse_payment_date,
    section_heading,
    strip,
    stripped_cells,
)
from taxrecon.operators.scan import prefix_scan

_ORDER = ["block_no", "row_no"]


def filing_section_runs(blocks: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every block with ``run_no`` (headings so far, 0 before the first) and the current section."""
    heading = F.when(F.col("kind") == "paragraph", section_heading(F.col("text")))
    scanned = prefix_scan(
        blocks.withColumn("__heading", heading),
        ["doc"],
        _ORDER,
        sums={"run_no": F.when(F.col("__heading").isNotNull(), F.lit(1)).otherwise(F.lit(0))},
        carries={"section": F.col("__heading")},
        ranges=ranges,
        bounds_on=["doc", *_ORDER],
    )
    return scanned.withColumn("run_no", F.col("run_no").cast("int")).drop("__heading")


def filing_tables(runs: DataFrame, headers=FILING_HEADERS) -> DataFrame:
    """One row per table block: its section, header, status and number of data rows.

    Status is ``before heading``, ``not a payment table`` (first header cell lacks the payment
    mark), ``missing column`` (a required header is absent) or ``accepted``.
    """
    tables = runs.filter(F.col("kind") == "table")
    agg = tables.groupBy("doc", "block_no").agg(
        F.max(F.when(F.col("row_no") == 0, stripped_cells(F.col("cells")))).alias("header"),
        F.max("section").alias("section"),
        F.max("run_no").alias("run_no"),
        F.count(F.when(F.col("row_no") > 0, F.lit(1))).alias("data_rows"),
        F.first("entity").alias("entity"),
    )
    has_all = F.lit(True)
    for h in headers:
        has_all = has_all & F.coalesce(F.array_contains("header", h), F.lit(False))
    payment = F.coalesce(F.try_element_at("header", F.lit(1)).contains(FILING_PAYMENT_MARK), F.lit(False))
    status = (
        F.when(F.col("run_no") == 0, F.lit("before heading"))
        .when(~payment, F.lit("not a payment table"))
        .when(~has_all, F.lit("missing column"))
        .otherwise(F.lit("accepted"))
    )
    return agg.withColumn("status", status)


def _positions(tables: DataFrame) -> DataFrame:
    def pos(h: str, name: str):
        return F.array_position("header", h).cast("int").alias(name)

    return tables.filter(F.col("status") == "accepted").select(
        "doc",
        "block_no",
        "section",
        pos(FILING_DATE_HEADER, "__p_date"),
        pos(FILING_AMOUNT_HEADER, "__p_amount"),
        pos(FILING_TAX_HEADER, "__p_tax"),
        pos(FILING_CHALLAN_NO_HEADER, "__p_challan_no"),
        pos(FILING_CHALLAN_DATE_HEADER, "__p_challan_date"),
    )


def filing_vendor_banners(
    runs: DataFrame, tables: DataFrame, ranges: int | None = None, blocks: DataFrame | None = None
) -> DataFrame:
    """Rows after the header of accepted tables, with the vendor and tax id in force after them.

    A banner ``Name : PAN`` sets both; the values carry into later accepted tables until the next
    heading; ``''`` when none is in force.
    """
    accepted = _positions(tables).drop("section")
    rows = runs.filter((F.col("kind") == "table") & (F.col("row_no") > 0)).join(accepted, ["doc", "block_no"], "inner")
    rows = rows.withColumn("is_banner", is_banner(F.col("cells")))
    banner = F.when(F.col("is_banner"), banner_vendor(F.try_element_at("cells", F.lit(1))))
    scanned = prefix_scan(
        rows, ["doc", "run_no"], _ORDER, carries={"__in_force": banner}, ranges=ranges,
        bounds_on=["doc", *_ORDER], bounds_source=blocks,
    )
    return scanned.withColumn("vendor", F.coalesce(F.col("__in_force.vendor"), F.lit(""))).withColumn(
        "pan", F.coalesce(F.col("__in_force.pan"), F.lit(""))
    ).drop("__in_force")


def _cell(p: str):
    return strip(F.try_element_at(F.col("cells"), F.col(p)))


def filing_rows(banners: DataFrame) -> DataFrame:
    """Candidate deduction rows: non-banner rows whose payment date reads as a date."""
    date_cell = _cell("__p_date")
    is_date = (
        ~is_blank(date_cell)
        & ~F.coalesce(F.lower(date_cell).startswith("total"), F.lit(False))
        & parse_payment_date(date_cell).isNotNull()
    )
    return banners.filter(~F.col("is_banner") & is_date).select(
        "*",
        parse_payment_date(date_cell).alias("payment_date"),
        parse_amount(_cell("__p_amount")).alias("amount_paid"),
        parse_amount(_cell("__p_tax")).alias("tds_deducted"),
        _cell("__p_challan_no").alias("challan_no"),
        _cell("__p_challan_date").alias("challan_date"),
    )


FILED_COLUMNS = (
    "entity", "doc", "block_no", "row_no", "month", "payment_date", "vendor", "pan", "section",
    "amount_paid", "tds_deducted", "challan_no", "challan_date",
)


def extract_filing(candidates: DataFrame) -> DataFrame:
    """Deduction rows: month, vendor, tax id, section, amount paid, tax deducted, challan."""
    good = candidates.filter(F.col("amount_paid").isNotNull() & F.col("tds_deducted").isNotNull())
    return good.withColumn("month", month_of("payment_date")).select(*FILED_COLUMNS)


def rejected_filing_rows(tables: DataFrame, candidates: DataFrame) -> DataFrame:
    """Tables missing a required column, and dated rows whose amount or tax is not a number."""
    bad_tables = tables.filter(F.col("status") == "missing column").select(
        "doc",
        "block_no",
        F.lit(None).cast("int").alias("row_no"),
        F.lit("missing column").alias("reason"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    bad_rows = candidates.filter(F.col("amount_paid").isNull() | F.col("tds_deducted").isNull()).select(
        "doc", "block_no", "row_no", F.lit("bad amount").alias("reason"), "cells"
    )
    return bad_tables.unionByName(bad_rows)


def read_filings(blocks: DataFrame, ranges: int | None = None) -> dict[str, DataFrame]:
    """All stages of the return extraction over one set of blocks."""
    runs = filing_section_runs(blocks, ranges)
    tables = filing_tables(runs)
    banners = filing_vendor_banners(runs, tables, ranges, blocks)
    candidates = filing_rows(banners)
    return {
        "runs": runs,
        "tables": tables,
        "banners": banners,
        "filed": extract_filing(candidates),
        "rejected": rejected_filing_rows(tables, candidates),
    }
