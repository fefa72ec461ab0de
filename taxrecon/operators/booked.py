"""Tax actually booked in the books, and the two-way report against the calculated tax.

Booked tax is read from vouchers that carry a tax line. Such a voucher is split three ways:

* ``Auto``: it has an expense line and a creditor; each tax line is booked to the first creditor.
* ``Fallback``: it has no expense line; each named creditor line is booked as tax to itself (a
  payment voucher thus reports the gross payment, which ``entry_type`` makes visible).
* not considered: it has no named creditor (for example a deposit to the government).

Every posting takes the sign of the voucher's first tax line. All of it is one per-voucher
aggregate joined back to the lines; no voucher is rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.config import VARIANCE_TOLERANCE
from taxrecon.functions import MONEY, apply_sign, month_of
from taxrecon.operators.lines import is_creditor_line, is_tax_line, voucher_profile


def tax_ledger_lines(daybook: DataFrame) -> DataFrame:
    """Lines booking withheld tax, with their month."""
    return daybook.filter(is_tax_line()).select(
        "entity", "voucher_key", "line_no", "ledger", "amount", month_of("txn_date").alias("month")
    )


def tax_ledgers_used(daybook: DataFrame) -> DataFrame:
    """Distinct tax ledgers per entity with their number of lines."""
    return (
        daybook.filter(is_tax_line())
        .groupBy("entity", "ledger")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def tax_vouchers(daybook: DataFrame) -> DataFrame:
    """All lines of vouchers with at least one tax line (a semi-join on the voucher key)."""
    keys = daybook.filter(is_tax_line()).select("entity", "voucher_key")
    return daybook.join(keys, ["entity", "voucher_key"], "left_semi")


def booked_tax_postings(daybook: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Booked tax per posting, assigned to a vendor, with ``entry_type`` Auto or Fallback."""
    prof = (profile if profile is not None else voucher_profile(daybook)).filter(F.col("has_tax"))
    prof = prof.select("entity", "voucher_key", "has_expense", "first_creditor", "first_tax_amount")
    tax = is_tax_line()
    creditor = is_creditor_line() & F.col("ledger").isNotNull()
    candidates = daybook.filter(tax | creditor).select(
        "entity", "voucher_key", "ledger", "amount", "txn_date", tax.alias("__tax"), creditor.alias("__creditor")
    )
    joined = candidates.join(prof, ["entity", "voucher_key"], "inner")
    auto = F.col("has_expense") & F.col("first_creditor").isNotNull() & F.col("__tax")
    fallback = ~F.col("has_expense") & F.col("__creditor")
    signed = apply_sign(F.col("amount"), F.col("first_tax_amount")).cast(MONEY)
    return joined.filter(auto | fallback).select(
        "entity",
        "voucher_key",
        month_of("txn_date").alias("month"),
        F.when(auto, F.col("first_creditor")).otherwise(F.col("ledger")).alias("vendor"),
        F.col("ledger").alias("tax_ledger"),
        signed.alias("tds_amount"),
        F.when(auto, F.lit("Auto")).otherwise(F.lit("Fallback")).alias("entry_type"),
    )


def not_considered_vouchers(daybook: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Tax vouchers without a named creditor: no vendor can carry their tax."""
    prof = profile if profile is not None else voucher_profile(daybook)
    return prof.filter(F.col("has_tax") & F.col("first_creditor").isNull()).select(
        "entity", "voucher_key", "voucher_type"
    )


def booked_by_month(postings: DataFrame, *also_by: str) -> DataFrame:
    """Booked tax per (entity, month, raw vendor), and per column of ``also_by`` if any."""
    return postings.groupBy(*also_by, "entity", "month", "vendor").agg(
        F.sum("tds_amount").cast(MONEY).alias("booked"), F.count(F.lit(1)).alias("postings")
    )


def calculated_by_month(expenses: DataFrame) -> DataFrame:
    """Tax due per (entity, month, raw vendor, section) over applicable lines outside ``NA``."""
    due = expenses.filter(F.col("applicable") & (F.col("section") != "NA"))
    return due.groupBy("entity", "month", "vendor", "section").agg(
        F.sum("tax").cast("long").alias("calculated"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def books_reconciliation(
    calculated: DataFrame, booked: DataFrame, tolerance: int = VARIANCE_TOLERANCE
) -> DataFrame:
    """Calculated against booked tax per (entity, month, raw vendor, section).

    Booked tax has no section, so a vendor-month with several sections repeats its booked figure
    on each row; ``is_fanned_out`` marks those rows. Booked-only groups get a NULL section.
    """
    keys = ["entity", "month", "vendor"]
    calc = calculated.select(*keys, "section", "calculated")
    book = booked.select(*keys, "booked")
    joined = calc.join(book, keys, "full_outer")
    rows_per_group = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = joined.select(
        *keys,
        "section",
        F.coalesce("calculated", F.lit(0)).cast("long").alias("calculated"),
        F.coalesce("booked", F.lit(0)).cast(MONEY).alias("booked"),
    )
    out = out.withColumn("difference", (F.col("calculated") - F.col("booked")).cast(MONEY))
    return out.withColumn("is_variance", F.abs("difference") > F.lit(tolerance)).withColumn(
        "is_fanned_out", rows_per_group > 1
    )


def primary_vendor_section(reco: DataFrame) -> DataFrame:
    """Each vendor's first known section by month (ties by section text), else ``Unknown``."""
    first = F.min(F.when(F.col("section").isNotNull(), F.struct("month", "section")))["section"]
    return reco.groupBy("entity", "vendor").agg(F.coalesce(first, F.lit("Unknown")).alias("primary_section"))


def vendor_books_summary(reco: DataFrame, tolerance: int = VARIANCE_TOLERANCE) -> DataFrame:
    """Calculated and booked tax per vendor over the whole period, with its primary section.

    Sums run over the report rows, so a booked figure repeated across sections counts each time.
    """
    first = F.min(F.when(F.col("section").isNotNull(), F.struct("month", "section")))["section"]
    out = reco.groupBy("entity", "vendor").agg(
        F.coalesce(first, F.lit("Unknown")).alias("section"),
        F.sum("calculated").cast("long").alias("calculated"),
        F.sum("booked").cast(MONEY).alias("booked"),
        F.sum("difference").cast(MONEY).alias("difference"),
    )
    return out.withColumn("is_variance", F.abs("difference") > F.lit(tolerance))


def books_control_totals(reco: DataFrame) -> DataFrame:
    """Grand totals of the two-way report per entity."""
    return reco.groupBy("entity").agg(
        F.sum("calculated").cast("long").alias("calculated"),
        F.sum("booked").cast(MONEY).alias("booked"),
        F.sum("difference").cast(MONEY).alias("difference"),
    )
