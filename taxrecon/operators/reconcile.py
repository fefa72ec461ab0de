"""Three-way reconciliation of calculated, booked and filed tax, and the summaries built on it.

Keys are cleaned with ``reco_key`` (strip and upper-case). Calculated tax is joined to booked tax
by vendor name; the result is joined to the filed returns by tax id and section, not by name.
Both joins are full outer joins of monthly aggregates, so their inputs are small compared to the
journal and a shuffle join is the right plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.config import NO_SECTION
from taxrecon.functions import MONEY, fy_quarter, reco_key


def calculated_by_vendor_pan(expenses: DataFrame) -> DataFrame:
    """Tax due and amounts per (entity, month, cleaned vendor, cleaned tax id, section)."""
    due = expenses.filter(F.col("applicable") & (F.col("section") != NO_SECTION))
    return due.groupBy(
        "entity", "month", reco_key("vendor").alias("vendor_key"), reco_key("pan").alias("pan_key"), "section"
    ).agg(
        F.sum("amount").cast(MONEY).alias("amount_books"),
        F.sum("tax").cast("long").alias("calculated"),
        F.count(F.lit(1)).alias("lines"),
    )


def booked_by_vendor_key(postings: DataFrame) -> DataFrame:
    """Booked tax per (entity, month, cleaned vendor)."""
    return postings.groupBy("entity", "month", reco_key("vendor").alias("vendor_key")).agg(
        F.sum("tds_amount").cast(MONEY).alias("booked")
    )


def filed_by_month(filed: DataFrame) -> DataFrame:
    """Filed amounts and tax per (entity, month, cleaned vendor, cleaned tax id, section)."""
    return filed.groupBy(
        "entity", "month", reco_key("vendor").alias("vendor_key"), reco_key("pan").alias("pan_key"), "section"
    ).agg(
        F.sum("amount_paid").cast(MONEY).alias("amount_paid"),
        F.sum("tds_deducted").cast(MONEY).alias("tds_deducted"),
        F.count(F.lit(1)).alias("rows"),
    )


def calculated_booked_join(calculated: DataFrame, booked: DataFrame) -> DataFrame:
    """Calculated rows with their vendor-month's booked tax; booked-only groups get tax id ``NA``.

    Missing amounts stay NULL. ``is_fanned_out`` marks booked groups repeated on several rows.
    """
    keys = ["entity", "month", "vendor_key"]
    c = calculated.select(*keys, "pan_key", "section", "amount_books", "calculated")
    joined = c.join(booked.select(*keys, "booked"), keys, "full_outer")
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return joined.select(
        *keys,
        F.coalesce("pan_key", F.lit("NA")).alias("pan_key"),
        "section",
        "amount_books",
        "calculated",
        "booked",
        (F.col("booked").isNotNull() & (rows > 1)).alias("is_fanned_out"),
    )


def _diff(a: Column, b: Column) -> Column:
    return (a - b).cast(MONEY)


FINAL_COLUMNS = (
    "entity", "month", "vendor", "pan", "section_books", "section_filed", "amount_books", "amount_filed",
    "calculated", "booked", "tds_filed", "diff_booked_filed", "diff_calculated_filed", "diff_amount",
    "section_mismatch", "is_fanned_out",
)


def final_reconciliation(books: DataFrame, filed_monthly: DataFrame) -> DataFrame:
    """Books side (calculated with booked) against filed returns by (entity, month, tax id, section).

    The vendor and tax id shown are the books' when present, else the filing's. Differences are
    NULL when either side is missing. ``section_mismatch`` is false only for two equal sections,
    so it also marks one-sided rows. ``is_fanned_out`` marks rows whose booked group or filed row
    appears on more than one output row.
    """
    b = books.alias("b")
    f = filed_monthly.alias("f")
    cond = (
        (F.col("b.entity") == F.col("f.entity"))
        & (F.col("b.month") == F.col("f.month"))
        & (F.col("b.pan_key") == F.col("f.pan_key"))
        & (F.col("b.section") == F.col("f.section"))
    )
    j = b.join(f, cond, "full_outer")
    has_b = F.col("b.entity").isNotNull()
    has_f = F.col("f.entity").isNotNull()
    entity = F.coalesce("b.entity", "f.entity")
    month = F.coalesce("b.month", "f.month")
    # A row without a books side (or without a filed side) is its own group, so one-sided rows
    # never pool into one large window partition.
    booked_group = Window.partitionBy(
        entity, month,
        F.when(has_b, F.col("b.vendor_key")).otherwise(F.col("f.vendor_key")),
        F.when(~has_b, F.col("f.pan_key")),
        F.when(~has_b, F.col("f.section")),
        has_b,
    )
    filed_group = Window.partitionBy(
        entity, month,
        F.when(has_f, F.col("f.vendor_key")).otherwise(F.col("b.vendor_key")),
        F.when(has_f, F.col("f.pan_key")).otherwise(F.col("b.pan_key")),
        F.when(has_f, F.col("f.section")).otherwise(F.col("b.section")),
        has_f,
    )
    booked_repeats = F.col("b.booked").isNotNull() & (F.count(F.lit(1)).over(booked_group) > 1)
    filed_repeats = has_f & (F.count(F.lit(1)).over(filed_group) > 1)
    out = j.select(
        entity.alias("entity"),
        month.alias("month"),
        F.coalesce("b.vendor_key", "f.vendor_key").alias("vendor"),
        F.coalesce("b.pan_key", "f.pan_key").alias("pan"),
        F.col("b.section").alias("section_books"),
        F.col("f.section").alias("section_filed"),
        F.col("b.amount_books").alias("amount_books"),
        F.col("f.amount_paid").alias("amount_filed"),
        F.col("b.calculated").alias("calculated"),
        F.col("b.booked").alias("booked"),
        F.col("f.tds_deducted").alias("tds_filed"),
        _diff(F.col("b.booked"), F.col("f.tds_deducted")).alias("diff_booked_filed"),
        _diff(F.col("b.calculated"), F.col("f.tds_deducted")).alias("diff_calculated_filed"),
        _diff(F.col("b.amount_books"), F.col("f.amount_paid")).alias("diff_amount"),
        F.coalesce(F.col("b.section") != F.col("f.section"), F.lit(True)).alias("section_mismatch"),
        (booked_repeats | filed_repeats).alias("is_fanned_out"),
    )
    return out.select(*FINAL_COLUMNS)


def _sum0(c: str, type_: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_).alias(c)


def vendor_pan_summary(final: DataFrame) -> DataFrame:
    """Sums of the three-way report per (entity, vendor, tax id), differences recomputed."""
    s = final.groupBy("entity", "vendor", "pan").agg(
        _sum0("amount_books", MONEY),
        _sum0("amount_filed", MONEY),
        _sum0("calculated", "long"),
        _sum0("booked", MONEY),
        _sum0("tds_filed", MONEY),
    )
    return s.select(
        "*",
        _diff(F.col("booked"), F.col("tds_filed")).alias("diff_booked_filed"),
        _diff(F.col("calculated"), F.col("tds_filed")).alias("diff_calculated_filed"),
        _diff(F.col("amount_books"), F.col("amount_filed")).alias("diff_amount"),
    )


def final_control_totals(final: DataFrame) -> DataFrame:
    """Booked, calculated and filed tax per entity over the three-way report."""
    return final.groupBy("entity").agg(
        _sum0("booked", MONEY), _sum0("calculated", "long"), _sum0("tds_filed", MONEY)
    )


def unfiled_withholding(final: DataFrame) -> DataFrame:
    """Calculated tax that no filed row matches."""
    return final.filter(
        F.col("calculated").isNotNull() & (F.col("calculated") != 0) & F.col("tds_filed").isNull()
    ).select("entity", "month", "vendor", "pan", "section_books", "amount_books", "calculated", "booked")


def entity_month_overview(
    expense_lines: DataFrame, expenses: DataFrame, postings: DataFrame, filed: DataFrame
) -> DataFrame:
    """Per (entity, month): expenses, tax due, tax booked and tax filed, each counted once."""
    z_money = F.lit(None).cast(MONEY)
    z_long = F.lit(None).cast("long")

    def part(df: DataFrame, e: Column, c: Column, b: Column, f: Column) -> DataFrame:
        return df.select("entity", "month", e.alias("e"), c.alias("c"), b.alias("b"), f.alias("f"))

    due = expenses.filter(F.col("applicable") & (F.col("section") != NO_SECTION))
    parts = (
        part(expense_lines, F.col("amount"), z_long, z_money, z_money)
        .unionByName(part(due, z_money, F.col("tax"), z_money, z_money))
        .unionByName(part(postings, z_money, z_long, F.col("tds_amount"), z_money))
        .unionByName(part(filed, z_money, z_long, z_money, F.col("tds_deducted")))
    )
    return parts.groupBy("entity", "month").agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast(MONEY).alias("expense_amount"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("calculated"),
        F.coalesce(F.sum("b"), F.lit(0)).cast(MONEY).alias("booked"),
        F.coalesce(F.sum("f"), F.lit(0)).cast(MONEY).alias("filed"),
    )


def section_liability_by_quarter(expenses: DataFrame, filed: DataFrame) -> DataFrame:
    """Tax due against tax filed per (entity, financial-year quarter, section)."""
    due = expenses.filter(F.col("applicable") & (F.col("section") != NO_SECTION))
    keys = ["entity", "quarter", "section"]
    calc = due.groupBy("entity", fy_quarter("month").alias("quarter"), "section").agg(
        F.sum("tax").cast("long").alias("calculated")
    )
    fil = filed.groupBy("entity", fy_quarter("month").alias("quarter"), "section").agg(
        F.sum("tds_deducted").cast(MONEY).alias("filed")
    )
    j = calc.join(fil, keys, "full_outer")
    out = j.select(
        *keys,
        F.coalesce("calculated", F.lit(0)).cast("long").alias("calculated"),
        F.coalesce("filed", F.lit(0)).cast(MONEY).alias("filed"),
    )
    return out.withColumn("difference", (F.col("calculated") - F.col("filed")).cast(MONEY))
