"""Drafts of the next quarterly returns, from the tax due in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.config import NO_SECTION
from taxrecon.functions import MONEY, fy_quarter, reco_key

KEYS = ("entity", "quarter", "section", "vendor", "pan", "payment_date", "voucher_key")


def draft_returns(expenses: DataFrame) -> DataFrame:
    """Deductions to file: one row per voucher, vendor and section, as a return lists them.

    Vendors and tax ids are compared in capitals and without padding. Challan fields are empty, since
    the tax isn't deposited yet. Credit notes stay as negative deductions.
    """
    due = expenses.filter(F.col("applicable") & (F.col("section") != NO_SECTION))
    named = due.select(
        "entity", fy_quarter("month").alias("quarter"), "section", reco_key("vendor").alias("vendor"),
        reco_key("pan").alias("pan"), F.col("txn_date").alias("payment_date"), "voucher_key", "amount", "tax",
    )
    rows = named.groupBy(*KEYS).agg(
        F.sum("amount").cast(MONEY).alias("amount_paid"), F.sum("tax").cast(MONEY).alias("tds_deducted")
    )
    has_id = F.coalesce(F.col("pan").rlike("^[A-Z]{5}[0-9]{4}[A-Z]$"), F.lit(False))
    return rows.filter(F.col("tds_deducted") != 0).select(
        "*", F.lit("").alias("challan_no"), F.lit("").alias("challan_date"), has_id.alias("has_tax_id")
    )
