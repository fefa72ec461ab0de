"""Shared rule tables and masters: rates, vendor overrides, tax ids of ledgers.

The rate sheet and the override list are typed by hand. A key listed twice would make every later
lookup ambiguous, so such keys are reported by ``rule_table_rejections`` and left out of the
prepared tables instead of failing the run or silently picking one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.functions import (
    MONEY,
    RATE,
    compact_key,
    fold_key,
    is_blank,
    pan_type,
    parse_number,
    resolve_pan,
    strip,
)


def _duplicate_keys(df: DataFrame, key, table: str, reason: str) -> DataFrame:
    return (
        df.select(key.alias("rule_key"))
        .filter(F.col("rule_key").isNotNull())
        .groupBy("rule_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table).alias("rule_table"), "rule_key", "row_count", F.lit(reason).alias("reason"))
    )


def rule_table_rejections(rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Keys listed more than once: sections of the rate sheet, vendors of the override list."""
    return _duplicate_keys(rates, strip("section"), "withholding_rates", "duplicate section").unionByName(
        _duplicate_keys(overrides, fold_key("vendor"), "vendor_overrides", "duplicate vendor")
    )


def _unique_by(df: DataFrame, key_name: str) -> DataFrame:
    w = Window.partitionBy(key_name)
    return (
        df.filter(F.col(key_name).isNotNull())
        .withColumn("__rows", F.count(F.lit(1)).over(w))
        .filter(F.col("__rows") == 1)
        .drop("__rows")
    )


def prepared_rates(rates: DataFrame) -> DataFrame:
    """One numeric row per section listed exactly once.

    Rates and Limit 1 that are blank or not plain numbers (``slab``, ``nil``) become 0; a
    non-numeric Limit 2 stays NULL, meaning "no per-line limit".
    """
    typed = rates.select(
        strip("section").alias("section"),
        F.coalesce(parse_number(F.col("rate"), RATE), F.lit(0).cast(RATE)).alias("rate"),
        F.coalesce(parse_number(F.col("rate_individual"), RATE), F.lit(0).cast(RATE)).alias("rate_individual"),
        F.coalesce(parse_number(F.col("limit1"), MONEY), F.lit(0).cast(MONEY)).alias("limit1"),
        parse_number(F.col("limit2"), MONEY).alias("limit2"),
    )
    return _unique_by(typed, "section")


def valid_overrides(overrides: DataFrame) -> DataFrame:
    """One usable override per folded vendor key; keys listed twice are left out.

    ``applicable`` is ``Yes``/``No`` (any case and padding in the sheet) or NULL for anything else;
    a blank section keeps the mapped one; a blank reason reads ``Reason Not Provided``.
    """
    app = fold_key("applicable")
    typed = overrides.select(
        fold_key("vendor").alias("vendor_key"),
        F.when(app == "yes", F.lit("Yes")).when(app == "no", F.lit("No")).alias("applicable"),
        F.when(~is_blank("tds_section"), strip("tds_section")).alias("section"),
        F.concat(
            F.lit("Hardcoded - "),
            F.when(is_blank("reason"), F.lit("Reason Not Provided")).otherwise(strip("reason")),
        ).alias("reason_text"),
    )
    return _unique_by(typed, "vendor_key")


def ledger_master(ledger_accounts: DataFrame) -> DataFrame:
    """Ledger master rows with the vendor lookup key and the resolved tax id."""
    pan = resolve_pan("income_tax_number", "party_gstin")
    return ledger_accounts.select(
        "entity",
        "master_id",
        "ledger_name",
        "alter_id",
        compact_key("ledger_name").alias("name_key"),
        pan.alias("pan"),
    ).withColumn("pan_type", pan_type("pan"))


def vendor_pan_map(ledger_accounts: DataFrame) -> DataFrame:
    """One tax id per (entity, vendor lookup key): the latest master edit (highest alter_id, then
    master_id) wins. Aggregated with partial aggregation, so a key shared by many masters is fine."""
    m = ledger_master(ledger_accounts.filter(F.col("ledger_name").isNotNull()))
    latest = F.max(F.struct("alter_id", "master_id", "pan", "pan_type"))
    return (
        m.groupBy("entity", "name_key")
        .agg(latest.alias("w"))
        .select("entity", "name_key", "w.pan", "w.pan_type", "w.master_id")
    )
