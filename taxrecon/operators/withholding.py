"""The expense report: vendor, tax id, section, limits, applicability and tax of each expense line.

The rules are applied in a fixed order, which is part of their meaning:
ledger label -> turnover gate for goods -> vendor override of the section -> vendor totals ->
limits and applicability -> reason -> vendor override of applicability -> rate -> tax.
Goods purchases (194Q) are taxed only on the part of a vendor's running purchases above the
threshold; that running total is a skew-safe prefix scan, not a per-vendor window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.config import (
    GOODS_SECTION,
    GOODS_THRESHOLD,
    NO_SECTION,
    PAN_NOT_FOUND,
    SALARY_SECTION,
    UNASSIGNED,
)
from taxrecon.functions import (
    MONEY,
    RATE,
    compact_key,
    fold_key,
    normalize_ledger,
    pan_type,
    percent_of,
    round_away,
    strip,
    zero_money,
)
from taxrecon.operators.lines import expense_lines, first_creditors, usable_party
from taxrecon.operators.scan import prefix_scan, stored


def attach_vendor(expenses: DataFrame, daybook: DataFrame) -> DataFrame:
    """Vendor of each expense line: the voucher's party as written, else its first creditor,
    else ``Unassigned``; ``vendor_source`` says which."""
    with_creditor = expenses.join(first_creditors(daybook), ["entity", "voucher_key"], "left")
    party_ok = usable_party("party")
    has_creditor = F.col("first_creditor").isNotNull()
    return with_creditor.withColumns(
        {
            "vendor": F.when(party_ok, F.col("party"))
            .when(has_creditor, F.col("first_creditor"))
            .otherwise(F.lit(UNASSIGNED)),
            "vendor_source": F.when(party_ok, F.lit("party"))
            .when(has_creditor, F.lit("creditor"))
            .otherwise(F.lit("none")),
        }
    ).drop("first_creditor")


def attach_pan(expenses: DataFrame, pan_map: DataFrame) -> DataFrame:
    """Tax id of each line's vendor from the same entity's ledger master, by compact name key."""
    keyed = expenses.withColumn("name_key", compact_key("vendor"))
    right = pan_map.select("entity", "name_key", F.col("pan").alias("__pan"))
    pan = F.coalesce(F.col("__pan"), F.lit(PAN_NOT_FOUND))
    return (
        keyed.join(right, ["entity", "name_key"], "left")
        .withColumns({"pan": pan, "pan_type": pan_type(pan)})
        .drop("__pan")
    )


def attach_sections(
    expenses: DataFrame, labels: DataFrame, company_years: DataFrame, overrides: DataFrame
) -> DataFrame:
    """``mapped_section`` from the current ledger labels, ``gated_section`` after the turnover gate
    for goods, then ``section`` after a vendor override (which bypasses the gate).

    Also carries the override columns (``ov_applicable``, ``ov_reason``, ``overridden``) for the
    applicability step.
    """
    lab = labels.select(F.col("ledger_norm").alias("__key"), F.col("section").alias("__label"))
    turnover = company_years.select("entity", F.col("turnover_above_10cr").alias("__turnover"))
    ov = overrides.select(
        F.col("vendor_key").alias("__vendor_key"),
        F.col("applicable").alias("ov_applicable"),
        F.col("section").alias("ov_section"),
        F.col("reason_text").alias("ov_reason"),
    )
    df = expenses.withColumns({"__key": normalize_ledger("ledger"), "__vendor_key": fold_key("vendor")})
    df = df.join(lab, "__key", "left").join(turnover, "entity", "left").join(ov, "__vendor_key", "left")
    mapped = F.coalesce("__label", F.lit(NO_SECTION))
    gated = F.when(
        (mapped == GOODS_SECTION) & ~F.coalesce(F.col("__turnover"), F.lit(False)), F.lit(NO_SECTION)
    ).otherwise(mapped)
    df = df.withColumns(
        {
            "mapped_section": mapped,
            "gated_section": gated,
            "overridden": F.col("ov_reason").isNotNull(),
            "section": F.coalesce(F.col("ov_section"), gated),
        }
    )
    return df.drop("__key", "__label", "__turnover", "__vendor_key", "ov_section")


def attach_vendor_totals(expenses: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per line, two figures of its (entity, raw vendor, section) group, from one skew-safe scan:

    * ``vendor_total``: the signed total of the group over the whole input (NULL for section
      ``NA``);
    * ``prior``: for goods (194Q) lines, the sum of the group's earlier lines in (month, voucher,
      line) order, applicable or not; copies of one line follow each other. NULL otherwise.

    The lines are stored first, so the joins before this step run once although the scan reads its
    input more than once.
    """
    order = ["month", "voucher_key", "line_no"] + (["row_tag"] if "row_tag" in expenses.columns else [])
    scanned = prefix_scan(
        stored(expenses, "sectioned-expenses"),
        ["entity", "vendor", "section"],
        order,
        sums={"prior": F.col("amount")},
        totals={"__total": F.col("amount")},
        include_current=False,
        ranges=ranges,
        bounds_on=["entity", *order],
    )
    return scanned.withColumns(
        {
            "vendor_total": F.when(F.col("section") != NO_SECTION, F.col("__total").cast(MONEY)),
            "prior": F.when(F.col("section") == GOODS_SECTION, F.col("prior").cast(MONEY)),
        }
    ).drop("__total")


def _limit_text(limit: Column) -> Column:
    """A rupee limit printed the way a float prints: ``35000.0``, ``35000.5``."""
    trimmed = F.regexp_replace(limit.cast("string"), "0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def attach_applicability(expenses: DataFrame, rates: DataFrame) -> DataFrame:
    """Limits of the line's section, whether tax must be withheld, and why.

    Not applicable for sections blank, ``NA`` and ``192``; otherwise applicable when the vendor's
    total reaches Limit 1 or the line reaches Limit 2. A vendor override's Yes/No replaces the
    outcome, and its reason always replaces the reason. ``rule_applicable`` keeps the outcome
    before the override.
    """
    r = rates.select(
        F.col("section").alias("__rate_section"),
        F.col("limit1").alias("__limit1"),
        F.col("limit2"),
        F.col("rate").alias("__rate"),
        F.col("rate_individual").alias("__rate_individual"),
    )
    df = expenses.join(r, expenses["section"] == r["__rate_section"], "left").drop("__rate_section")
    limit1 = F.coalesce(F.col("__limit1"), F.lit(0).cast(MONEY))
    s = F.upper(strip("section"))
    above1 = F.coalesce(F.abs(F.col("vendor_total")) >= limit1, F.lit(False))
    above2 = F.coalesce(F.col("limit2").isNotNull() & (F.abs(F.col("amount")) >= F.col("limit2")), F.lit(False))
    rule_applicable = F.when(s.isin("", NO_SECTION, SALARY_SECTION), F.lit(False)).otherwise(above1 | above2)
    rule_reason = (
        F.when(s.isin("", NO_SECTION, "NONE", "NULL"), F.lit("Section NA"))
        .when(s == SALARY_SECTION, F.lit("Section 192 - Salary (not applicable)"))
        .when(above1, F.lit("Above Limit 1"))
        .when(above2, F.concat(F.lit("Above Limit 2 ("), _limit_text(F.col("limit2")), F.lit(")")))
        .otherwise(F.lit("Below Limits"))
    )
    applicable = F.when(F.col("ov_applicable").isNotNull(), F.col("ov_applicable") == "Yes").otherwise(rule_applicable)
    rate = (
        F.when(~applicable, F.lit(0).cast(RATE))
        .when(F.col("pan_type") == "P", F.coalesce(F.col("__rate_individual"), F.lit(0).cast(RATE)))
        .otherwise(F.coalesce(F.col("__rate"), F.lit(0).cast(RATE)))
    )
    return df.withColumns(
        {
            "limit1": limit1,
            "rule_applicable": rule_applicable,
            "applicable": applicable,
            "reason": F.when(F.col("overridden"), F.col("ov_reason")).otherwise(rule_reason),
            "rate": rate.cast(RATE),
        }
    ).drop("__limit1", "__rate", "__rate_individual")


def threshold_base(prior: Column, amount: Column, applicable: Column, threshold: int) -> Column:
    """Part of a goods line above the running threshold, with the line's sign.

    0 when not applicable; the whole amount once earlier purchases reach the threshold; the part
    beyond it for the line that crosses it; else 0.
    """
    t = F.lit(Decimal(threshold)).cast(MONEY)
    reach = F.abs(prior) + F.abs(amount)
    crossing = F.when(amount < 0, -(reach - t)).otherwise(reach - t)
    return (
        F.when(~applicable, zero_money())
        .when(F.abs(prior) >= t, amount)
        .when(reach > t, crossing)
        .otherwise(zero_money())
        .cast(MONEY)
    )


def attach_tax(expenses: DataFrame, threshold: int = GOODS_THRESHOLD) -> DataFrame:
    """Whole-rupee tax of every line: flat rate per line outside 194Q, threshold rule inside it
    (using ``prior`` from ``attach_vendor_totals``)."""
    is_goods = F.col("section") == GOODS_SECTION
    flat = F.when(F.col("applicable"), F.col("amount")).otherwise(zero_money()).cast(MONEY)
    base = F.when(is_goods, threshold_base(F.col("prior"), F.col("amount"), F.col("applicable"), threshold)).otherwise(flat)
    return expenses.withColumns({"base": base, "tax": round_away(percent_of(base, F.col("rate")))})


def number_expense_rows(expenses: DataFrame, ranges: int | None = None) -> DataFrame:
    """``row_no`` from 1 per entity in (voucher, line) order, copies numbered consecutively."""
    order = ["voucher_key", "line_no"] + (["row_tag"] if "row_tag" in expenses.columns else [])
    out = prefix_scan(
        expenses, ["entity"], order, sums={"row_no": F.lit(1).cast("long")}, ranges=ranges, bounds_on=["entity", *order]
    )
    return out.withColumn("row_no", F.col("row_no").cast("long"))


def compute_expenses(
    daybook: DataFrame,
    pan_map: DataFrame,
    labels: DataFrame,
    company_years: DataFrame,
    overrides: DataFrame,
    rates: DataFrame,
    *,
    threshold: int = GOODS_THRESHOLD,
    with_row_numbers: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """All expense lines with every intermediate column of the rules (see module docstring)."""
    df = expense_lines(daybook)
    if with_row_numbers:
        df = number_expense_rows(df, ranges)
    return rule_chain(df, daybook, pan_map, labels, company_years, overrides, rates, threshold=threshold, ranges=ranges)


def rule_chain(
    lines: DataFrame,
    daybook: DataFrame,
    pan_map: DataFrame,
    labels: DataFrame,
    company_years: DataFrame,
    overrides: DataFrame,
    rates: DataFrame,
    *,
    threshold: int = GOODS_THRESHOLD,
    ranges: int | None = None,
) -> DataFrame:
    """The rules, in order, over selected expense lines."""
    df = attach_vendor(lines, daybook)
    df = attach_pan(df, pan_map)
    df = attach_sections(df, labels, company_years, overrides)
    df = attach_vendor_totals(df, ranges)
    df = attach_applicability(df, rates)
    return attach_tax(df, threshold)


EXPENSE_REPORT_COLUMNS = (
    "entity", "voucher_key", "line_no", "row_no", "month", "ledger", "ledger_group", "voucher_type",
    "narration", "amount", "vendor", "pan", "section", "vendor_total", "applicable", "rate", "tax", "reason",
)


def expense_report(expenses: DataFrame) -> DataFrame:
    """The published expense report columns, in order."""
    return expenses.select(*EXPENSE_REPORT_COLUMNS)
