"""Exception reports for review: lines without a vendor, vendors without a tax id, vouchers with
several creditor lines, and vouchers that would distort the tax figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.config import EXPENSE_GROUPS, PAN_NOT_FOUND
from taxrecon.functions import compact_key, fold_key, month_of, row_digest
from taxrecon.operators.lines import is_creditor_line


def unassigned_expense_lines(vendored: DataFrame) -> DataFrame:
    """Expense lines with neither a usable party nor a named creditor in their voucher."""
    return vendored.filter(F.col("vendor_source") == "none").select(
        "entity", "voucher_key", "line_no", "ledger", "voucher_type", "narration"
    )


def missing_pan_vendors(expenses: DataFrame) -> DataFrame:
    """Raw vendor names without a tax id whose folded name has an applicable line without one."""
    no_pan = expenses.filter(F.col("pan") == PAN_NOT_FOUND)
    names = no_pan.select("entity", "vendor").distinct().withColumn("__key", fold_key("vendor"))
    keys = no_pan.filter(F.col("applicable")).select("entity", fold_key("vendor").alias("__key")).distinct()
    return names.join(keys, ["entity", "__key"], "left_semi").select("entity", "vendor")


def multi_creditor_vouchers(daybook: DataFrame) -> DataFrame:
    """Every line of vouchers with more than one creditor line (every row counted)."""
    counts = (
        daybook.filter(is_creditor_line())
        .groupBy("entity", "voucher_key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select("entity", "voucher_key")
    )
    return daybook.join(counts, ["entity", "voucher_key"], "left_semi").select(
        "entity", "voucher_key", "line_no", "ledger", "ledger_group", "party", "amount",
        month_of("txn_date").alias("month"), F.abs("amount").alias("abs_amount"),
    )


def late_entry_vouchers(daybook: DataFrame) -> DataFrame:
    """Vouchers entered in a later month than their date: one row per (entity, voucher).

    ``month`` is the voucher's date month, ``entered_month`` the month of its earliest entry time,
    ``months_late`` the whole months between them. Such vouchers change months that may already
    have been reported or filed, which is why the streaming totals revise earlier months.
    """
    per_voucher = daybook.groupBy("entity", "voucher_key").agg(
        F.min(month_of("txn_date")).alias("month"),
        F.min(F.trunc(F.col("updated_at").cast("date"), "month")).alias("entered_month"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.sum(F.when(F.coalesce(F.col("ledger_group").isin(*EXPENSE_GROUPS), F.lit(False)), -F.col("amount"))),
            F.lit(0),
        ).cast("decimal(18,2)").alias("expense_amount"),
    )
    late = F.months_between("entered_month", "month").cast("int")
    return per_voucher.withColumn("months_late", late).filter(F.col("months_late") >= 1).select(
        "entity", "voucher_key", "month", "entered_month", "months_late", "lines", "expense_amount"
    )


def voucher_problems(daybook: DataFrame, ledger_accounts: DataFrame, company_years: DataFrame) -> DataFrame:
    """One row per voucher and reason why it would distort the tax figures, with the lines at fault.

    Lines equal in every column of ``daybook`` count once. An unbalanced voucher and one of an
    unknown company are at fault with all their lines.
    """
    names = ledger_accounts.select("entity", compact_key("ledger_name").alias("__name")).distinct()
    years = company_years.groupBy("entity").agg(F.min("fy_start").alias("__from"), F.max("fy_end").alias("__to"))
    lines = (
        daybook.select(
            "entity", "voucher_key", "txn_date", "amount", fold_key("dr_cr").alias("__side"),
            compact_key("ledger").alias("__name"), F.col("ledger").isNotNull().alias("__named"),
            row_digest(daybook.columns).alias("__row"),
        )
        .join(names.withColumn("__known", F.lit(True)), ["entity", "__name"], "left")
        .join(years.withColumn("__company", F.lit(True)), "entity", "left")
    )
    side = F.col("__side")
    at_fault = {
        "wrong side": ((side == "dr") & (F.col("amount") > 0)) | ((side == "cr") & (F.col("amount") < 0)),
        "unknown company": F.col("__company").isNull(),
        "outside year": (F.col("txn_date") < F.col("__from")) | (F.col("txn_date") > F.col("__to")),
        "no ledger": ~F.col("__named"),
        "unknown ledger": F.col("__named") & F.col("__known").isNull(),
    }
    # One exchange by voucher serves both the removal of copies and the counts.
    faults = lines.select("entity", "voucher_key", "amount", "__row", *[fault.alias(name) for name, fault in at_fault.items()])
    once = faults.repartition("entity", "voucher_key").distinct()
    counts = [F.struct(F.lit(name).alias("problem"), F.count_if(F.col(name)).alias("lines")) for name in at_fault]
    unbalanced = F.when(F.coalesce(F.sum("amount"), F.lit(0)) != 0, F.count(F.lit(1))).otherwise(0)
    counts.append(F.struct(F.lit("unbalanced").alias("problem"), unbalanced.alias("lines")))
    found = once.groupBy("entity", "voucher_key").agg(F.array(*counts).alias("found"))
    return found.select("entity", "voucher_key", F.inline("found")).filter(F.col("lines") > 0)
