"""Line selections of the journal: expense, creditor and tax lines, and per-voucher facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.config import (
    CREDITOR_GROUP_KEYS,
    EXPENSE_GROUP_KEYS,
    EXPENSE_GROUPS,
    TAX_GROUP_KEY,
    UNASSIGNED,
)
from taxrecon.functions import contains_word, fold_key, is_blank, month_of


def is_expense_group(group: Column | str = "ledger_group", groups=EXPENSE_GROUPS) -> Column:
    """Expense groups matched exactly: ``indirect expenses`` in lower case is not one."""
    g = F.col(group) if isinstance(group, str) else group
    return F.coalesce(g.isin(*groups), F.lit(False))


def is_creditor_line(group: Column | str = "ledger_group") -> Column:
    """Creditor or unsecured-loan line, group matched ignoring case and padding."""
    return F.coalesce(fold_key(group).isin(*CREDITOR_GROUP_KEYS), F.lit(False))


def is_tax_line(ledger: str = "ledger", group: str = "ledger_group") -> Column:
    """A line booking withheld tax: a ``Duties & Taxes`` ledger naming TDS, not salary withholding.

    The ledger must contain ``TDS``, not ``SALARY`` (ignoring case), and not the whole word
    ``192`` (so ``TDS 192B`` still counts). GST lines never match.
    """
    name = F.upper(F.col(ledger))
    return F.coalesce(
        (fold_key(group) == TAX_GROUP_KEY)
        & F.col(ledger).isNotNull()
        & name.contains("TDS")
        & ~name.contains("SALARY")
        & ~contains_word(name, "192"),
        F.lit(False),
    )


def expense_lines(daybook: DataFrame, groups=EXPENSE_GROUPS) -> DataFrame:
    """Expense lines with the expense as a positive amount (debits are negative in the books)."""
    extra = [c for c in ("party", "txn_date", "row_tag") if c in daybook.columns]
    return daybook.filter(is_expense_group("ledger_group", groups)).select(
        "entity",
        "voucher_key",
        "line_no",
        month_of("txn_date").alias("month"),
        "ledger",
        "ledger_group",
        "voucher_type",
        "narration",
        (-F.col("amount")).alias("amount"),
        *extra,
    )


def creditor_lines(daybook: DataFrame) -> DataFrame:
    """Vendor-side lines: creditor and unsecured-loan ledgers, NULL ledgers kept."""
    return daybook.filter(is_creditor_line()).select(
        "entity", "voucher_key", "line_no", "ledger", "ledger_group", "amount", month_of("txn_date").alias("month")
    )


def tax_lines(daybook: DataFrame) -> DataFrame:
    """Lines that book withheld tax."""
    return daybook.filter(is_tax_line())


def first_creditors(daybook: DataFrame) -> DataFrame:
    """Per voucher, the ledger of its lowest-numbered creditor line with a name."""
    named = daybook.filter(is_creditor_line() & F.col("ledger").isNotNull())
    return named.groupBy("entity", "voucher_key").agg(
        F.min(F.struct("line_no", "ledger"))["ledger"].alias("first_creditor")
    )


def voucher_profile(daybook: DataFrame) -> DataFrame:
    """One row per voucher: expense present, creditor count, first creditor, tax facts, type.

    A single aggregation with partial aggregation on the map side, so a large voucher costs no
    more than a small one.
    """
    creditor = is_creditor_line()
    tax = is_tax_line()
    return daybook.groupBy("entity", "voucher_key").agg(
        F.max(F.coalesce(fold_key("ledger_group").isin(*EXPENSE_GROUP_KEYS), F.lit(False))).alias("has_expense"),
        F.count(F.when(creditor, F.lit(1))).alias("creditor_count"),
        F.min(F.when(creditor & F.col("ledger").isNotNull(), F.struct("line_no", "ledger")))["ledger"].alias(
            "first_creditor"
        ),
        F.max(tax).alias("has_tax"),
        F.min(F.when(tax, F.struct("line_no", "amount")))["amount"].alias("first_tax_amount"),
        F.min(F.struct("line_no", "voucher_type"))["voucher_type"].alias("voucher_type"),
    )


def usable_party(party: str = "party") -> Column:
    """A party that names a vendor: not NULL, not blank, not literally ``Unassigned``."""
    return ~is_blank(party) & (F.col(party) != F.lit(UNASSIGNED))
