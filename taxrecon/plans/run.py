"""One computation run over a set of books: every stage as a lazily built DataFrame.

``TaxRun`` wires the operators together in the order the rules require and builds each stage at
most once per run, so several reports share one plan for their common inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.config import RunConfig
from taxrecon.operators import booked as bk
from taxrecon.operators import classify as cl
from taxrecon.operators import exceptions as ex
from taxrecon.operators import filing as fl
from taxrecon.operators import reconcile as rc
from taxrecon.operators import rules as ru
from taxrecon.operators import withholding as wh
from taxrecon.operators.lines import expense_lines, voucher_profile
from taxrecon.plans.inputs import Books
from taxrecon.sources.schemas import DAYBOOK_CORE
from taxrecon.sources.tables import ROW_TAG


class TaxRun:
    """All stages of one run. ``ranges`` sets the number of range partitions of ordered scans.

    Every branch of a report scans the journal files for itself, with its own columns and filters.
    Expense lines with their sections are stored in the shared folder when a stage that needs vendor
    totals is first used, so such a report shows the files as they were then.
    """

    def __init__(self, books: Books, config: RunConfig | None = None, ranges: int | None = None):
        self.books = books
        self.config = config or RunConfig()
        self.ranges = ranges
        cols = [c for c in DAYBOOK_CORE + (ROW_TAG,) if c in books.daybook.columns]
        self.daybook = books.daybook.select(*cols)

    def use(self, stage: str, df: DataFrame) -> "TaxRun":
        """Replace a stage by an already materialised table, such as one read back from storage;
        later stages then build on it."""
        self.__dict__[stage] = df
        return self

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kwargs) -> "TaxRun":
        return cls(Books.from_dir(spark, base_dir), **kwargs)

    # Rule tables -----------------------------------------------------------------------------
    @cached_property
    def rule_rejections(self) -> DataFrame:
        return ru.rule_table_rejections(self.books.rates, self.books.overrides)

    @cached_property
    def rates(self) -> DataFrame:
        return ru.prepared_rates(self.books.rates)

    @cached_property
    def overrides(self) -> DataFrame:
        return ru.valid_overrides(self.books.overrides)

    @cached_property
    def pan_map(self) -> DataFrame:
        return ru.vendor_pan_map(self.books.ledger_accounts)

    @cached_property
    def labels(self) -> DataFrame:
        return cl.latest_section_labels(self.books.labels)

    # Expense report --------------------------------------------------------------------------
    @cached_property
    def expense_lines(self) -> DataFrame:
        return expense_lines(self.daybook, self.config.expense_groups)

    @cached_property
    def vendored(self) -> DataFrame:
        return wh.attach_vendor(self.expense_lines, self.daybook)

    @cached_property
    def with_pans(self) -> DataFrame:
        return wh.attach_pan(self.vendored, self.pan_map)

    @cached_property
    def sectioned(self) -> DataFrame:
        return wh.attach_sections(self.with_pans, self.labels, self.books.company_years, self.overrides)

    @cached_property
    def totalled(self) -> DataFrame:
        # Only the expense report shows narrations; they are too long to store for the other ones.
        return wh.attach_vendor_totals(self.sectioned.drop("narration"), self.ranges)

    @cached_property
    def applicability(self) -> DataFrame:
        return wh.attach_applicability(self.totalled, self.rates)

    @cached_property
    def taxed(self) -> DataFrame:
        return wh.attach_tax(self.applicability, self.config.goods_threshold)

    @cached_property
    def numbered_lines(self) -> DataFrame:
        """Expense lines with their report row number (numbered before the rules, while narrow)."""
        return wh.number_expense_rows(self.expense_lines, self.ranges)

    @cached_property
    def expenses(self) -> DataFrame:
        """Every expense line with all rule columns and its report row number."""
        return wh.rule_chain(
            self.numbered_lines, self.daybook, self.pan_map, self.labels, self.books.company_years,
            self.overrides, self.rates, threshold=self.config.goods_threshold, ranges=self.ranges,
        )

    @cached_property
    def expense_report(self) -> DataFrame:
        return wh.expense_report(self.expenses)

    # Books side ------------------------------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return voucher_profile(self.daybook)

    @cached_property
    def postings(self) -> DataFrame:
        return bk.booked_tax_postings(self.daybook, self.profile)

    @cached_property
    def not_considered(self) -> DataFrame:
        return bk.not_considered_vouchers(self.daybook, self.profile)

    @cached_property
    def booked_by_month(self) -> DataFrame:
        return bk.booked_by_month(self.postings)

    @cached_property
    def calculated_by_month(self) -> DataFrame:
        return bk.calculated_by_month(self.taxed)

    @cached_property
    def books_reco(self) -> DataFrame:
        return bk.books_reconciliation(self.calculated_by_month, self.booked_by_month, self.config.variance_tolerance)

    # Filed returns ---------------------------------------------------------------------------
    @cached_property
    def filing(self) -> dict[str, DataFrame]:
        return fl.read_filings(self.books.filing_blocks, self.ranges)

    @cached_property
    def filed_by_month(self) -> DataFrame:
        return rc.filed_by_month(self.filing["filed"])

    # Three-way report ------------------------------------------------------------------------
    @cached_property
    def calculated_by_vendor_pan(self) -> DataFrame:
        return rc.calculated_by_vendor_pan(self.taxed)

    @cached_property
    def calculated_booked(self) -> DataFrame:
        return rc.calculated_booked_join(self.calculated_by_vendor_pan, rc.booked_by_vendor_key(self.postings))

    @cached_property
    def final_reco(self) -> DataFrame:
        return rc.final_reconciliation(self.calculated_booked, self.filed_by_month)

    # Exceptions ------------------------------------------------------------------------------
    @cached_property
    def unassigned(self) -> DataFrame:
        return ex.unassigned_expense_lines(self.vendored)

    @cached_property
    def missing_pan(self) -> DataFrame:
        return ex.missing_pan_vendors(self.applicability)

    @cached_property
    def multi_creditor(self) -> DataFrame:
        return ex.multi_creditor_vouchers(self.daybook)

    def reports(self) -> dict[str, DataFrame]:
        """Every published table of a run, by name."""
        reco = self.books_reco
        final = self.final_reco
        return {
            "rule_rejections": self.rule_rejections,
            "section_map": cl.map_ledger_sections(self.daybook, self.books.labels),
            "expenses": self.expense_report,
            "unassigned_expense_lines": ex.unassigned_expense_lines(self.expenses),
            "missing_pan_vendors": ex.missing_pan_vendors(self.expenses).orderBy("entity", "vendor"),
            "multi_creditor_vouchers": self.multi_creditor,
            "booked_tax_postings": self.postings,
            "not_considered_vouchers": self.not_considered,
            "books_reconciliation": reco,
            "vendor_books_summary": bk.vendor_books_summary(reco, self.config.variance_tolerance),
            "books_control_totals": bk.books_control_totals(reco),
            "filed_deductions": self.filing["filed"],
            "rejected_filing_rows": self.filing["rejected"],
            "final_reconciliation": final.orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("vendor"), F.asc_nulls_last("pan")),
            "vendor_pan_summary": rc.vendor_pan_summary(final),
            "final_control_totals": rc.final_control_totals(final),
        }
