"""Named reports over a directory of input tables, one function per report.

Each function takes a SparkSession and the directory that holds the input tables
(``<dir>/<table>.parquet``) and returns the report as a lazy DataFrame with a fixed schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.operators import booked as bk
from taxrecon.operators import classify as cl
from taxrecon.operators import exceptions as ex
from taxrecon.operators import filing as fl
from taxrecon.operators import reconcile as rc
from taxrecon.operators import returns as rt
from taxrecon.operators import review as rv
from taxrecon.operators import rules as ru
from taxrecon.operators.lines import creditor_lines as _creditor_lines
from taxrecon.operators.lines import voucher_profile as _voucher_profile
from taxrecon.operators.scan import checkpoint_dir, stored
from taxrecon.plans.inputs import Books
from taxrecon.plans.run import TaxRun
from taxrecon.sinks.returns import write_returns
from taxrecon.sources.tables import ROW_TAG, table_path


def _run(spark: SparkSession, base_dir: str) -> TaxRun:
    return TaxRun.from_dir(spark, base_dir)


def _books(spark: SparkSession, base_dir: str) -> Books:
    return Books.from_dir(spark, base_dir)


# Ingest and rule tables --------------------------------------------------------------------------


def vendor_pan_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).pan_map.select("entity", "name_key", "pan", "pan_type", "master_id")


def validate_rule_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).rule_rejections


def prepared_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).rates


def valid_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).overrides


# Classification --------------------------------------------------------------------------------

def distinct_expense_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.distinct_expense_ledgers(_books(spark, base_dir).daybook)


def first_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.first_spellings(_books(spark, base_dir).daybook)


def latest_section_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.latest_section_labels(_books(spark, base_dir).labels)


def unclassified_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    b = _books(spark, base_dir)
    return cl.unclassified_ledgers(b.daybook, b.labels)


def map_ledger_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    b = _books(spark, base_dir)
    return cl.map_ledger_sections(b.daybook, b.labels)


def cache_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    b = _books(spark, base_dir)
    return cl.cache_in_use(b.daybook, b.labels)


def classification_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    b = _books(spark, base_dir)
    return cl.classification_coverage(b.daybook, b.labels)


def parse_classifier_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.parse_classifier_replies(_books(spark, base_dir).replies).select(
        "batch_id", "ledger", "section", "status"
    )


def classify_unmapped_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncached expense ledger names classified offline by keyword, in batches of ten."""
    b = _books(spark, base_dir)
    return cl.classify_unmapped_ledgers(b.daybook, b.labels, cl.keyword_classifier)


def update_section_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cache with labels from the stored classifier replies appended."""
    b = _books(spark, base_dir)
    parsed = cl.parse_classifier_replies(b.replies)
    return cl.update_section_cache(b.daybook, b.labels, parsed)


# Expense report --------------------------------------------------------------------------------

def expense_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).expense_lines.select(
        "entity", "voucher_key", "line_no", "month", "ledger", "ledger_group", "voucher_type", "narration", "amount"
    )


def expense_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).vendored.select(
        "entity", "voucher_key", "line_no", "ledger", "amount", "vendor", "vendor_source"
    )


def expense_line_pans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).with_pans.select(
        "entity", "voucher_key", "line_no", "vendor", "name_key", "pan", "pan_type"
    )


def expense_line_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).sectioned.select("entity", "voucher_key", "line_no", "ledger", "vendor", "mapped_section", "section")


def vendor_section_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).totalled.select(
        "entity", "voucher_key", "line_no", "vendor", "section", "amount", "vendor_total"
    )


def line_applicability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).applicability.select(
        "entity", "voucher_key", "line_no", "vendor", "section", "vendor_total", "limit1", "limit2", "applicable",
        "reason",
    )


def purchase_threshold_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).taxed.filter(F.col("section") == "194Q").select(
        "entity", "voucher_key", "line_no", "vendor", "month", "amount", "prior", "base", "tax"
    )


def line_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).taxed.select(
        "entity", "voucher_key", "line_no", "section", "amount", "applicable", "rate", "tax"
    )


def expense_row_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    from taxrecon.operators.withholding import number_expense_rows

    return number_expense_rows(_run(spark, base_dir).expense_lines).select("entity", "voucher_key", "line_no", "row_no")


def compute_withholding(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expense report: every expense line with vendor, tax id, section, limits and tax."""
    return _run(spark, base_dir).expense_report


def override_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense lines whose section or applicability the turnover gate or an override changed."""
    t = _run(spark, base_dir).taxed
    changed = (
        (F.col("gated_section") != F.col("mapped_section"))
        | (F.col("section") != F.col("gated_section"))
        | F.col("overridden")
    )
    return t.filter(changed).select(
        "entity", "voucher_key", "line_no", "vendor", "mapped_section", "gated_section", "section",
        "rule_applicable", "applicable", "reason", "overridden",
    )


def threshold_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each vendor's running goods purchases first pass the threshold."""
    r = _run(spark, base_dir)
    t = r.taxed.filter(F.col("section") == "194Q")
    limit = F.lit(r.config.goods_threshold)
    crossing = (F.abs("prior") + F.abs("amount")) > limit
    first = F.min(F.when(crossing, F.struct("month", "voucher_key", "line_no")))
    out = t.groupBy("entity", "vendor").agg(
        first.alias("w"), F.sum("amount").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("lines")
    )
    return out.select(
        "entity", "vendor", F.col("w.month").alias("crossing_month"), F.col("w.voucher_key").alias("crossing_voucher"),
        "total", "lines",
    )


def unassigned_expense_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).unassigned


def missing_pan_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).missing_pan


def late_entry_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vouchers entered one or more months after their date."""
    from taxrecon.operators.exceptions import late_entry_vouchers as late

    return late(_books(spark, base_dir).daybook)


def multi_creditor_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).multi_creditor


# Booked tax and two-way report -----------------------------------------------------------------

def creditor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _creditor_lines(_books(spark, base_dir).daybook)


def tds_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.tax_ledger_lines(_books(spark, base_dir).daybook)


def tax_ledgers_used(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.tax_ledgers_used(_books(spark, base_dir).daybook)


def tax_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.tax_vouchers(_books(spark, base_dir).daybook).select(
        "entity", "voucher_key", "line_no", "ledger", "ledger_group", "amount", "party"
    )


def voucher_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _voucher_profile(_books(spark, base_dir).daybook)


def booked_tax_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).postings


def not_considered_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).not_considered


def booked_tax_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).booked_by_month


def calculated_tax_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).calculated_by_month


def books_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).books_reco


def primary_vendor_section(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.primary_vendor_section(_run(spark, base_dir).books_reco)


def vendor_books_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.vendor_books_summary(_run(spark, base_dir).books_reco)


def books_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.books_control_totals(_run(spark, base_dir).books_reco)


# Filed returns ---------------------------------------------------------------------------------

def filing_section_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.filing_section_runs(_books(spark, base_dir).filing_blocks).select(
        "doc", "block_no", "row_no", "run_no", "section"
    )


def filing_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).filing["tables"].select("doc", "block_no", "section", "status", "data_rows")


def filing_vendor_banners(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).filing["banners"].select("doc", "block_no", "row_no", "is_banner", "vendor", "pan")


def extract_filing(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).filing["filed"]


def rejected_filing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).filing["rejected"]


def filed_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).filed_by_month


# Three-way report ------------------------------------------------------------------------------

def calculated_by_vendor_pan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).calculated_by_vendor_pan


def calculated_booked_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).calculated_booked


def final_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).final_reco


def vendor_pan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.vendor_pan_summary(_run(spark, base_dir).final_reco)


def final_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.final_control_totals(_run(spark, base_dir).final_reco)


def unfiled_withholding(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.unfiled_withholding(_run(spark, base_dir).final_reco)


def entity_month_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _run(spark, base_dir)
    return rc.entity_month_overview(r.expense_lines, r.taxed, r.postings, r.filing["filed"])


def section_liability_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _run(spark, base_dir)
    return rc.section_liability_by_quarter(r.taxed, r.filing["filed"])


# Review ------------------------------------------------------------------------------------------

def repeated_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vouchers exported more than once, with the amounts their copies repeat."""
    return rv.repeated_exports(_books(spark, base_dir).daybook.drop(ROW_TAG))


def tax_payable_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax withheld, cleared and still to be deposited, per tax ledger and month."""
    return rv.tax_payable_ledger(bk.tax_ledger_lines(_books(spark, base_dir).daybook))


def split_threshold_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax ids that pass a limit only when the vendor's spellings are added up."""
    return rv.split_threshold_vendors(_run(spark, base_dir).taxed)


def return_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where filed returns disagree with the tax due, and what to correct in them."""
    r = _run(spark, base_dir)
    return rv.return_corrections(r.taxed, r.filing["filed"])


def suggest_missing_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax ids that vendors without one may have, with the evidence for each.

    The list of these vendors is written to the shared folder in their order.
    """
    r = _run(spark, base_dir)
    return rv.suggest_tax_ids(stored(r.missing_pan.orderBy("entity", "vendor"), "missing-pan"), r.books.daybook, r.filing["filed"], r.pan_map)


def quarterly_return_draft(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deductions for the next returns; the returns are also written as documents to the shared folder."""
    drafts = stored(rt.draft_returns(_run(spark, base_dir).taxed), "return-drafts")
    write_returns(drafts, f"{checkpoint_dir(spark)}/returns-{uuid.uuid4().hex}").agg(F.sum("rows")).collect()
    return drafts


def tax_booking_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax due matched with tax booked across months, oldest first."""
    r = _run(spark, base_dir)
    return rv.tax_booking_delays(r.calculated_by_month, r.booked_by_month)


def challan_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether tax deposits in the books cover what filed returns claim as deposited."""
    r = _run(spark, base_dir)
    return rv.challan_coverage(bk.tax_ledger_lines(r.daybook), r.not_considered, r.filing["filed"])


def validate_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vouchers that would distort the tax figures, with the reason."""
    b = _books(spark, base_dir)
    return ex.voucher_problems(b.daybook.drop(ROW_TAG), b.ledger_accounts, b.company_years)
