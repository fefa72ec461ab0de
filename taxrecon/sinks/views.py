"""Report views with the display names and column order people read the reports with.

The tables keep snake_case columns and typed values; a view renames and orders them, turns
months into labels such as ``Apr-24`` (``APR-24`` in the three-way report) and flags into
``Yes``/``No``. Views are for presentation only; sorting happens on the typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.functions import month_label

# Display names of each report, in order: (display name, column).
DISPLAY = {
    "expenses": [
        ("Row No", "row_no"), ("Ledger", "ledger"), ("Vendor Associated", "vendor"), ("PAN", "pan"),
        ("Month", "month"), ("Amount", "amount"), ("Key", "voucher_key"), ("Voucher Type", "voucher_type"),
        ("Narration", "narration"), ("Ledger Group", "ledger_group"), ("TDS Section", "section"),
        ("Total_Vendor_Amount", "vendor_total"), ("TDS Applicable", "applicable"), ("TDS Rate", "rate"),
        ("TDS Amount", "tax"), ("TDS Applicability Reason", "reason"),
    ],
    "unassigned_expense_lines": [
        ("Key", "voucher_key"), ("Ledger", "ledger"), ("Voucher Type", "voucher_type"), ("Narration", "narration"),
    ],
    "missing_pan_vendors": [("Vendor", "vendor")],
    "booked_tax_postings": [
        ("Month", "month"), ("Vendor", "vendor"), ("TDS Ledger", "tax_ledger"), ("TDS Amount", "tds_amount"),
        ("Entry Type", "entry_type"),
    ],
    "not_considered_vouchers": [("Voucher Key", "voucher_key"), ("Voucher Type", "voucher_type")],
    "books_reconciliation": [
        ("Month", "month"), ("Vendor", "vendor"), ("TDS Section", "section"), ("TDS as per Calculation", "calculated"),
        ("TDS as per Tally", "booked"), ("Difference", "difference"), ("is_variance", "is_variance"),
        ("is_fanned_out", "is_fanned_out"),
    ],
    "vendor_books_summary": [
        ("Vendor", "vendor"), ("TDS Section", "section"), ("TDS as per Calculation", "calculated"),
        ("TDS as per Tally", "booked"), ("Difference", "difference"), ("is_variance", "is_variance"),
    ],
    "filed_deductions": [
        ("Month", "month"), ("Vendor", "vendor"), ("PAN", "pan"), ("Section", "section"),
        ("Amount Paid", "amount_paid"), ("TDS Deducted", "tds_deducted"), ("Challan No.", "challan_no"),
        ("Challan Date", "challan_date"),
    ],
    "final_reconciliation": [
        ("Month", "month"), ("Vendor Name", "vendor"), ("PAN", "pan"), ("Section as per Tally", "section_books"),
        ("Section as per 26Q", "section_filed"), ("Amount Paid as per Tally", "amount_books"),
        ("Amount Paid as per 26Q", "amount_filed"), ("TDS as per Calculation", "calculated"),
        ("TDS as per Tally", "booked"), ("TDS as per 26Q", "tds_filed"),
        ("Difference TDS Tally vs 26Q", "diff_booked_filed"), ("Difference TDS Calculation vs 26Q", "diff_calculated_filed"),
        ("Difference Amount Tally vs 26Q", "diff_amount"), ("Difference Section Tally vs 26Q", "section_mismatch"),
        ("is_fanned_out", "is_fanned_out"),
    ],
    "vendor_pan_summary": [
        ("Vendor Name", "vendor"), ("PAN", "pan"), ("Amount Paid as per Tally", "amount_books"),
        ("Amount Paid as per 26Q", "amount_filed"), ("TDS as per Calculation", "calculated"),
        ("TDS as per Tally", "booked"), ("TDS as per 26Q", "tds_filed"),
        ("Difference TDS Tally vs 26Q", "diff_booked_filed"), ("Difference TDS Calculation vs 26Q", "diff_calculated_filed"),
        ("Difference Amount Tally vs 26Q", "diff_amount"),
    ],
}

# Reports whose flags are shown as Yes/No text.
_YES_NO = {("expenses", "applicable")}

# Reports whose month labels are upper-cased, as the three-way report's keys are.
_UPPER_MONTHS = {"final_reconciliation"}


def _display(report: str, column: str, c: Column) -> Column:
    if column == "month":
        label = month_label(c)
        return F.upper(label) if report in _UPPER_MONTHS else label
    if (report, column) in _YES_NO:
        return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
    return c


def report_view(df: DataFrame, report: str, keep_entity: bool = True) -> DataFrame:
    """The report with display names and order; ``entity`` first when ``keep_entity``."""
    cols = [F.col("entity").alias("Entity")] if keep_entity and "entity" in df.columns else []
    cols += [_display(report, c, F.col(c)).alias(name) for name, c in DISPLAY[report] if c in df.columns]
    return df.select(*cols)
