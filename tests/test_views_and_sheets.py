"""Display views of the reports, and rule tables read from CSV sheets written in the test."""

import os

from books import LABELS, RATES, books
from taxrecon.operators.classify import latest_section_labels
from taxrecon.operators.rules import prepared_rates
from taxrecon.plans.run import TaxRun
from taxrecon.sinks.views import report_view
from taxrecon.sources.rule_files import read_rule_sheet
from test_golden import LEDGERS, daybook_rows, filing_blocks


def test_expense_view_names_and_labels(spark):
    run = TaxRun(books(spark, daybook_rows=daybook_rows(), ledgers=LEDGERS, labels=LABELS, rates=RATES, blocks=filing_blocks()))
    view = report_view(run.expense_report, "expenses")
    assert view.columns[:6] == ["Entity", "Row No", "Ledger", "Vendor Associated", "PAN", "Month"]
    first = view.orderBy("Row No").first()
    assert (first["Month"], first["TDS Applicable"], first["TDS Amount"]) == ("Apr-24", "Yes", 700)
    final = report_view(run.final_reco, "final_reconciliation")
    # No turnover flag is given, so the goods lines (the only June line) are gated off.
    assert {r["Month"] for r in final.collect()} == {"APR-24", "MAY-24"}


def test_rule_sheets(spark, scratch):
    rates = os.path.join(scratch, "rates.csv")
    with open(rates, "w") as fh:
        fh.write("Section,Rate,Rate for individual,Limit 1,Limit 2\n 194C ,2,1,100000,30000\n194J,10,10,50000,\n192,slab,slab,,\n")
    got = {r["section"]: r for r in prepared_rates(read_rule_sheet(spark, rates, "withholding_rates")).collect()}
    assert float(got["194C"]["limit2"]) == 30000 and got["194J"]["limit2"] is None and float(got["192"]["rate"]) == 0
    cache = os.path.join(scratch, "cache.csv")
    with open(cache, "w") as fh:
        fh.write("Ledger,TDS Section,In Use,Ledger_norm\nOffice Rent,194I,Yes,\nOffice Rent,194J,No,office rent\n")
    latest = {r["ledger_norm"]: r["section"] for r in latest_section_labels(read_rule_sheet(spark, cache, "section_labels")).collect()}
    assert latest == {"office rent": "194J"}
    missing = read_rule_sheet(spark, os.path.join(scratch, "none.csv"), "vendor_overrides", required=False)
    assert missing.count() == 0 and missing.columns == ["vendor", "applicable", "tds_section", "reason"]
