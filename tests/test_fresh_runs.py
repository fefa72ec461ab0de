"""Reports follow the books: new files, second runs, damaged markers and broken inputs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from books import frame
from taxrecon.operators.filing import read_filings
from taxrecon.plans import queries as q
from taxrecon.plans.run import TaxRun
from taxrecon.plans.run_all import materialize_stages, publish_reports, run_all
from taxrecon.sinks.reports import read_report
from taxrecon.sources import schemas
from taxrecon.sources.rule_files import read_rule_sheet
from test_golden import filing_blocks

TABLES = (
    "ledger_accounts", "company_years", "filing_blocks", "withholding_rates", "vendor_overrides", "section_labels",
    "label_replies",
)


def books_with_part(spark, data_dir, folder, part):
    """A copy of the small sample books whose journal holds only one half of the vouchers."""
    source = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    add_part(spark, data_dir, folder, part)


def add_part(spark, data_dir, folder, part):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "daybook_lines.parquet"))
    lines.where(F.col("voucher_key") % 2 == part).write.mode("append").parquet(f"{folder}/daybook_lines.parquet")


def test_report_sees_new_files(spark, data_dir, scratch):
    books_with_part(spark, data_dir, scratch, 0)
    whole = q.expense_lines(spark, os.path.join(data_dir, "sf0.001")).count()
    assert q.expense_lines(spark, scratch).count() < whole
    add_part(spark, data_dir, scratch, 1)
    assert q.expense_lines(spark, scratch).count() == whole


def test_second_publish_replaces_figures(spark, data_dir, scratch):
    books_with_part(spark, data_dir, f"{scratch}/half", 0)
    publish_reports(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out")
    publish_reports(spark, f"{scratch}/half", f"{scratch}/out")
    want = q.expense_lines(spark, f"{scratch}/half").count()
    assert read_report(spark, f"{scratch}/out", "expenses").count() == want


def test_labels_are_kept_between_runs(spark, data_dir, scratch):
    asked = f"{scratch}/asked"
    os.mkdir(asked)

    def classifier(names):
        with open(f"{asked}/{abs(hash(tuple(names)))}", "w") as out:
            out.write("\n".join(names))
        return json.dumps({n: "194C" for n in names})

    run_all(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out", classifier)
    first = len(os.listdir(asked))
    for name in os.listdir(asked):
        os.rename(f"{asked}/{name}", f"{scratch}/{name}.first")
    run_all(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out", classifier)
    assert first > 0 and os.listdir(asked) == []


def test_empty_header_row_spoils_no_other_document(spark):
    good = filing_blocks()
    bad = [dict(b, doc="r2.docx", cells=[] if b["row_no"] == 0 else b.get("cells")) for b in good]
    filed = read_filings(frame(spark, schemas.FILING_BLOCKS, good + bad))["filed"]
    assert {r["doc"] for r in filed.collect()} == {"r1.docx"} and filed.count() == 4


def rows_schema(spark):
    return spark.createDataFrame([], "n int").schema


def test_sheet_without_rate_header_fails(spark, scratch):
    with open(f"{scratch}/rates.csv", "w") as out:
        out.write("Section,Rte,Rate for individual,Limit 1,Limit 2\n194C,2,1,100000,30000\n")
    with pytest.raises(ValueError, match="Rate"):
        read_rule_sheet(spark, f"{scratch}/rates.csv", "withholding_rates")


def test_stored_stages_give_the_same_reports_without_recomputing_them(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    plain, root = TaxRun.from_dir(spark, base).reports(), f"{scratch}/stages"
    stored = materialize_stages(TaxRun.from_dir(spark, base), root).reports()
    for name in ("expenses", "unassigned_expense_lines", "missing_pan_vendors", "rejected_filing_rows", "vendor_pan_summary"):
        assert sorted(map(str, stored[name].collect())) == sorted(map(str, plain[name].collect())), name
    for name in ("vendor_books_summary", "final_control_totals", "filed_deductions", "rejected_filing_rows"):
        assert all(root in path for path in stored[name].inputFiles()), name
