"""End-to-end run for a set of entities: ingest, classify, compute, extract, reconcile, publish.

Stage results that several later stages read are written as tables and read back, which both
avoids recomputing them and cuts the lineage, so a lost executor only repeats the current stage.
Paid classifier calls are written before anything uses them.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.operators import classify as cl
from taxrecon.operators import filing as fl
from taxrecon.operators.scan import checkpoint_dir
from taxrecon.operators.withholding import EXPENSE_REPORT_COLUMNS
from taxrecon.plans.inputs import Books
from taxrecon.plans.labelling import with_kept_labels
from taxrecon.plans.run import TaxRun
from taxrecon.sinks.reports import publish
from taxrecon.sinks.versioned import current_version, store
from taxrecon.sources import ingest
from taxrecon.sources.tables import ROW_TAG, table_path

TAXED_COLUMNS = (*EXPENSE_REPORT_COLUMNS, "vendor_source")


def materialize_stages(run: TaxRun, root: str) -> TaxRun:
    """Write the stages several reports read (taxed expense lines, booked postings, filed rows, and
    both reconciliations) under ``root`` and make the run read back what it wrote, so each is computed
    once and a lost executor repeats only the report being written. Every call writes new versions.

    Expense lines keep the columns that reports use. They aren't partitioned by company here, as this
    would move them all once more; the published table is."""
    taxed = store(run.expenses.select(*TAXED_COLUMNS), f"{root}/expense_lines_taxed")
    run.use("taxed", taxed).use("expenses", taxed)
    # Both reports on booked tax need only the vouchers that book some.
    run.use("profile", store(run.profile.filter("has_tax"), f"{root}/tax_vouchers"))
    run.use("postings", store(run.postings, f"{root}/booked_postings"))
    blocks = run.books.filing_blocks
    runs = store(fl.filing_section_runs(blocks, run.ranges), f"{root}/filing_runs")
    tables = store(fl.filing_tables(runs), f"{root}/filing_tables")
    banners = fl.filing_vendor_banners(runs, tables, run.ranges, blocks)
    candidates = store(fl.filing_rows(banners), f"{root}/filing_rows")
    filing = {"runs": runs, "tables": tables, "banners": banners}
    filing |= {"filed": fl.extract_filing(candidates), "rejected": fl.rejected_filing_rows(tables, candidates)}
    run.use("filing", filing)
    run.use("books_reco", store(run.books_reco, f"{root}/books_reconciliation"))
    return run.use("final_reco", store(run.final_reco, f"{root}/final_reconciliation"))


def _work_dir(spark: SparkSession, out_dir: str | None, what: str) -> str:
    return out_dir or f"{checkpoint_dir(spark)}/{what}-{uuid.uuid4().hex}"


def run_all(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    classifier: cl.Classifier | None = None,
    seconds_per_call: float = 0,
) -> dict[str, str]:
    """Run every stage over the inputs in ``base_dir`` and publish all reports under ``out_dir``.

    With a ``classifier`` the uncached expense ledgers are classified afresh; without one the
    stored classifier replies are used. Calls keep ``seconds_per_call`` apart. Labels obtained by earlier runs into the same ``out_dir``
    are kept, so no ledger is sent to the classifier again. Returns the folder of each published
    table.
    """
    out = _work_dir(spark, out_dir, "run")
    books = Books.from_dir(spark, base_dir)

    # Ingest: typed line table with source positions; quarantined rows are published too.
    loaded = ingest.ingest_daybook(spark, table_path(base_dir, "daybook_lines"))
    # Numbering has cut the lines into ranges of few companies each, so they need no further move.
    lines = store(loaded["lines"], f"{out}/line_table", partition_by=("entity",), gathered=True)
    lines = lines.withColumn(ROW_TAG, F.col("src_pos"))

    # Classify: new labels are written before the section map uses them.
    labels = with_kept_labels(books.labels, out)
    if classifier is not None:
        replies = cl.classify_batches(
            cl.request_batches(cl.unclassified_ledgers(lines, labels)), classifier, seconds_per_call=seconds_per_call
        )
        replies = store(replies, f"{out}/classifier_replies")
    else:
        replies = books.replies
    cache = store(cl.update_section_cache(lines, labels, cl.parse_classifier_replies(replies)), f"{out}/section_cache")

    run = materialize_stages(TaxRun(replace(books, daybook=lines, labels=cache)), f"{out}/stages")

    tables = {
        "quarantine": loaded["quarantine"],
        "repeated_rows": ingest.repeated_rows(lines),
        "ledger_master": ingest.ingest_ledger_master(spark, table_path(base_dir, "ledger_accounts")),
        "section_cache": cache,
        **run.reports(),
    }
    folders = publish(tables, f"{out}/reports")
    cur = current_version(spark, f"{out}/line_table")
    folders["line_table"] = cur[1] if cur else ""
    return folders


def _summary(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in sorted(folders.items())
        if path
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every stage and list each published table with its row count."""
    return _summary(spark, run_all(spark, base_dir))


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Compute the reports of ``base_dir`` and publish each as a new committed version."""
    out = _work_dir(spark, out_dir, "reports")
    run = materialize_stages(TaxRun.from_dir(spark, base_dir), f"{out}/_stages")
    return publish(run.reports(), out)


def publish_reports_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the reports and list each published table with its row count."""
    return _summary(spark, publish_reports(spark, base_dir))
