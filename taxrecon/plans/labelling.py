"""Labelling of new expense ledgers run after run, with the labels kept in between.

The cache of labels is a published table: each run reads what the one before committed, asks the
classifier only about ledgers it lacks, and commits the new labels before the next run starts. A run
whose calls fail labels less and ends well; the next run that meets those ledgers asks again.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.functions import month_of
from taxrecon.operators import classify as cl
from taxrecon.operators.lines import is_expense_group
from taxrecon.operators.scan import stored
from taxrecon.sinks.versioned import read_current, store


@dataclass(frozen=True)
class LabelRun:
    """How many ledger keys a run met, found in the cache, asked about, and labelled."""

    ledgers: int
    known: int
    asked: int
    labelled: int


def with_kept_labels(labels: DataFrame, out: str) -> DataFrame:
    """``labels`` and what runs into ``out`` have added for keys that they lack.

    Ledgers are matched by key, so a corrected label wins over an older one under any spelling.
    """
    kept = read_current(labels.sparkSession, f"{out}/section_cache", labels.schema)
    key = cl.cache_rows(labels).select("ledger_norm").where("ledger_norm IS NOT NULL").distinct()
    kept = kept.withColumn("ledger_norm", F.coalesce("ledger_norm", cl.normalize_ledger("ledger")))
    top = labels.agg(F.max("seq")).first()[0] or 0
    added = kept.join(key, "ledger_norm", "left_anti").withColumn("seq", F.col("seq") + F.lit(top).cast("long"))
    return labels.unionByName(added.select(labels.columns))


def label_run(
    lines: DataFrame, labels: DataFrame, classifier: cl.Classifier, out: str, seconds_per_call: float = 0,
    parallelism: int | None = None,
) -> LabelRun:
    """Label the expense ledgers of ``lines`` that neither ``labels`` nor earlier runs into ``out`` know.

    All calls of the run together keep ``seconds_per_call`` apart. The cache is committed under
    ``out`` with the ledgers in use first.
    """
    known = stored(with_kept_labels(labels, out), "known-labels")
    new = stored(cl.unclassified_ledgers(lines, known), "new-ledgers")
    ledgers, asked, labelled = cl.first_spellings(lines).count(), new.count(), 0
    cache = known
    if asked:
        replies = cl.classify_batches(cl.request_batches(new), classifier, parallelism, seconds_per_call)
        replies = cl.parse_classifier_replies(store(replies, f"{out}/classifier_replies"))
        added = stored(cl.new_cache_rows(lines, known, replies), "new-labels")
        labelled = added.count()
        cache = known.unionByName(added.select(known.columns))
    store(cl.in_use_first(lines, cache), f"{out}/section_cache")
    return LabelRun(ledgers, ledgers - asked, asked, labelled)


def label_monthly(
    daybook: DataFrame, labels: DataFrame, classifier_of: Callable[[datetime.date], cl.Classifier], out: str,
    seconds_per_call: float = 0,
) -> DataFrame:
    """One run per month with expense lines, oldest first, and a row for each: its counts of ledger keys.

    ``classifier_of`` gives the classifier of a month. The journal is read once: runs work on the
    distinct ledgers of each month.
    """
    lines = daybook.where(is_expense_group() & F.col("ledger").isNotNull())
    uses = lines.groupBy(month_of("txn_date").alias("month"), "ledger", "ledger_group").agg(
        F.min(F.struct("entity", "voucher_key", "line_no")).alias("first")
    )
    uses = stored(uses.select("month", "ledger", "ledger_group", "first.*"), "monthly-ledgers")
    months = [r[0] for r in uses.select("month").distinct().orderBy("month").collect()]
    rows = []
    for month in months:
        run = label_run(uses.where(F.col("month") == F.lit(month)), labels, classifier_of(month), out, seconds_per_call)
        rows.append((month, run.ledgers, run.known, run.asked, run.labelled))
    return daybook.sparkSession.createDataFrame(rows, "month date, ledgers long, known long, asked long, labelled long")
