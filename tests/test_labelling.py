"""Labels kept between runs. Ledgers and replies are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from books import daybook, frame
from taxrecon.operators import classify as cl
from taxrecon.plans.labelling import label_run, with_kept_labels
from taxrecon.sources import schemas


def journal(spark, months):
    rows = [
        {"voucher_key": i, "line_no": 1, "txn_date": dt.date(2024, month, 3), "ledger": name, "ledger_group": "Indirect Expenses",
         "amount": -100, "voucher_type": "Journal"}
        for i, (month, name) in enumerate((m, n) for m, names in months.items() for n in names)
    ]
    return daybook(spark, rows)


def cached(spark, *rows):
    return frame(spark, schemas.SECTION_LABELS, [
        {"ledger": name, "tds_section": section, "in_use": "No", "ledger_norm": None, "seq": seq} for seq, name, section in rows
    ])


def test_a_corrected_label_wins_under_any_spelling(spark, scratch):
    lines = journal(spark, {4: ["Legal  Fees", "Rent"]})
    label_run(lines, cached(spark), cl.keyword_classifier, scratch)
    labels = with_kept_labels(cached(spark, (1, "LEGAL  FEES", "194C")), scratch)
    assert {r.ledger_norm: r.section for r in cl.latest_section_labels(labels).collect()} == {
        cl_key(spark, "Legal  Fees"): "194C", cl_key(spark, "Rent"): "194I",
    }


def cl_key(spark, name):
    return spark.range(1).select(cl.normalize_ledger(F.lit(name))).first()[0]


def test_calls_keep_their_distance(spark):
    lines = journal(spark, {4: [f"Freight {i:02}" for i in range(35)]})
    batches = cl.request_batches(cl.unclassified_ledgers(lines, cached(spark)))
    replies = cl.classify_batches(batches, cl.keyword_classifier, parallelism=1, seconds_per_call=0.4).toPandas()
    times = sorted(replies["received_at"])
    assert len(times) == 4 and all((b - a).total_seconds() >= 0.4 for a, b in zip(times, times[1:]))
