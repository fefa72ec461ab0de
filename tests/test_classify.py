"""Classifier replies, batching and the append-only label cache. Replies are made up for the test."""

import datetime as dt
import json

from books import LABELS, frame, daybook
from taxrecon.functions import WHITESPACE, normalize_ledger
from taxrecon.operators import classify as cl
from taxrecon.sources import schemas


def test_parse_replies(spark):
    replies = frame(spark, schemas.LABEL_REPLIES, [
        {"batch_id": 1, "requested": ["A", "B"], "reply": ' {"A": "194C", "X": "194J"} ', "received_at": dt.datetime(2024, 1, 1)},
        {"batch_id": 2, "requested": ["C"], "reply": '```json\n{"C": "194C"}\n```', "received_at": dt.datetime(2024, 1, 1)},
        {"batch_id": 3, "requested": ["D"], "reply": '{"D": "194C"', "received_at": dt.datetime(2024, 1, 1)},
        {"batch_id": 4, "requested": ["E"], "reply": None, "error": "timeout", "received_at": dt.datetime(2024, 1, 1)},
        {"batch_id": 5, "requested": ["F"], "reply": '{"F": 5}', "received_at": dt.datetime(2024, 1, 1)},
    ])
    got = sorted((r["batch_id"], r["ledger"], r["section"], r["status"]) for r in cl.parse_classifier_replies(replies).collect())
    assert got == [(1, "A", "194C", "ok"), (1, "B", None, "missing"), (2, "C", None, "failed"),
                   (3, "D", None, "failed"), (4, "E", None, "failed"), (5, "F", None, "failed")]


def lines(spark):
    names = ["Freight Charges", "Legal Fees", "Office Rent", "Keyman Insurance", "Sales Commission A/c"] + [f"Misc {i}" for i in range(12)]
    rows = [{"voucher_key": i, "line_no": 1, "txn_date": dt.date(2024, 5, 1), "ledger": n, "ledger_group": "Indirect Expenses",
             "amount": -100, "voucher_type": "Journal"} for i, n in enumerate(names)]
    return daybook(spark, rows)


def test_classify_update_and_rerun(spark):
    book = lines(spark)
    cache = frame(spark, schemas.SECTION_LABELS, LABELS)

    def classifier(names):
        if any(n == "Misc 3" for n in names):
            raise RuntimeError("model unavailable")
        return cl.keyword_classifier(names)

    results = cl.classify_unmapped_ledgers(book, cache, classifier, parallelism=2).collect()
    sizes = {}
    for r in results:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sorted(sizes.values()) == [6, 10]
    failed = {r["ledger"] for r in results if r["status"] == "failed"}
    batch_of_misc3 = next(r["batch_id"] for r in results if r["ledger"] == "Misc 3")
    assert failed == {r["ledger"] for r in results if r["batch_id"] == batch_of_misc3}
    replies = cl.classify_batches(cl.request_batches(cl.unclassified_ledgers(book, cache)), cl.keyword_classifier)
    replies = spark.createDataFrame(replies.collect(), cl.REPLY_SCHEMA)
    updated = cl.update_section_cache(book, cache, cl.parse_classifier_replies(replies))
    rows = updated.collect()
    new = [r for r in rows if r["seq"] > max(x["seq"] for x in LABELS)]
    assert len(new) == 16 and len({r["seq"] for r in new}) == 16
    assert {r["ledger"]: r["tds_section"] for r in new}["Legal Fees"] == "194J"
    again = cl.update_section_cache(book, spark.createDataFrame(rows, updated.schema), cl.parse_classifier_replies(replies))
    assert again.count() == len(rows)


def test_cache_reads(spark):
    book = lines(spark)
    cache = frame(spark, schemas.SECTION_LABELS, LABELS + [
        {"ledger": "Freight Charges", "tds_section": " 194C ", "in_use": "No", "ledger_norm": "freight charges", "seq": 50},
        {"ledger": "Office Rent", "tds_section": "", "in_use": "No", "ledger_norm": None, "seq": 51},
    ])
    latest = {r["ledger_norm"]: r["section"] for r in cl.latest_section_labels(cache).collect()}
    assert latest["freight charges"] == "194C" and latest["office rent"] == "NA"
    cov = cl.classification_coverage(book, cache).first()
    assert (cov["run_keys"], cov["to_classify"]) == (17, 15)
    in_use = {r["seq"]: r["in_use"] for r in cl.cache_in_use(book, cache).collect()}
    assert in_use[1] and in_use[51] and not in_use[2]


def test_new_labels_search_the_journal_once(spark):
    replies = frame(spark, schemas.LABEL_REPLIES, [{"batch_id": 1, "requested": ["Misc 1"], "reply": '{"Misc 1": "194C"}'}])
    found = cl.new_cache_rows(lines(spark), frame(spark, schemas.SECTION_LABELS, LABELS), cl.parse_classifier_replies(replies))
    assert [r["ledger"] for r in found.collect()] == ["Misc 1"]
    assert "ledger_group" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_ledger_key_follows_its_rule(spark):
    # Made-up names with runs of white space, marks inside and letters outside ASCII.
    names = [f"Ab{w}{w}-{w}9É{w}&" for w in WHITESPACE] + ["", "-", " \t", "a - - - - - b", "İ K\u0000b", "Staff  Salary A/c ", None]

    def key(name):
        kept = "".join(c for c in name.lower() if c in "abcdefghijklmnopqrstuvwxyz0123456789" or c.isspace())
        return " ".join(kept.split())

    rows = spark.createDataFrame([(n,) for n in names], "ledger string").select("ledger", normalize_ledger("ledger").alias("key"))
    assert [r["key"] for r in rows.collect()] == [None if n is None else key(n) for n in names]
