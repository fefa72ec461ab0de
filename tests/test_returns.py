"""Drafted returns and suggested tax ids, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from taxrecon.operators import filing, returns, review
from taxrecon.sinks.returns import write_returns
from taxrecon.sources.documents import read_documents, with_entity

FIELDS = ["entity", "section", "vendor", "pan", "payment_date", "amount_paid", "tds_deducted", "challan_no"]


def test_drafted_returns_read_back_equal(spark, scratch):
    # Made-up expense lines with tax due; vendors and tax ids are invented.
    def line(voucher, vendor, pan, section, amount, tax, day=dt.date(2024, 4, 5), applicable=True, entity="C1/FY2024-25"):
        return (entity, day.replace(day=1), day, voucher, vendor, pan, section, D(amount), tax, applicable)

    july = dt.date(2024, 7, 9)
    lines = [
        line(1, "Acme & Sons ", "aaaca1111a", "194C", 100, 2), line(1, "ACME & SONS", "AAACA1111A", "194C", 50, 1),
        line(2, "Acme & Sons", "AAACA1111A", "194J", 700, 70), line(3, "Bolt: Zwei", "AAACB2222B", "194C", -40, -4),
        line(4, "Nobody", "PAN not found", "194C", 90, 9), line(5, "Bolt", "AAACB2222B", "194C", 10, 0),
        line(6, "Bolt", "AAACB2222B", "NA", 10, 1), line(7, "Bolt", "AAACB2222B", "194C", 10, 1, applicable=False),
        line(8, "Acme & Sons", "AAACA1111A", "194C", 100, 2, july), line(1, "Zed", "AAACZ3333Z", "194H", 8, 1, entity="C2/FY2024-25"),
    ]
    schema = ("entity string, month date, txn_date date, voucher_key long, vendor string, pan string, section string, "
              "amount decimal(18,2), tax long, applicable boolean")
    drafts = returns.draft_returns(spark.createDataFrame(lines, schema)).cache()
    got = sorted((r["entity"][:2], r["quarter"], r["voucher_key"], r["vendor"], r["amount_paid"], r["tds_deducted"], r["has_tax_id"])
                 for r in drafts.collect())
    assert got == [
        ("C1", 1, 1, "ACME & SONS", D(150), D(3), True), ("C1", 1, 2, "ACME & SONS", D(700), D(70), True),
        ("C1", 1, 3, "BOLT: ZWEI", D(-40), D(-4), True), ("C1", 1, 4, "NOBODY", D(90), D(9), False),
        ("C1", 2, 8, "ACME & SONS", D(100), D(2), True), ("C2", 1, 1, "ZED", D(8), D(1), True)]

    for rows_per_document, documents in ((100, 3), (2, 4)):
        out = f"{scratch}/{rows_per_document}"
        written = write_returns(drafts, out, rows_per_document).collect()
        assert (len(written), sum(r["rows"] for r in written)) == (documents, 6)
        blocks = with_entity(read_documents(spark, out), r"([^/]+/[^/]+)/[^/]+$").cache()
        filed = filing.read_filings(blocks)["filed"]
        want = drafts.where("has_tax_id").select(FIELDS)
        assert sorted(map(tuple, filed.select(FIELDS).collect())) == sorted(map(tuple, want.collect()))
        listed = [r["cells"] for r in blocks.where("cells[0] = 'NOBODY'").collect()]
        assert listed == [["NOBODY", "194C", "05-04-2024", "90.00", "9.00"]]


def test_suggested_tax_ids_name_their_evidence(spark):
    # Made-up vendors, tax ids and GST ids.
    missing = spark.createDataFrame([("E", "Acme Ltd"), ("E", "ACME  ltd "), ("E", "Nobody"), ("F", "Bolt")], "entity string, vendor string")
    gst = "27aaaca1111a1Z5"
    journal = spark.createDataFrame(
        [("E", "acme ltd", gst), ("E", "AcmeLtd", gst), ("F", "Acme Ltd", gst), ("E", "Acme Ltd", "27AAA"), ("E", "Acme Ltd", None)],
        "entity string, ledger string, ledger_gstin string")
    filed = spark.createDataFrame(
        [("E", "Acme Ltd", "AAACX9999X"), ("E", "Acme Ltd", " "), ("F", "Bolt", "AAACB2222B")], "entity string, vendor string, pan string")
    masters = spark.createDataFrame(
        [("E", "acmeltd", "PAN not found"), ("F", "acmeltd", "AAACA1111A"), ("G", "acmeltd", "aaaca1111a "), ("F", "bolt", "AAACB2222B")],
        "entity string, name_key string, pan string")
    got = review.suggest_tax_ids(missing, journal, filed, masters).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("E", "acmeltd", "AAACA1111A", 2, 0, 2), ("E", "acmeltd", "AAACX9999X", 0, 1, 0), ("E", "nobody", None, 0, 0, 0),
        ("F", "bolt", "AAACB2222B", 0, 1, 0)]
