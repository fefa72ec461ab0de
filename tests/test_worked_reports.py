"""Named reports over the hand-worked example, with expected values worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from books import daybook, save
from taxrecon.operators import review
from taxrecon.plans import queries as q
from test_golden import E, run

APRIL, MAY, JUNE = (dt.date(2024, m, 1) for m in (4, 5, 6))


@pytest.fixture(scope="module")
def folder(run):
    return save(run.books, tempfile.mkdtemp(prefix="taxrecon-test-"))


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_vendor_passes_the_goods_threshold_once(spark, folder):
    got = values(q.threshold_crossings(spark, folder), "entity", "vendor", "crossing_month", "crossing_voucher", "total", "lines")
    assert got == [(E, "Bulk Metals", MAY, 7, D("5150000.00"), 3)]


def test_booked_tax_repeated_over_sections_is_marked(spark, folder):
    # The tax booked for Rao in April stands beside both of the vendor's sections.
    want = [("RAO CONSULTING", "194C"), ("RAO CONSULTING", "194J")]
    booked = q.calculated_booked_join(spark, folder).where("is_fanned_out")
    assert values(booked, "vendor_key", "section") == want
    assert values(q.final_reconciliation(spark, folder).where("is_fanned_out"), "vendor", "section_books") == want


def test_tax_due_but_not_filed(spark, folder):
    assert values(q.unfiled_withholding(spark, folder), "month", "vendor", "section_books", "calculated", "booked") == [
        (APRIL, "RAO CONSULTING", "194C", 300, D("6301.00")), (MAY, "BULK METALS", "194Q", 200, None),
        (JUNE, "BULK METALS", "194Q", -50, None)]


def test_month_overview_counts_each_amount_once(spark, folder):
    got = values(q.entity_month_overview(spark, folder), "month", "expense_amount", "calculated", "booked", "filed")
    assert got == [
        (APRIL, D("5035000.50"), 7001, D("7001.00"), D("7000.00")), (MAY, D("380500.00"), 200, D("0.00"), D("500.00")),
        (JUNE, D("-50000.00"), -50, D("0.00"), D("0.00"))]


def test_quarter_liability(spark, folder):
    got = values(q.section_liability_by_quarter(spark, folder), "section", "calculated", "filed", "difference")
    assert got == [
        ("194C", 1000, D("700.00"), D("300.00")), ("194D", 0, D("0.00"), D("0.00")), ("194H", 0, D("500.00"), D("-500.00")),
        ("194J", 6001, D("6300.00"), D("-299.00")), ("194Q", 150, D("0.00"), D("150.00"))]


def test_vendor_summary_adds_up_months_and_sections(spark, folder):
    rao = q.vendor_pan_summary(spark, folder).where("vendor = 'RAO CONSULTING'")
    assert values(rao, "pan", "amount_books", "calculated", "booked", "tds_filed") == [
        ("AAAPR2222B", D("90000.50"), 6301, D("12602.00"), D("6300.00"))]


def test_repeated_exports_count_only_surplus_copies(spark):
    def line(key, n, ledger, group, amount):
        return {"voucher_key": key, "line_no": n, "ledger": ledger, "ledger_group": group, "amount": amount, "master_id": 1,
                "alter_id": 1, "ledger_master_id": 1}

    rent, tax = line(1, 1, "Rent", "Indirect Expenses", -500), line(1, 2, "TDS 194I", "Duties & Taxes", 50)
    half, rest = line(2, 1, "Rent", "Indirect Expenses", -7), line(2, 2, "Acme", "Sundry Creditors", 7)
    lines = daybook(spark, [rent, tax] * 3 + [half, half, rest] + [line(3, 1, "Rent", "Indirect Expenses", -500)])
    assert [tuple(r)[1:] for r in review.repeated_exports(lines.drop("row_tag")).orderBy("voucher_key").collect()] == [
        (1, 4, True, D(1000), D(100), D(1000), D(100)), (2, 1, False, D(7), D(0), D(7), D(0))]


def test_tax_still_to_be_deposited(spark, folder):
    got = values(q.tax_payable_ledger(spark, folder).where("ledger = 'TDS on Contract'"), "month", "withheld", "cleared", "balance")
    assert got == [(APRIL, D(700), D(0), D(700)), (MAY, D(0), D(700), D(0))]


def test_limit_missed_by_two_spellings(spark):
    # Made-up vendor whose two spellings stay below the limit of 100 one by one.
    rows = [("E", " aaaca1111a", "194C", v, D(a), D(100), r) for v, a, r in (
        ("Acme", 60, "Below Limits"), ("ACME", 70, "Below Limits"), ("Acme Ltd", 5, "Hardcoded - Goods"))]
    rows += [("E", "AAACB2222B", "194C", "Bolt", D(90), D(100), "Below Limits")]
    lines = spark.createDataFrame(
        rows, "entity string, pan string, section string, vendor string, amount decimal(18,2), limit1 decimal(18,2), reason string")
    assert [tuple(r) for r in review.split_threshold_vendors(lines).collect()] == [
        ("E", "AAACA1111A", "194C", ["ACME", "Acme", "Acme Ltd"], D(135), D(100), 2, D(130))]


def test_corrections_of_returns(spark, folder):
    got = values(q.return_corrections(spark, folder), "pan", "section", "difference", "correction")
    assert got == [
        ("AAACB3333C", "194Q", D(150), "add"), ("AAACO4444D", "194H", D(-500), "remove"),
        ("AAAPR2222B", "194C", D(300), "add"), ("AAAPR2222B", "194J", D(-299), "amount")]


def test_section_filed_wrongly_is_one_correction(spark):
    due = spark.createDataFrame([("E", APRIL, "p1", "194C", "Acme", 90, True)],
                                "entity string, month date, pan string, section string, vendor string, tax long, applicable boolean")
    filed = spark.createDataFrame([("E", APRIL, "P1 ", "194J", "Acme", D(90))],
                                  "entity string, month date, pan string, section string, vendor string, tds_deducted decimal(18,2)")
    got = values(review.return_corrections(due, filed), "section", "calculated", "filed", "correction")
    assert got == [("194C", 90, D(0), "section"), ("194J", 0, D(90), "section")]


def test_restated_months(spark):
    def figures(*rows):
        return spark.createDataFrame(rows, "entity string, month date, vendor string, section string, calculated long")

    earlier = figures(("E", APRIL, "Acme", "194C", 10), ("E", APRIL, "Bolt", "194C", 5), ("E", MAY, "Gone", "194C", 3))
    later = figures(("E", APRIL, "Acme", "194C", 12), ("E", APRIL, "Bolt", "194C", 5), ("E", JUNE, "Acme", "194C", 8))
    assert values(review.restated_liability(earlier, later, JUNE), "vendor", "previous", "current", "change") == [
        ("Acme", 10, 12, 2), ("Gone", 3, 0, -3)]
