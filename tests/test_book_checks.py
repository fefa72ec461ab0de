"""Booking delays, deposits behind filed challans and faulty vouchers, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from books import daybook, frame
from taxrecon.operators import exceptions, review
from taxrecon.sources import schemas

APRIL, MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (4, 5, 6, 7))


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tax_booked_late_is_a_delay(spark):
    due = [("E", APRIL, "Acme", 100), ("E", APRIL, " ACME", 20), ("E", MAY, "Acme", 50), ("E", JULY, "Acme", -30),
           ("E", MAY, "Early", 10), ("E", APRIL, "Never", 5), ("E", APRIL, "Zero", 0)]
    paid = [("E", MAY, "acme", D(70)), ("E", JUNE, "Acme", D(60)), ("E", APRIL, "Early", D("12.50"))]
    got = review.tax_booking_delays(
        spark.createDataFrame(due, "entity string, month date, vendor string, calculated long"),
        spark.createDataFrame(paid, "entity string, month date, vendor string, booked decimal(18,2)"))
    assert found(got) == sorted([
        ("E", "ACME", APRIL, MAY, D(70), 1), ("E", "ACME", APRIL, JUNE, D(50), 2), ("E", "ACME", MAY, JUNE, D(10), 1),
        ("E", "ACME", MAY, JULY, D(30), 2), ("E", "ACME", MAY, None, D(10), None),
        ("E", "EARLY", MAY, APRIL, D(10), -1), ("E", "EARLY", None, APRIL, D("2.50"), None),
        ("E", "NEVER", APRIL, None, D(5), None)], key=str)


def test_deposits_cover_claimed_challans(spark):
    tax = [("E", 1, D(-100), APRIL), ("E", 2, D(-40), MAY), ("E", 3, D(-999), MAY), ("E", 1, D(7), APRIL)]
    filed = [("E", "c1", "7-4-2024", D(80)), ("E", "c2", "07-06-2024", D(70)), ("E", " ", "07-06-2024", D(5)),
             ("E", "c3", "soon", D(6)), ("F", "c4", "01-05-2024", D(1))]
    got = review.challan_coverage(
        spark.createDataFrame(tax, "entity string, voucher_key long, amount decimal(18,2), month date"),
        spark.createDataFrame([("E", 1), ("E", 2)], "entity string, voucher_key long"),
        spark.createDataFrame(filed, "entity string, challan_no string, challan_date string, tds_deducted decimal(18,2)"))
    assert found(got) == sorted([
        ("E", APRIL, D(100), D(80), D(20), True), ("E", MAY, D(40), D(0), D(60), True), ("E", JUNE, D(0), D(70), D(-10), False),
        ("E", None, D(0), D(11), None, False), ("F", MAY, D(0), D(1), D(-1), False)], key=str)


def test_faulty_vouchers_are_listed_with_their_reason(spark):
    # Made-up vouchers, each with faults of its own.
    day = dt.date(2024, 5, 3)

    def line(voucher, n, ledger, amount, **other):
        return {"voucher_key": voucher, "line_no": n, "ledger": ledger, "amount": amount, "txn_date": day, "master_id": 1,
                "alter_id": 1, "ledger_master_id": 1, **other}

    good = [line(1, 1, "Rent", -50), line(1, 2, "ac me", 50)]
    lines = daybook(spark, [
        *good, good[0], line(2, 1, "Rent", -50), line(2, 2, "Acme", 49), line(3, 1, "Rent", -5, dr_cr=" CR"), line(3, 2, "Acme", 5),
        line(4, 1, None, -5), line(4, 2, "Typo", 5), line(5, 1, "Rent", -5, txn_date=dt.date(2023, 1, 1)), line(5, 2, "Acme", 5),
        line(6, 1, "Rent", -5, entity="Other"), line(6, 2, "Rent", 5, entity="Other"),
    ], entity="E").drop("row_tag")
    masters = frame(spark, schemas.LEDGER_ACCOUNTS, [{"entity": "E", "ledger_name": n} for n in ("RENT ", "Acme", "A cme", None)])
    years = frame(spark, schemas.COMPANY_YEARS, [{"entity": "E", "fy_start": dt.date(2024, 4, 1), "fy_end": dt.date(2025, 3, 31)}] * 2)
    assert found(exceptions.voucher_problems(lines, masters, years)) == sorted([
        ("E", 2, "unbalanced", 2), ("E", 3, "wrong side", 1), ("E", 4, "no ledger", 1), ("E", 4, "unknown ledger", 1),
        ("E", 5, "outside year", 1), ("Other", 6, "unknown company", 2), ("Other", 6, "unknown ledger", 2)], key=str)


def test_copies_are_found_without_moving_whole_lines(spark):
    # Made-up lines: the second differs from the first only in which column is NULL.
    line = {"voucher_key": 1, "line_no": 1, "ledger": "Rent", "ledger_group": "Indirect Expenses", "amount": -50,
            "txn_date": APRIL, "master_id": 1, "alter_id": 1, "ledger_master_id": 1}
    lines = daybook(spark, [{**line, "party": "x"}, {**line, "narration": "x"}, {**line, "narration": "x"}]).drop("row_tag")
    repeated = review.repeated_exports(lines)
    assert found(repeated.drop("entity")) == [(1, 1, False, D(50), D(0), D(50), D(0))]
    masters, years = frame(spark, schemas.LEDGER_ACCOUNTS, []), frame(spark, schemas.COMPANY_YEARS, [])
    problems = exceptions.voucher_problems(lines, masters, years)
    assert {r["lines"] for r in problems.collect()} == {2}
    for report in (repeated, problems):
        plan = report._jdf.queryExecution().executedPlan().toString()
        moved = [step for step in plan.splitlines() if "hashpartitioning" in step]
        assert moved and not any("narration" in step for step in moved)
