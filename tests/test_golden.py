"""The hand-worked example: books of one company through the expense report, the two-way report
and the three-way report. All names and tax ids are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from books import LABELS, RATES, books
from taxrecon.plans.run import TaxRun
from taxrecon.operators import booked as bk
from taxrecon.operators import reconcile as rc

E = "E1/FY2024-25"


def d(m, day):
    return dt.date(2024, m, day)


DAYBOOK = [
    (1, d(4, 5), "Freight Charges", "Direct Expenses", -35000, "Acme Freight"),
    (1, d(4, 5), "Acme Freight", "Sundry Creditors", 34300, "Acme Freight"),
    (1, d(4, 5), "TDS on Contract", "Duties & Taxes", 700, "Acme Freight"),
    (2, d(4, 20), "Freight Charges", "Direct Expenses", -10000, None),
    (2, d(4, 20), "Acme Freight", "Sundry Creditors", 10000, None),
    (3, d(4, 25), "Audit Fees", "Indirect Expenses", -60000.50, "Rao Consulting"),
    (3, d(4, 25), "Rao Consulting", "Sundry Creditors", 60000.50, "Rao Consulting"),
    (4, d(4, 26), "Freight Charges", "Direct Expenses", -30000, "Rao Consulting"),
    (4, d(4, 26), "Rao Consulting", "Sundry Creditors", 30000, "Rao Consulting"),
    (5, d(4, 30), "Rao Consulting", "Sundry Creditors", -6301, None),
    (5, d(4, 30), "TDS on Fees", "Duties & Taxes", 6301, None),
    (6, d(4, 10), "Purchase", "Purchase Accounts", -4900000, "Bulk Metals"),
    (6, d(4, 10), "Bulk Metals", "Sundry Creditors", 4900000, "Bulk Metals"),
    (7, d(5, 10), "Purchase", "Purchase Accounts", -300000, "Bulk Metals"),
    (7, d(5, 10), "Bulk Metals", "Sundry Creditors", 300000, "Bulk Metals"),
    (8, d(6, 10), "Purchase", "Purchase Accounts", 50000, "Bulk Metals"),
    (8, d(6, 10), "Bulk Metals", "Sundry Creditors", -50000, "Bulk Metals"),
    (9, d(5, 7), "TDS on Contract", "Duties & Taxes", -700, None),
    (9, d(5, 7), "Bank", "Bank Accounts", 700, None),
    (10, d(5, 15), "Insurance Expenses", "Indirect Expenses", -500, None),
    (10, d(5, 15), "Nopan Works", "Sundry Creditors", 300, None),
    (10, d(5, 15), "Acme Freight", "Sundry Creditors", 200, None),
    (11, d(5, 31), "Director Salary", "Indirect Expenses", -80000, None),
    (11, d(5, 31), "TDS on Salary", "Duties & Taxes", 8000, None),
    (11, d(5, 31), "Bank", "Bank Accounts", 72000, None),
]


def daybook_rows():
    rows, line = [], {}
    for key, date, ledger, group, amount, party in DAYBOOK:
        line[key] = line.get(key, 0) + 1
        rows.append({
            "voucher_key": key, "txn_date": date, "ledger": ledger, "ledger_group": group, "amount": amount,
            "party": party, "line_no": line[key], "voucher_type": "Journal",
        })
    return rows


LEDGERS = [
    {"master_id": 1, "entity": E, "ledger_name": "Acme Freight", "parent": "Sundry Creditors", "income_tax_number": "AAACA1111A", "alter_id": 1},
    {"master_id": 2, "entity": E, "ledger_name": "Rao Consulting", "parent": "Sundry Creditors", "party_gstin": "08AAAPR2222B1Z5", "alter_id": 1},
    {"master_id": 3, "entity": E, "ledger_name": "Bulk Metals", "parent": "Sundry Creditors", "income_tax_number": "AAACB3333C", "alter_id": 1},
    {"master_id": 4, "entity": E, "ledger_name": "Nopan Works", "parent": "Sundry Creditors", "alter_id": 1},
]


def header():
    return ["Date of Payment /Credit", "Amount of Payment /Credit", "Amount of Tax Deducted", "Challan No.", "Challan Date"]


def filing_blocks():
    blocks, b = [], 0

    def para(text):
        nonlocal b
        blocks.append({"doc": "r1.docx", "block_no": b, "row_no": 0, "kind": "paragraph", "text": text, "entity": E})
        b += 1

    def table(rows):
        nonlocal b
        for r, cells in enumerate(rows):
            blocks.append({"doc": "r1.docx", "block_no": b, "row_no": r, "kind": "table", "cells": cells, "entity": E})
        b += 1

    para("194C - Contractors")
    table([header(), ["Acme Freight Pvt Ltd : AAACA1111A"] * 5, ["05-04-2024", "35,000.00", "700.00", "", ""], ["Total", "35,000.00", "700.00", "", ""]])
    para("194J - Fees")
    table([header(), ["Rao Consulting : AAAPR2222B"] * 5, ["25-04-2024", "60,000.50", "6,000.00", "", ""], ["26-04-2024", "30,000.00", "300.00", "", ""]])
    para("194H - Commission")
    table([header(), ["Other Agent : AAACO4444D"] * 5, ["3-5-2024", "25,000", "500", "", ""]])
    return blocks


@pytest.fixture(scope="module")
def run(spark):
    b = books(
        spark, daybook_rows=daybook_rows(), ledgers=LEDGERS, labels=LABELS, rates=RATES,
        companies=[{"entity": E, "company_number": "E1", "company_name": "Test Co", "fy_start": d(4, 1), "fy_end": dt.date(2025, 3, 31), "turnover_above_10cr": True}],
        blocks=filing_blocks(),
    )
    return TaxRun(b)


def test_expense_report(run):
    got = sorted(
        (r["row_no"], r["voucher_key"], r["vendor"], r["section"], float(r["amount"]),
         None if r["vendor_total"] is None else float(r["vendor_total"]), r["applicable"], float(r["rate"]), r["tax"], r["reason"])
        for r in run.expense_report.collect()
    )
    assert got == [
        (1, 1, "Acme Freight", "194C", 35000.0, 45000.0, True, 2.0, 700, "Above Limit 2 (30000.0)"),
        (2, 2, "Acme Freight", "194C", 10000.0, 45000.0, False, 0.0, 0, "Below Limits"),
        (3, 3, "Rao Consulting", "194J", 60000.5, 60000.5, True, 10.0, 6001, "Above Limit 1"),
        (4, 4, "Rao Consulting", "194C", 30000.0, 30000.0, True, 1.0, 300, "Above Limit 2 (30000.0)"),
        (5, 6, "Bulk Metals", "194Q", 4900000.0, 5150000.0, True, 0.1, 0, "Above Limit 1"),
        (6, 7, "Bulk Metals", "194Q", 300000.0, 5150000.0, True, 0.1, 200, "Above Limit 1"),
        (7, 8, "Bulk Metals", "194Q", -50000.0, 5150000.0, True, 0.1, -50, "Above Limit 1"),
        (8, 10, "Nopan Works", "194D", 500.0, 500.0, True, 0.0, 0, "Above Limit 1"),
        (9, 11, "Unassigned", "192", 80000.0, 80000.0, False, 0.0, 0, "Section 192 - Salary (not applicable)"),
    ]


def test_exceptions(run):
    assert [r["voucher_key"] for r in run.unassigned.collect()] == [11]
    assert [r["vendor"] for r in run.missing_pan.collect()] == ["Nopan Works"]
    assert sorted(r["line_no"] for r in run.multi_creditor.collect()) == [1, 2, 3]
    assert [r["voucher_key"] for r in run.not_considered.collect()] == [9]


def test_booked(run):
    got = sorted((r["month"], r["vendor"], r["tax_ledger"], float(r["tds_amount"]), r["entry_type"]) for r in run.postings.collect())
    assert got == [(d(4, 1), "Acme Freight", "TDS on Contract", 700.0, "Auto"), (d(4, 1), "Rao Consulting", "Rao Consulting", 6301.0, "Fallback")]


def test_books_reconciliation(run):
    got = sorted((r["month"], r["vendor"], r["section"], r["calculated"], float(r["booked"]), float(r["difference"])) for r in run.books_reco.collect())
    assert got == [
        (d(4, 1), "Acme Freight", "194C", 700, 700.0, 0.0),
        (d(4, 1), "Bulk Metals", "194Q", 0, 0.0, 0.0),
        (d(4, 1), "Rao Consulting", "194C", 300, 6301.0, -6001.0),
        (d(4, 1), "Rao Consulting", "194J", 6001, 6301.0, -300.0),
        (d(5, 1), "Bulk Metals", "194Q", 200, 0.0, 200.0),
        (d(5, 1), "Nopan Works", "194D", 0, 0.0, 0.0),
        (d(6, 1), "Bulk Metals", "194Q", -50, 0.0, -50.0),
    ]
    summary = {r["vendor"]: r for r in bk.vendor_books_summary(run.books_reco).collect()}
    rao = summary["Rao Consulting"]
    assert (rao["section"], rao["calculated"], float(rao["booked"]), float(rao["difference"])) == ("194C", 6301, 12602.0, -6301.0)


def f(x):
    return None if x is None else float(x)


def test_final_reconciliation(run):
    rows = run.final_reco.collect()
    got = sorted(
        ((r["month"], r["vendor"], r["pan"], r["section_books"], r["section_filed"], f(r["amount_books"]), f(r["amount_filed"]),
          r["calculated"], f(r["booked"]), f(r["tds_filed"]), f(r["diff_booked_filed"]), f(r["diff_calculated_filed"]),
          f(r["diff_amount"]), r["section_mismatch"]) for r in rows),
        key=lambda t: (t[0], t[1], t[3] or ""),
    )
    assert got == [
        (d(4, 1), "ACME FREIGHT", "AAACA1111A", "194C", "194C", 35000.0, 35000.0, 700, 700.0, 700.0, 0.0, 0.0, 0.0, False),
        (d(4, 1), "BULK METALS", "AAACB3333C", "194Q", None, 4900000.0, None, 0, None, None, None, None, None, True),
        (d(4, 1), "RAO CONSULTING", "AAAPR2222B", "194C", None, 30000.0, None, 300, 6301.0, None, None, None, None, True),
        (d(4, 1), "RAO CONSULTING", "AAAPR2222B", "194J", "194J", 60000.5, 90000.5, 6001, 6301.0, 6300.0, 1.0, -299.0, -30000.0, False),
        (d(5, 1), "BULK METALS", "AAACB3333C", "194Q", None, 300000.0, None, 200, None, None, None, None, None, True),
        (d(5, 1), "NOPAN WORKS", "PAN NOT FOUND", "194D", None, 500.0, None, 0, None, None, None, None, None, True),
        (d(5, 1), "OTHER AGENT", "AAACO4444D", None, "194H", None, 25000.0, None, None, 500.0, None, None, None, True),
        (d(6, 1), "BULK METALS", "AAACB3333C", "194Q", None, -50000.0, None, -50, None, None, None, None, None, True),
    ]
    totals = rc.final_control_totals(run.final_reco).first()
    assert (totals["calculated"], float(totals["booked"]), float(totals["tds_filed"])) == (7151, 13302.0, 7500.0)


def test_turnover_gate_off(spark):
    b = books(spark, daybook_rows=daybook_rows(), ledgers=LEDGERS, labels=LABELS, rates=RATES)
    goods = [r for r in TaxRun(b).expense_report.collect() if r["ledger"] == "Purchase"]
    assert {(r["section"], r["vendor_total"], r["tax"], r["reason"]) for r in goods} == {("NA", None, 0, "Section NA")}


def test_overrides(spark):
    overrides = [
        {"vendor": " acme freight ", "applicable": "No", "tds_section": None, "reason": "Goods"},
        {"vendor": "Rao Consulting", "applicable": "yes", "tds_section": "194C", "reason": " "},
    ]
    b = books(spark, daybook_rows=daybook_rows(), ledgers=LEDGERS, labels=LABELS, rates=RATES, overrides=overrides)
    rows = {r["voucher_key"]: r for r in TaxRun(b).expense_report.collect()}
    assert (rows[1]["applicable"], rows[1]["tax"], rows[1]["reason"], rows[1]["section"]) == (False, 0, "Hardcoded - Goods", "194C")
    assert (rows[3]["section"], rows[3]["applicable"], rows[3]["reason"], rows[3]["tax"]) == ("194C", True, "Hardcoded - Reason Not Provided", 601)
