"""Laws of the expense computation that hold for any books."""

import datetime as dt

from pyspark.sql import functions as F

from books import LABELS, RATES, books
from taxrecon.plans.run import TaxRun
from taxrecon.operators.withholding import threshold_base

from hypothesis import given, settings, strategies as st

E = "E1/FY2024-25"


def purchases(amounts):
    rows = []
    for i, a in enumerate(amounts):
        rows.append({"voucher_key": i + 1, "line_no": 1, "txn_date": dt.date(2024, 4 + i % 9, 1), "ledger": "Purchase",
                     "ledger_group": "Purchase Accounts", "amount": -a, "party": "Bulk Metals", "voucher_type": "Purchase"})
        rows.append({"voucher_key": i + 1, "line_no": 2, "txn_date": dt.date(2024, 4 + i % 9, 1), "ledger": "Bulk Metals",
                     "ledger_group": "Sundry Creditors", "amount": a, "party": "Bulk Metals", "voucher_type": "Purchase"})
    return rows


COMPANY = [{"entity": E, "company_number": "E1", "company_name": "Test Co", "fy_start": dt.date(2024, 4, 1),
            "fy_end": dt.date(2025, 3, 31), "turnover_above_10cr": True}]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=3_000_000), min_size=1, max_size=12))
def test_threshold_bases_sum_to_excess(spark, amounts):
    b = books(spark, daybook_rows=purchases(amounts), ledgers=[], labels=LABELS, rates=RATES, companies=COMPANY)
    rows = TaxRun(b).taxed.filter(F.col("section") == "194Q").collect()
    assert sum(float(r["base"]) for r in rows) == max(sum(amounts) - 5_000_000, 0)


def test_negated_amounts_negate_tax(spark):
    amounts = [1_200_000, 2_500_000, 900_000, 1_700_000, 40_000]
    base = books(spark, daybook_rows=purchases(amounts), ledgers=[], labels=LABELS, rates=RATES, companies=COMPANY)
    neg = books(spark, daybook_rows=purchases([-a for a in amounts]), ledgers=[], labels=LABELS, rates=RATES, companies=COMPANY)
    t1 = {r["voucher_key"]: r["tax"] for r in TaxRun(base).taxed.collect()}
    t2 = {r["voucher_key"]: r["tax"] for r in TaxRun(neg).taxed.collect()}
    assert t1 == {k: -v for k, v in t2.items()}


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    import os
    from taxrecon.plans import queries as q

    base = os.path.join(data_dir, "sf0.001")
    a = sorted(map(tuple, q.compute_withholding(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(map(tuple, q.compute_withholding(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_entities_do_not_affect_each_other(spark, data_dir):
    import os
    from taxrecon.plans.inputs import Books
    from dataclasses import replace

    base = os.path.join(data_dir, "sf0.001")
    full = Books.from_dir(spark, base)
    entity = full.company_years.select("entity").orderBy("entity").first()["entity"]
    alone = replace(full, daybook=full.daybook.filter(F.col("entity") == entity))
    a = sorted(map(tuple, TaxRun(full).expense_report.filter(F.col("entity") == entity).collect()))
    b = sorted(map(tuple, TaxRun(alone).expense_report.collect()))
    assert a == b


def test_no_expense_lines_gives_typed_empty_report(spark):
    rows = [{"voucher_key": 1, "line_no": 1, "txn_date": dt.date(2024, 5, 1), "ledger": "Bank", "ledger_group": "Bank Accounts",
             "amount": 10, "voucher_type": "Payment"}]
    run = TaxRun(books(spark, daybook_rows=rows, ledgers=[], labels=[], rates=RATES))
    report = run.expense_report
    assert report.count() == 0
    assert report.columns[:4] == ["entity", "voucher_key", "line_no", "row_no"]
    assert run.books_reco.count() == 0 and run.final_reco.count() == 0


def test_threshold_base_rule(spark):
    from decimal import Decimal

    pairs = [(4_900_000, 100_000), (4_900_000, -200_000), (5_000_000, 10), (100, 200)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "prior decimal(18,2), amount decimal(18,2)")
    got = [float(r["b"]) for r in df.select(threshold_base(F.col("prior"), F.col("amount"), F.lit(True), 5_000_000).alias("b")).collect()]
    assert got == [0.0, -100_000.0, 10.0, 0.0]
