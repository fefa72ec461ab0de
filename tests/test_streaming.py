"""Streams over landed journal files equal one batch load, across a stop and restart."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxrecon.operators.booked import booked_by_month, booked_tax_postings
from taxrecon.sources.schemas import DAYBOOK_LINES
from taxrecon.sources.tables import read_table
from taxrecon.streaming import booked as sb


def land(spark, data_dir, root):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001", "daybook_lines.parquet"), "daybook_lines")
    late = F.col("updated_at") > F.lit("2024-06-30").cast("timestamp_ntz")
    raw.filter(~late).repartition(3, "voucher_key", "line_no").write.parquet(f"{root}/landing/a")
    return raw, lambda: raw.filter(late).repartition(3, "voucher_key", "line_no").write.parquet(f"{root}/landing/b")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_booked_matches_batch(spark, data_dir, scratch):
    raw, second = land(spark, data_dir, scratch)
    paths = sb.BookedStreamPaths(f"{scratch}/landing/*", f"{scratch}/store", f"{scratch}/ck")
    sb.start_booked_stream(spark, paths, files_per_batch=2, vouchers_per_range=400).awaitTermination()
    second()
    sb.start_booked_stream(spark, paths, files_per_batch=2, vouchers_per_range=400).awaitTermination()
    cols = ["entity", "month", "vendor", "booked", "postings"]
    assert rows(sb.current_totals(spark, paths), cols) == rows(booked_by_month(booked_tax_postings(raw)), cols)


def journal(spark, *lines, entity="E"):
    """Made-up journal lines: (voucher, line, ledger, group, amount)."""
    values = [(entity, v, n, datetime.date(2024, 5, 3), ledger, group, Decimal(amount)) for v, n, ledger, group, amount in lines]
    known = spark.createDataFrame(values, "entity string, voucher_key long, line_no int, txn_date date, ledger string, "
                                          "ledger_group string, amount decimal(18,2)")
    return known.select([F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in DAYBOOK_LINES])


def folders_by_number(spark, paths):
    found = sb.read_current(spark, paths.ranges, sb.RANGES).collect()
    return {int(r["voucher_range"].split("_")[1]): r["folder"] for r in found}


def test_booked_batch_rewrites_only_its_own_ranges_and_survives_a_stop(spark, scratch, monkeypatch):
    paths = sb.BookedStreamPaths("unused", scratch, "unused")
    apply = sb._apply_batch(paths, 100)
    tax = "Duties & Taxes"
    apply(journal(spark, (1, 1, "Rent", "Indirect Expenses", -500), (1, 2, "Acme", "Sundry Creditors", 450),
                  (1, 3, "TDS 194I", tax, 50), (250, 1, "Rent", "Indirect Expenses", -90), (250, 2, "TDS 194I", tax, 9)), 0)
    totals = lambda: rows(sb.current_totals(spark, paths), ["vendor", "booked", "postings"])
    assert totals() == [("Acme", Decimal("50.00"), 1)]

    # The creditor of voucher 250 arrives late. The first attempt stops before its list is committed.
    late = journal(spark, (250, 3, "Bolt", "Sundry Creditors", 81))
    with monkeypatch.context() as broken:
        broken.setattr(sb, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply(late, 1)
    assert totals() == [("Acme", Decimal("50.00"), 1)]
    for _ in range(2):  # a batch repeated after its commit changes nothing
        apply(late, 1)
        assert totals() == [("Acme", Decimal("50.00"), 1), ("Bolt", Decimal("9.00"), 1)]
    folders = folders_by_number(spark, paths)
    assert "/00000000-" in folders[0] and "/00000001-" in folders[2]


def test_booked_batch_of_one_company_leaves_others_alone(spark, scratch):
    paths = sb.BookedStreamPaths("unused", scratch, "unused")
    apply = sb._apply_batch(paths, 100)
    voucher = [(1, 1, "Rent", "Indirect Expenses", -500), (1, 2, "Acme", "Sundry Creditors", 450),
               (1, 3, "TDS 194I", "Duties & Taxes", 50)]
    names = ["A/b = c", "Zed"]  # both companies use the same voucher numbers
    apply(journal(spark, *voucher, entity=names[0]).union(journal(spark, *voucher, entity=names[1])), 0)
    before = {r["voucher_range"]: r["folder"] for r in sb.read_current(spark, paths.ranges, sb.RANGES).collect()}

    second = [(2, n, *rest) for _, n, *rest in voucher]
    apply(journal(spark, *second, entity=names[1]), 1)
    after = {r["voucher_range"]: r["folder"] for r in sb.read_current(spark, paths.ranges, sb.RANGES).collect()}
    assert len(before) == len(after) == 2
    assert sum(before[name] == after[name] for name in before) == 1
    written = spark.read.parquet(next(f for f in after.values() if "/00000001-" in f) + "/lines")
    assert {r["entity"] for r in written.select("entity").distinct().collect()} == {names[1]}
    assert rows(sb.current_totals(spark, paths), ["entity", "booked", "postings"]) == [
        (names[0], Decimal("50.00"), 1), (names[1], Decimal("100.00"), 2)
    ]
