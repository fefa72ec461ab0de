"""Column functions on edge inputs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxrecon.functions import (
    banner_vendor,
    compact_key,
    fold_key,
    is_banner,
    normalize_ledger,
    pan_type,
    parse_amount,
    parse_number,
    parse_payment_date,
    reco_key,
    resolve_pan,
    round_away,
    section_heading,
    strip,
    fy_quarter,
)
from taxrecon.operators.lines import is_tax_line


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, key",
    [
        ("Repair & Maintenance (Machines)", "repair maintenance machines"),
        ("Staff Salary A/c", "staff salary ac"),
        ("  Freight \tInward  ", "freight inward"),
        ("किराया व्यय", ""),
        (None, None),
    ],
)
def test_normalize_ledger(spark, raw, key):
    assert one(spark, normalize_ledger, raw) == key


def test_strip_removes_unicode_space(spark):
    assert one(spark, strip, "　\t Acme  ") == "Acme"
    assert one(spark, fold_key, " ACME Freight\t") == "acme freight"
    assert one(spark, compact_key, " Acme  Freight-Co ") == "acmefreight-co"
    assert one(spark, reco_key, " acme ") == "ACME"


@pytest.mark.parametrize(
    "pan, gstin, expected",
    [
        ("1234", None, "1234"),
        ("APPLIED", "08AAAPR2222", "PAN not found"),
        (None, "08AAAPR2222B1Z5", "AAAPR2222B"),
        (" aaacb3333c ", None, "aaacb3333c"),
        ("NA", None, "PAN not found"),
        (None, None, "PAN not found"),
    ],
)
def test_resolve_pan(spark, pan, gstin, expected):
    df = spark.createDataFrame([(pan, gstin)], "pan string, gstin string")
    assert df.select(resolve_pan("pan", "gstin").alias("r")).first()["r"] == expected


def test_pan_type(spark):
    assert one(spark, pan_type, "aaapr2222b") == "P"
    assert one(spark, pan_type, "AAA") == ""


@pytest.mark.parametrize(
    "x, expected", [("10", 10), ("10.00005", 10), ("10.0001", 11), ("-10.2", -11), ("0", 0), ("-0.00005", 0)]
)
def test_round_away(spark, x, expected):
    assert one(spark, round_away, Decimal(x), "decimal(20,6)") == expected


@pytest.mark.parametrize(
    "text, expected",
    [("−1,23,456.50", Decimal("-123456.50")), ("", None), ("NIL", None), ("1O0", None), (" 2,500 ", Decimal("2500.00"))],
)
def test_parse_amount(spark, text, expected):
    assert one(spark, parse_amount, text) == expected


def test_parse_number_plain_decimals_only(spark):
    assert one(spark, lambda c: parse_number(c, "decimal(18,2)"), " 120000 ") == Decimal("120000.00")
    assert one(spark, lambda c: parse_number(c, "decimal(18,2)"), "slab") is None
    assert one(spark, lambda c: parse_number(c, "decimal(18,2)"), "1e3") is None


@pytest.mark.parametrize("text, ok", [("1-9-2024", "2024-09-01"), ("31-02-2024", None), ("01-09-24", None), ("05-04-2024", "2024-04-05")])
def test_parse_payment_date(spark, text, ok):
    r = one(spark, parse_payment_date, text)
    assert (r.isoformat() if r else None) == ok


@pytest.mark.parametrize("text, section", [("194c- x", "194C"), ("194IA - x", None), ("  194J - Fees", "194J"), ("Form 26Q", None)])
def test_section_heading(spark, text, section):
    assert one(spark, section_heading, text) == section


def test_banner(spark):
    df = spark.createDataFrame(
        [(["Acme Pvt Ltd : AAACA1111A"] * 3,), (["A : B : ABCDE1234F", "A : B : ABCDE1234F"],), (["x", "y"],), (["Bad : abcde1234f"] * 2,)],
        "cells array<string>",
    )
    rows = df.select(is_banner(F.col("cells")).alias("b"), banner_vendor(F.col("cells")[0]).alias("v")).collect()
    assert rows[0]["b"] and rows[0]["v"]["vendor"] == "Acme Pvt Ltd" and rows[0]["v"]["pan"] == "AAACA1111A"
    assert rows[1]["v"]["vendor"] == "A : B"
    assert not rows[2]["b"]
    assert rows[3]["b"] and rows[3]["v"] is None


@pytest.mark.parametrize(
    "ledger, group, expected",
    [
        ("TDS 192", "Duties & Taxes", False),
        ("TDS on Salary", "Duties & Taxes", False),
        ("TDS 192B", "Duties & Taxes", True),
        ("tds on contract", " duties & taxes ", True),
        ("Input CGST", "Duties & Taxes", False),
        (None, "Duties & Taxes", False),
        ("TDS on Rent", "Sundry Creditors", False),
    ],
)
def test_tax_line(spark, ledger, group, expected):
    df = spark.createDataFrame([(ledger, group)], "ledger string, ledger_group string")
    assert df.select(is_tax_line().alias("t")).first()["t"] is expected


def test_quarters(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, m, 1),) for m in range(1, 13)], "m date")
    got = [r["q"] for r in df.select(fy_quarter("m").alias("q")).collect()]
    assert got == [4, 4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3]
