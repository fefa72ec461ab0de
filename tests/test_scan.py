"""The range-split prefix scan against a brute-force running total, with a hot key."""

import datetime
import random
from bisect import bisect_right
from decimal import Decimal
from itertools import groupby

from pyspark.sql import functions as F

from taxrecon.operators.scan import bucket_of, prefix_scan, sequence_number


def brute(rows, exclusive):
    out = {}
    for key, grp in groupby(sorted(rows, key=lambda r: (r[0], r[1], r[3])), key=lambda r: r[0]):
        total, last = 0, None
        for k, o, v, tag, mark in grp:
            if not exclusive:
                total += v
            if mark is not None:
                last = mark
            out[tag] = (total, last)
            if exclusive:
                total += v
    return out


def test_prefix_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        order = rnd.randint(0, 50) if key != "hot" else 7  # the hot key is also one tie group
        mark = f"m{i}" if rnd.random() < 0.05 else None
        rows.append((key if i % 97 else "it's \\ odd", order, rnd.randint(-5, 9), i, mark))
    df = spark.createDataFrame(rows, "k string, o int, v int, tag long, mark string")
    for exclusive, cut in ((False, None), (True, ["k", "o", "tag"])):
        got = prefix_scan(
            df, ["k"], ["o", "tag"], sums={"s": F.col("v")}, carries={"c": F.col("mark")},
            include_current=not exclusive, ranges=7, bounds_on=cut,
        ).collect()
        want = brute(rows, exclusive)
        assert len(got) == len(rows)
        for r in got:
            assert (r["s"], r["c"]) == want[r["tag"]], r


def test_sequence_number_dense_per_key(spark):
    rows = [("a", i % 5, i) for i in range(200)] + [("b", 1, 1000 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, o int, tag long")
    got = sequence_number(df, ["k"], ["o", "tag"], "n", ranges=5).collect()
    for key in ("a", "b"):
        ns = sorted(r["n"] for r in got if r["k"] == key)
        assert ns == list(range(1, len(ns) + 1))
    order = sorted((r["o"], r["tag"], r["n"]) for r in got if r["k"] == "a")
    assert [n for _, _, n in order] == list(range(1, 201))


def test_nullable_keys(spark):
    rows = [(None if i % 3 == 0 else "a", i, 1, i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o int, v int, tag long")
    got = prefix_scan(df, ["k"], ["o"], sums={"s": F.col("v")}, ranges=4, nullable_keys=True).collect()
    for key in (None, "a"):
        assert sorted(r["s"] for r in got if r["k"] == key) == list(range(1, 21 if key is None else 41))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, o int, v int")
    assert prefix_scan(df, ["k"], ["o"], sums={"s": F.col("v")}).count() == 0


def test_rows_find_their_range_among_thousands_of_bounds(spark):
    rnd = random.Random(3)
    names = [None, "", "it's \\ \"odd\"\n", "é", "plain"]
    rows = list({
        (rnd.choice(names), rnd.choice([None, datetime.date(2024, 1, rnd.randint(1, 31))]),
         datetime.datetime(2024, 5, 1, 10, 0, rnd.randint(0, 59), rnd.randint(0, 999_999)),
         Decimal(rnd.randint(-999, 999)) / 100, rnd.random())
        for _ in range(6000)
    })
    ascending = lambda row: [(v is not None, v) for v in row]
    bounds = sorted(rows[:3000], key=ascending)
    fields = ["f0", "f1", "f2", "f3", "f4"]
    df = spark.createDataFrame(rows, "f0 string, f1 date, f2 timestamp_ntz, f3 decimal(18,2), f4 double")
    keyed = df.select("*", F.struct(*fields).alias("__scan_key"))
    found = keyed.select("*", bucket_of(keyed.schema["__scan_key"].dataType.simpleString(), fields, bounds).alias("b"))
    keys = [ascending(b) for b in bounds]
    for row in found.collect():
        assert row["b"] == bisect_right(keys, ascending(row[:5])), row
