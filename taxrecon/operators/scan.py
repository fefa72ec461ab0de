"""Running totals and carried values over ordered groups, without putting a group in one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task. In these
books one vendor can hold a tenth of all lines and one company a third of them, so running sums
per vendor and row numbers per company would not scale that way. ``prefix_scan`` computes the same
result in two levels:

1. Range buckets: the ordering is cut into ``n`` contiguous ranges by bounds taken from a small
   sample, and every row gets the number of its range. A large group spans many buckets.
2. Inside each (bucket, group) slice a window computes the local running values.
3. A summary per (bucket, group) gives each slice's totals; a window over the summary turns them
   into the totals of all earlier buckets of the group (the offsets), which are joined back.

The bounds are computed once on the driver (at most ``40 * n`` sampled rows) and the bucket is a
pure function of the row, found by binary search in a constant array of the bounds. Every evaluation of the plan,
including a recomputation after a lost executor, therefore puts each row in the same bucket; no
intermediate result has to be materialised for the two branches to agree.

Bounds may be sampled from a cheaper, narrower frame with the same ordering columns (for
example the raw journal lines before any join), since any bounds give exact results; good
bounds only make the slices even.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__scan_bucket"
_SAMPLE_PER_BUCKET = 40


def checkpoint_dir(spark) -> str:
    """The session's checkpoint directory, a shared folder for intermediate results.

    On a cluster it must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``). Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    made = tempfile.mkdtemp(prefix="taxrecon-checkpoints-")
    sc.setCheckpointDir(made)
    return made


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What reads it several times then repeats no work, and a lost executor costs a reread.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_ranges(df: DataFrame, ranges: int | None = None) -> int:
    if ranges:
        return ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_key(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


# Bounds already sampled in this session, by (plan, columns, count). Any bounds give exact
# results, so reusing them for a plan whose files have since changed only affects balance.
_BOUNDS_CACHE: dict[tuple, list[tuple]] = {}
_BOUNDS_CACHE_SIZE = 256


def sample_bounds(source: DataFrame, columns: Sequence[str], n: int, seed: int = 17) -> list[tuple]:
    """Up to ``n - 1`` increasing bound tuples that cut ``columns`` into ``n`` similar ranges."""
    if n <= 1:
        return []
    narrow = source.select(*columns)
    key = (narrow.semanticHash(), tuple(columns), n, seed)
    if key in _BOUNDS_CACHE:
        return _BOUNDS_CACHE[key]
    bounds = _sample(narrow, n, seed)
    if len(_BOUNDS_CACHE) >= _BOUNDS_CACHE_SIZE:
        _BOUNDS_CACHE.pop(next(iter(_BOUNDS_CACHE)))
    _BOUNDS_CACHE[key] = bounds
    return bounds


def _sample(narrow: DataFrame, n: int, seed: int) -> list[tuple]:
    total = narrow.count()
    if total == 0:
        return []
    fraction = min(1.0, _SAMPLE_PER_BUCKET * n / total)
    sample = sorted((tuple(r) for r in narrow.sample(False, fraction, seed).collect()), key=_sort_key)
    if not sample:
        return []
    bounds: list[tuple] = []
    for i in range(1, n):
        b = sample[(i * len(sample)) // n]
        if not bounds or _sort_key(b) > _sort_key(bounds[-1]):
            bounds.append(b)
    return bounds


_KEY = "__scan_key"


def _bounds_table(key_type: str, fields: list[str], bounds: list[tuple]) -> tuple[Column, list[int]]:
    """The sorted bounds as one constant array, and the halving steps of a search in it."""
    rows = json.dumps([dict(zip(fields, bound)) for bound in bounds], default=str)
    return F.from_json(F.lit(rows), f"array<{key_type}>"), [1 << k for k in reversed(range(len(bounds).bit_length()))]


def _advance(table: Column, at: Column, step: Column) -> Column:
    # Past the last bound ``get`` gives NULL, which counts as not reached.
    return F.when(F.get(table, at + step - 1) <= F.col(_KEY), at + step).otherwise(at)


def with_bucket(keyed: DataFrame, fields: list[str], bounds: list[tuple]) -> DataFrame:
    """``keyed`` with ``bucket_of`` as column ``__scan_bucket``, one projection per halving step.

    Spark compiles these, which it doesn't do for a loop inside one column.
    """
    table, steps = _bounds_table(keyed.schema[_KEY].dataType.simpleString(), fields, bounds)
    out = keyed.withColumn(_BUCKET, F.lit(0))
    for step in steps:
        out = out.withColumn(_BUCKET, _advance(table, F.col(_BUCKET), F.lit(step)))
    return out


def bucket_of(key_type: str, fields: list[str], bounds: list[tuple]) -> Column:
    """How many of the sorted bounds the row's ordering tuple (struct ``__scan_key``) has reached.

    The bounds are one constant array, searched in halving steps, so neither the plan nor the
    generated code grows with their number. Struct comparison orders NULL fields first, as the bounds
    were sorted.
    """
    if not bounds:
        return F.lit(0)
    table, steps = _bounds_table(key_type, fields, bounds)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: _advance(table, at, step))


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    carries: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    include_current: bool = True,
    ranges: int | None = None,
    bounds_on: Sequence[str] | None = None,
    bounds_source: DataFrame | None = None,
    nullable_keys: bool = False,
) -> DataFrame:
    """Add running sums, carried-forward values and group totals per group of ``keys`` in ``order``.

    ``sums`` maps an output column to an expression whose running sum is wanted: inclusive of the
    current row when ``include_current``, else of the earlier rows only (0 for the first row).
    ``carries`` maps an output column to an expression whose latest non-NULL value up to and
    including the current row is wanted (NULL before the first one).
    ``totals`` maps an output column to an expression whose sum over the whole group is wanted on
    every row.
    The range buckets are cut on ``bounds_on`` (default: the order columns), which must be
    non-decreasing along ``order`` within each group; bounds are sampled from ``bounds_source``
    (default: ``df``). Rows that tie on (keys, order) are taken in an arbitrary order.
    ``df`` is evaluated twice, once with few columns; store it first if it is costly.
    Key columns are matched with plain equality, which lets the joins reuse the window's
    partitioning; pass ``nullable_keys`` when a key column may be NULL.
    """

    def same(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right) if nullable_keys else left == right

    sums = dict(sums or {})
    carries = dict(carries or {})
    totals = dict(totals or {})
    n = scan_ranges(df, ranges)
    cut = list(bounds_on or order)
    bounds = sample_bounds(bounds_source if bounds_source is not None else df, cut, n)
    order_cols = [F.col(c) for c in order]

    tmp = {name: f"__scan_v_{i}" for i, name in enumerate(list(sums) + list(carries) + list(totals))}
    values = [expr.alias(tmp[name]) for name, expr in list(sums.items()) + list(carries.items()) + list(totals.items())]
    fields = [f"f{i}" for i in range(len(cut))]
    keyed = df.select("*", F.struct(*[F.col(c).alias(f) for c, f in zip(cut, fields)]).alias(_KEY))
    base = with_bucket(keyed, fields, bounds).select(*[F.col(c) for c in df.columns], *values, _BUCKET)

    local_window = Window.partitionBy(_BUCKET, *keys).orderBy(*order_cols)
    upto = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    upto_current = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*",
        *[F.coalesce(F.sum(tmp[name]).over(upto), F.lit(0)).alias(f"{tmp[name]}_l") for name in sums],
        *[F.last(tmp[name], ignorenulls=True).over(upto_current).alias(f"{tmp[name]}_l") for name in carries],
    )

    summary_aggs = [F.count(F.lit(1)).alias("__scan_rows")]
    summary_aggs += [F.sum(tmp[name]).alias(f"{tmp[name]}_p") for name in list(sums) + list(totals)]
    ordered = [c.alias(f"o{i}") for i, c in enumerate(order_cols)]
    for name in carries:
        v = F.col(tmp[name])
        summary_aggs.append(F.max(F.when(v.isNotNull(), F.struct(*ordered, v.alias("v"))))["v"].alias(f"{tmp[name]}_p"))
    summary = base.groupBy(_BUCKET, *keys).agg(*summary_aggs)

    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        _BUCKET,
        *keys,
        F.count(F.lit(1)).over(before).alias("__scan_before"),
        *[F.sum(f"{tmp[name]}_p").over(before).alias(f"{tmp[name]}_o") for name in sums],
        *[F.last(f"{tmp[name]}_p", ignorenulls=True).over(before).alias(f"{tmp[name]}_o") for name in carries],
        *[F.sum(f"{tmp[name]}_p").over(Window.partitionBy(*keys)).alias(f"{tmp[name]}_t") for name in totals],
    )
    if not totals:
        offsets = offsets.filter(F.col("__scan_before") > 0)

    cond = [F.col(f"__scan_loc.{_BUCKET}") == F.col(f"__scan_off.{_BUCKET}")]
    cond += [same(F.col(f"__scan_loc.{k}"), F.col(f"__scan_off.{k}")) for k in keys]
    joined = local.alias("__scan_loc").join(offsets.alias("__scan_off"), cond, "left")
    out_cols = [F.col(f"__scan_loc.{c}") for c in df.columns]
    out_cols += [
        (F.col(f"__scan_loc.{tmp[n_]}_l") + F.coalesce(F.col(f"__scan_off.{tmp[n_]}_o"), F.lit(0))).alias(n_)
        for n_ in sums
    ]
    out_cols += [
        F.coalesce(F.col(f"__scan_loc.{tmp[n_]}_l"), F.col(f"__scan_off.{tmp[n_]}_o")).alias(n_) for n_ in carries
    ]
    out_cols += [F.col(f"__scan_off.{tmp[n_]}_t").alias(n_) for n_ in totals]
    return joined.select(*out_cols)


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    ranges: int | None = None,
    bounds_source: DataFrame | None = None,
) -> DataFrame:
    """Number rows from 1 per group of ``keys`` in ``order``, without gaps, as a long."""
    out = prefix_scan(
        df, keys, order, sums={name: F.lit(1).cast("long")}, ranges=ranges, bounds_source=bounds_source
    )
    return out.withColumn(name, F.col(name).cast("long"))
