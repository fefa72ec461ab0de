"""Secrets in texts, judged by how many owners and repositories of the whole corpus hold the same value.

A value that many owners or many repositories carry is an example copied from documentation. A varied
value that one or two owners carry in a few repositories looks like a live credential. Three kinds are always reported: assignments
(``password = ...``), access keys and long hexadecimal strings. Other long mixed strings are only
candidates; they are reported as ``token`` when their ownership makes them look live.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import sized, slices, stored, texts

KINDS = ("assign", "access", "hex")
CANDIDATE = "token"
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_SPAN = "array<struct<kind:string,start:long,end:long,from:long,value:binary,varied:boolean>>"


def find(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every match and candidate, by start, then kind.

    An assignment with a value under six characters is dropped, and the search goes on behind it.
    """
    found = [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, *m.span(), m.start()) for m in pattern.finditer(text)]
    found.sort(key=lambda x: x[1])
    starts, ends = [x[1] for x in found], [0, *accumulate((x[2] for x in found), max)]
    for m in _LONG.finditer(text):
        if ends[bisect_left(starts, m.end())] <= m.start() and _varied(m[0]):  # overlaps no match
            found.append((CANDIDATE, *m.span(), m.start()))
    order = (*KINDS, CANDIDATE).index
    return sorted(found, key=lambda x: (x[1], order(x[0])))


def _varied(value: str) -> bool:
    """Digits beside letters and no character in over a quarter of the places."""
    digits = sum(map(str.isdigit, value))
    return 0 < digits < len(value) and max(map(value.count, set(value))) * 4 <= max(len(value), 8)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "__text"):
        rows = []
        for text in texts(batch, "__text"):
            rows.append([
                (kind, start, end, value, blake2b(text[value:end].encode(), digest_size=16).digest(),
                 _varied(text[value:end]))
                for kind, start, end, value in find(text)
            ])
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("from", pa.int64()),
                  ("value", pa.binary()), ("varied", pa.bool_())]
        names = [n for n, _ in fields]
        spans = pa.array([[dict(zip(names, s)) for s in row] for row in rows], pa.list_(pa.struct(fields)))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], spans], names=[*batch.schema.names[1:], "spans"])


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value, over (value, owner, repository) rows."""
    held = spans.select("value", "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def _is_live(most_owners: int, most_repositories: int) -> Column:
    return F.col("varied") & (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)


def scan(
    df: DataFrame, text: str, owner: str, repository: str, keep: list[str], most_owners: int = 2, most_repositories: int = 5
) -> DataFrame:
    """The columns ``keep`` of every row with ``spans``: kind, start, end, value start and ``live``.

    Positions count code points, ends are exclusive. A value is live when it is varied and at most
    ``most_owners`` owners hold it, in at most ``most_repositories`` repositories. Null and empty texts have no spans; a null owner or repository
    counts as one more of its kind. Each repeated row is reported, but adds no owner or repository.
    """
    names = [f"k{i}" for i in range(len(keep))]
    rows = df.select(
        F.col(text).alias("__text"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        *[F.col(c).alias(n) for c, n in zip(keep, names)],
    )
    schema = ", ".join([*(f"{c} {kind}" for c, kind in rows.dtypes[1:]), f"spans {_SPAN}"])
    found = stored(rows.mapInArrow(_spans, schema).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("s")).select("*", "s.*")
    judged = (
        each.join(ownership(each), "value")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(
            "start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "kind", "end",
            "from", _is_live(most_owners, most_repositories).alias("live"), "owners", "repositories",
        ))).alias("judged"))
    )
    spans = F.filter(F.coalesce("judged", F.array()), lambda s: (s["kind"] != CANDIDATE) | s["live"])
    return found.join(judged, "row", "left").select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], spans.alias("spans")
    )


def _without(text: str, cuts: list[dict[str, int]], mark: str) -> str:
    """``text`` with the given ranges replaced; overlapping ones go as one."""
    parts, at = [], 0
    for start, end in sorted((c["from"], c["end"]) for c in cuts):
        if start >= at or not parts:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact(
    df: DataFrame, id: str, text: str, owner: str, repository: str, most_owners: int = 2, most_repositories: int = 5, mark: str = "[secret]"
) -> DataFrame:
    """``df`` with the values of live secrets in ``text`` replaced by ``mark``; all rows and columns stay.

    Rows are matched by a hash of id and text, so null and repeated ids do no harm. Only texts with
    live secrets leave the JVM.
    """
    key = F.xxhash64(id, text)
    live = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: F.struct(s["from"], s["end"]))
    keyed = df.select(key.alias("key"), F.col(text).alias("text"), F.col(owner).alias("o"), F.col(repository).alias("r"))
    found = scan(keyed, "text", "o", "r", ["key"], most_owners, most_repositories).select("key", live.alias("cuts"))
    found = found.where(F.size("cuts") > 0).groupBy("key").agg(F.first("cuts").alias("cuts"))
    found = sized(stored(found, "live-secrets"), weight=F.size("cuts"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        pairs = zip(texts, cuts)
        return pa.array([_without(t.as_py(), c.as_py(), mark) if c.is_valid else None for t, c in pairs], pa.string())

    rows = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)], key.alias("key"))
    rows, place = rows.join(found, "key", "left"), f"c{df.columns.index(text)}"
    new = F.coalesce(cut(F.when(F.col("cuts").isNotNull(), F.col(place)), "cuts"), place)
    return rows.select(*[(new if f"c{i}" == place else F.col(f"c{i}")).alias(c) for i, c in enumerate(df.columns)])
