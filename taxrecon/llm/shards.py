"""Cut a table into shards of a limited size by extendible hashing.

Every row has a hash of its key. A directory of shards starts as one shard for all hashes, and a
shard over the byte limit is split on the next bit of the hash until its parts fit. A shard is thus
a prefix of hash bits, and rows that are added later change only the shards that they overfill.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from taxrecon.llm.frames import new_folder

BITS = 64


@dataclass(frozen=True)
class Shard:
    """All keys whose hash begins with ``depth`` bits of ``first``, its lowest hash."""

    first: int
    depth: int
    bytes: int
    rows: int

    @property
    def name(self) -> str:
        """``b`` and the common bits; never digits alone, which readers would take for a number."""
        return "b" + f"{self.first:064b}"[: self.depth]


def _first_bits(n: int) -> Column:
    return F.shiftrightunsigned("hash", BITS - n) if n < BITS else F.col("hash")


def directory(rows: DataFrame, limit: int, spare_bits: int = 3) -> list[Shard]:
    """The shards of ``rows`` (hash long, bytes long), by their first hash.

    Sizes are summed per prefix a few bits finer than the expected shards, which gives most shards
    in one pass. Only prefixes that still hold too much are summed again with more bits. Keys with
    one and the same hash can't be parted, so a shard of such keys may exceed the limit. The driver
    holds a few sums per shard.
    """
    total = rows.agg(F.sum("bytes")).first()[0]
    if total is None:
        return []
    found: list[Shard] = []
    depth, step, open_prefixes = 0, max(1, total // limit).bit_length() + spare_bits, [0]
    while open_prefixes:
        bits = min(BITS, depth + step)
        part = rows
        if depth:
            wanted = rows.sparkSession.createDataFrame([(p,) for p in open_prefixes], "prefix long")
            part = rows.join(wanted, _first_bits(depth) == F.col("prefix"), "left_semi")
        sums = part.groupBy(_first_bits(bits).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high")
        ).toPandas()
        sums["prefix"] = sums["prefix"].to_numpy(np.int64).view(np.uint64)
        sums = sums.sort_values("prefix", ignore_index=True)
        prefix = sums["prefix"].to_numpy()
        size, count = (np.concatenate([[0], sums[c].cumsum()]) for c in ("bytes", "rows"))
        again = []

        def split(low: int, high: int, first: int, at: int) -> None:
            """Judge rows low to high of the sums, whose hashes share ``at`` bits with ``first``."""
            if low == high:
                return
            alone = high - low == 1 and sums["low"][low] == sums["high"][low]
            if size[high] - size[low] <= limit or alone:
                found.append(Shard(first, at, int(size[high] - size[low]), int(count[high] - count[low])))
            elif at == bits:
                again.append(int(np.uint64(first >> (BITS - bits)).view(np.int64)))
            else:
                half = first | 1 << (BITS - at - 1)
                middle = low + int(np.searchsorted(prefix[low:high], np.uint64(half >> (BITS - bits))))
                split(low, middle, first, at + 1)
                split(middle, high, half, at + 1)

        for p in open_prefixes:
            start = p << (BITS - depth)
            low = np.searchsorted(prefix, np.uint64(start >> (BITS - bits)))
            high = np.searchsorted(prefix, np.uint64((start | (1 << (BITS - depth)) - 1) >> (BITS - bits)), side="right")
            split(int(low), int(high), start, depth)
        depth, step, open_prefixes = bits, 8, again
    return sorted(found, key=lambda s: s.first)


def shard_of(hash: Column, shards: list[Shard]) -> Column:
    """The name of the shard that holds a hash."""
    firsts = np.array([s.first for s in shards], np.uint64)
    names = np.array([s.name for s in shards], object)

    @pandas_udf("string")
    def look_up(values: pd.Series) -> pd.Series:
        at = np.searchsorted(firsts, values.to_numpy(np.int64).view(np.uint64), side="right") - 1
        return pd.Series(names[at])

    return look_up(hash)


def write_shards(df: DataFrame, key: str, text: str, limit: int, path: str | None = None) -> tuple[str, str, list[Shard]]:
    """Write ``df`` as one folder per shard with at most ``limit`` bytes of ``text`` each.

    Returns the path (a new shared folder if none is given), the name of the partition column and
    the shards. That column is called ``shard``, with underscores added while the name is taken.
    Null texts count no bytes; rows with equal or null keys stay in one shard, even beyond the
    limit, as does a single row over it. An empty table gives no shards and an empty folder.
    """
    path = path or new_folder(df.sparkSession, "shards")
    column = "shard"
    while column in df.columns:
        column += "_"
    hash = F.xxhash64(key)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    shards = directory(df.select(hash.alias("hash"), size.alias("bytes")), limit)
    parts = max(1, len(shards))
    df.withColumn(column, shard_of(hash, shards) if shards else F.lit("b")).repartition(parts, column).write.partitionBy(
        column
    ).parquet(path)
    return path, column, shards
