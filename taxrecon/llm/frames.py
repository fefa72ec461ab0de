"""Helpers shared by the text and vector jobs: reading, storing, sampling and batch sizing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.operators.scan import checkpoint_dir

_CELLS = 1_000_000


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the written files, so a lost executor costs a reread, not a rerun.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most_rows: int = 1_000_000, weight: Column | None = None) -> DataFrame:
    """``df``, a few narrow columns, marked for broadcast if it has at most ``most_rows`` rows.

    A row counts for ``weight`` rows, if given. A larger frame is joined by a shuffle instead. Pass a
    stored frame, since its rows are counted.
    """
    rows = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if rows <= most_rows else df


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id counts as ''."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def sampled(id_column: str, share: Column) -> Column:
    """True for about ``share`` of the ids, always the same ones."""
    return F.pmod(F.xxhash64(id_column), F.lit(_CELLS)) < share * _CELLS


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` stay near ``limit`` bytes per piece.

    Word lists take many times the memory of their text; a single longer text is a piece alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, null read as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]
