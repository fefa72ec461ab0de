"""Readers of the input tables with schema checks and a stable per-row source tag."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxrecon.sources.schemas import TABLES

# Column added by readers: a deterministic tag of the row's place in its source file. Exact copies
# of one journal line share every value but this one, which lets large groups of copies be split
# across tasks.
ROW_TAG = "row_tag"


class SchemaMismatch(ValueError):
    """An input lacks a required column or carries it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fail on missing or retyped columns; return the columns of ``schema`` in its order.

    Timestamps written with a zone are accepted where a local timestamp is expected and are
    read as local time. Columns named in ``keep`` are passed through after the schema's own.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            tolerated = isinstance(f.dataType, T.TimestampNTZType) and isinstance(have[f.name], T.TimestampType)
            if not tolerated:
                problems.append(
                    f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
                )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _storage_schema(schema: T.StructType) -> T.StructType:
    """The schema as stored: local timestamps are written as instants and read back in UTC."""
    return T.StructType(
        [
            T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
            for f in schema.fields
        ]
    )


def read_table(
    spark: SparkSession, path: str, table: str, *, tag_rows: bool = False, verify: bool = False
) -> DataFrame:
    """Read one input table stored as Parquet with its fixed schema.

    With ``verify`` the file's own schema is read first and a missing or retyped column fails the
    read (ingest does this); otherwise the declared schema is applied directly, which saves a
    schema-discovery job per table. With ``tag_rows`` the rows carry ``row_tag``, a hash of their
    file and row position.
    """
    if verify:
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.schema(_storage_schema(TABLES[table])).parquet(path)
    if not tag_rows:
        return check_schema(raw, TABLES[table], table)
    tag = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    tagged = raw.select(*[F.col(c) for c in raw.columns], tag.alias(ROW_TAG))
    return check_schema(tagged, TABLES[table], table, keep=(ROW_TAG,))


def with_row_tag(df: DataFrame) -> DataFrame:
    """Make sure a frame carries ``row_tag``; frames built in memory get a generated one."""
    if ROW_TAG in df.columns:
        return df
    return df.withColumn(ROW_TAG, F.monotonically_increasing_id())
