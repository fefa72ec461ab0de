"""Journal lines and ledger masters pulled from a live accounting database over JDBC.

The read is split into parallel range scans on a numeric column, with a fixed column list so
that only the needed columns cross the network, and lands as Parquet partitioned by entity so
later jobs get pushdown and pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taxrecon.sinks.versioned import write_version


def read_books_db(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 5000,
) -> DataFrame:
    """Parallel JDBC scan of ``table`` keeping only ``columns``."""
    opts = dict(properties or {})
    opts.setdefault("fetchsize", str(fetch_size))
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=opts,
    )
    return df.select(*columns)


def stage_books(df: DataFrame, root: str, partition_by: Sequence[str] = ("entity",)) -> str:
    """Write a fetched table as a new committed version of the staged copy at ``root``."""
    return write_version(df, root, partition_by=tuple(partition_by))
