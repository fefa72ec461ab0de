"""Publish a named set of result tables, empty ones included, each replaced atomically."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from taxrecon.sinks.versioned import read_current, write_version

BY_ENTITY = ("expenses", "ledger_master")


def publish(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as a new committed version under ``out_dir/<name>``; return the folders.

    An empty result is still written (with its schema), so an old version never survives as
    if it were current. Tables in BY_ENTITY are partitioned by entity.
    """
    return {
        name: write_version(df, f"{out_dir}/{name}", partition_by=("entity",) if name in BY_ENTITY else ())
        for name, df in tables.items()
    }


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/{name}")
