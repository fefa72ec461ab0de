"""The inputs of a run: the books, the masters, the rule tables and the filed returns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from taxrecon.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Books:
    """Input tables of one run. Every company-level table carries ``entity``."""

    daybook: DataFrame
    ledger_accounts: DataFrame
    company_years: DataFrame
    filing_blocks: DataFrame
    rates: DataFrame
    overrides: DataFrame
    labels: DataFrame
    replies: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Books":
        """Read every input from ``base_dir/<table>.parquet`` (lazily, with schema checks)."""

        def read(name: str, tag: bool = False) -> DataFrame:
            return read_table(spark, table_path(base_dir, name), name, tag_rows=tag)

        return cls(
            daybook=read("daybook_lines", tag=True),
            ledger_accounts=read("ledger_accounts"),
            company_years=read("company_years"),
            filing_blocks=read("filing_blocks"),
            rates=read("withholding_rates"),
            overrides=read("vendor_overrides"),
            labels=read("section_labels"),
            replies=read("label_replies"),
        )
