"""Rule tables kept as CSV sheets: rates, vendor overrides and the classification cache.

Sheets carry their typed headers (``Section``, ``Rate for individual`` ...); they are read with a
fixed all-text schema and renamed to the table columns. A missing optional sheet (overrides, or
the cache on a first run) is an empty table rather than an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.sources.schemas import SECTION_LABELS, VENDOR_OVERRIDES, WITHHOLDING_RATES

# Sheet headers and the table columns they fill, per rule table.
SHEET_HEADERS = {
    "withholding_rates": [
        ("Section", "section"), ("Rate", "rate"), ("Rate for individual", "rate_individual"),
        ("Limit 1", "limit1"), ("Limit 2", "limit2"),
    ],
    "vendor_overrides": [
        ("Vendor", "vendor"), ("TDS Applicable", "applicable"), ("TDS Section", "tds_section"), ("Reason", "reason"),
    ],
    "section_labels": [
        ("Ledger", "ledger"), ("TDS Section", "tds_section"), ("In Use", "in_use"), ("Ledger_norm", "ledger_norm"),
    ],
}

# Headers without which a sheet can't be used; the other columns may be left out.
REQUIRED_HEADERS = {
    "withholding_rates": {"Section", "Rate", "Rate for individual", "Limit 1", "Limit 2"},
    "vendor_overrides": {"Vendor", "TDS Applicable"},
    "section_labels": {"Ledger", "TDS Section"},
}

_SCHEMAS = {"withholding_rates": WITHHOLDING_RATES, "vendor_overrides": VENDOR_OVERRIDES, "section_labels": SECTION_LABELS}


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_rule_sheet(spark: SparkSession, path: str, kind: str, required: bool = True) -> DataFrame:
    """One rule sheet as its table. The cache gets ``seq`` from its row order in the sheet.

    A sheet that lacks a required header, or that can't be read, fails the run.
    """
    target = _SCHEMAS[kind]
    if not required and not _exists(spark, path):
        return spark.createDataFrame([], target)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if missing := REQUIRED_HEADERS[kind] - set(raw.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    cols = []
    for header, column in SHEET_HEADERS[kind]:
        cols.append((F.col(f"`{header}`") if header in raw.columns else F.lit(None)).cast("string").alias(column))
    if kind == "section_labels":
        # An append-only sheet's row order is its sequence; ids increase along a file's rows.
        cols.append((F.monotonically_increasing_id() + F.lit(1)).alias("seq"))
    df = raw.select(*cols)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])

