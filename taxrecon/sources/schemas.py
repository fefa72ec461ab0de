"""Fixed schemas of the input tables. Readers check them instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAYBOOK_LINES = _s(
    ("voucher_key", T.LongType()),
    ("entity", T.StringType()),
    ("master_id", T.LongType()),
    ("alter_id", T.LongType()),
    ("voucher_number", T.StringType()),
    ("txn_date", T.DateType()),
    ("voucher_type", T.StringType()),
    ("line_no", T.IntegerType()),
    ("dr_cr", T.StringType()),
    ("ledger", T.StringType()),
    ("amount", MONEY),
    ("ledger_parent", T.StringType()),
    ("ledger_group", T.StringType()),
    ("party", T.StringType()),
    ("voucher_gstin", T.StringType()),
    ("ledger_gstin", T.StringType()),
    ("party_gst_type", T.StringType()),
    ("gst_classification", T.StringType()),
    ("narration", T.StringType()),
    ("entered_by", T.StringType()),
    ("last_event", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
    ("nature", T.StringType()),
    ("ledger_master_id", T.LongType()),
    ("company_name", T.StringType()),
    ("year_from", T.DateType()),
    ("year_to", T.DateType()),
    ("company_number", T.StringType()),
    ("source_path", T.StringType()),
)

# Columns of the journal that the computations read; the rest are passed through on request.
DAYBOOK_CORE = (
    "entity", "voucher_key", "line_no", "txn_date", "voucher_type", "ledger", "amount",
    "ledger_group", "party", "narration",
)

LEDGER_ACCOUNTS = _s(
    ("master_id", T.LongType()),
    ("entity", T.StringType()),
    ("ledger_name", T.StringType()),
    ("parent", T.StringType()),
    ("income_tax_number", T.StringType()),
    ("party_gstin", T.StringType()),
    ("gst_registration_type", T.StringType()),
    ("alter_id", T.LongType()),
)

COMPANY_YEARS = _s(
    ("entity", T.StringType()),
    ("company_number", T.StringType()),
    ("company_name", T.StringType()),
    ("fy_start", T.DateType()),
    ("fy_end", T.DateType()),
    ("turnover_above_10cr", T.BooleanType()),
)

FILING_BLOCKS = _s(
    ("doc", T.StringType()),
    ("block_no", T.IntegerType()),
    ("row_no", T.IntegerType()),
    ("kind", T.StringType()),
    ("text", T.StringType()),
    ("cells", T.ArrayType(T.StringType(), True)),
    ("entity", T.StringType()),
)

WITHHOLDING_RATES = _s(
    ("section", T.StringType()),
    ("rate", T.StringType()),
    ("rate_individual", T.StringType()),
    ("limit1", T.StringType()),
    ("limit2", T.StringType()),
)

VENDOR_OVERRIDES = _s(
    ("vendor", T.StringType()),
    ("applicable", T.StringType()),
    ("tds_section", T.StringType()),
    ("reason", T.StringType()),
)

SECTION_LABELS = _s(
    ("ledger", T.StringType()),
    ("tds_section", T.StringType()),
    ("in_use", T.StringType()),
    ("ledger_norm", T.StringType()),
    ("seq", T.LongType()),
)

LABEL_REPLIES = _s(
    ("batch_id", T.LongType()),
    ("requested", T.ArrayType(T.StringType(), True)),
    ("reply", T.StringType()),
    ("error", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)

TABLES = {
    "daybook_lines": DAYBOOK_LINES,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "company_years": COMPANY_YEARS,
    "filing_blocks": FILING_BLOCKS,
    "withholding_rates": WITHHOLDING_RATES,
    "vendor_overrides": VENDOR_OVERRIDES,
    "section_labels": SECTION_LABELS,
    "label_replies": LABEL_REPLIES,
}
