"""Small in-memory books for tests, built with the input tables' schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from taxrecon.plans.inputs import Books
from taxrecon.sources import schemas


def frame(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def daybook(spark, rows: list[dict], entity: str = "E1/FY2024-25"):
    full = []
    for i, r in enumerate(rows):
        d = {
            "entity": entity, "master_id": i, "alter_id": i, "voucher_number": str(r["voucher_key"]),
            "dr_cr": "Dr" if r["amount"] < 0 else "Cr", "ledger_parent": r.get("ledger_group"),
            "entered_by": "test", "last_event": "Create", "updated_at": dt.datetime(2024, 7, 1),
            "ledger_master_id": i, "company_name": "Test Co", "company_number": "E1",
            "year_from": dt.date(2024, 4, 1), "year_to": dt.date(2025, 3, 31), "source_path": "test",
        }
        d.update(r)
        d["amount"] = Decimal(str(d["amount"])).quantize(Decimal("0.01"))
        full.append(d)
    return frame(spark, schemas.DAYBOOK_LINES, full).withColumn("row_tag", F.monotonically_increasing_id())


def books(spark, *, daybook_rows, ledgers, labels, rates, overrides=(), companies=None, blocks=(), replies=()):
    return Books(
        daybook=daybook(spark, daybook_rows),
        ledger_accounts=frame(spark, schemas.LEDGER_ACCOUNTS, list(ledgers)),
        company_years=frame(spark, schemas.COMPANY_YEARS, list(companies or [])),
        filing_blocks=frame(spark, schemas.FILING_BLOCKS, list(blocks)),
        rates=frame(spark, schemas.WITHHOLDING_RATES, list(rates)),
        overrides=frame(spark, schemas.VENDOR_OVERRIDES, list(overrides)),
        labels=frame(spark, schemas.SECTION_LABELS, list(labels)),
        replies=frame(spark, schemas.LABEL_REPLIES, list(replies)),
    )


# The rate sheet used by the hand-worked examples.
RATES = [
    {"section": "194C", "rate": "2", "rate_individual": "1", "limit1": "100000", "limit2": "30000"},
    {"section": "194J", "rate": "10", "rate_individual": "10", "limit1": "50000", "limit2": None},
    {"section": "194Q", "rate": "0.1", "rate_individual": "0.1", "limit1": "5000000", "limit2": None},
    {"section": "194I", "rate": "10", "rate_individual": "10", "limit1": "600000", "limit2": None},
    {"section": "194H", "rate": "2", "rate_individual": "2", "limit1": "20000", "limit2": None},
    {"section": "194A", "rate": "10", "rate_individual": "10", "limit1": "10000", "limit2": None},
]

# The ledger labels used by the hand-worked examples.
LABELS = [
    {"ledger": name, "tds_section": sec, "in_use": "Yes", "ledger_norm": None, "seq": i}
    for i, (name, sec) in enumerate(
        [
            ("Freight Charges", "194C"), ("Audit Fees", "194J"), ("Purchase", "194Q"), ("Factory Rent", "194I"),
            ("Insurance Expenses", "194D"), ("Director Salary", "192"), ("Factory Building", "NA"),
        ],
        start=1,
    )
]


def save(books: Books, folder: str) -> str:
    """Write the tables of ``books`` to ``folder``, where the named reports read them."""
    tables = {
        "daybook_lines": books.daybook.drop("row_tag"), "ledger_accounts": books.ledger_accounts,
        "company_years": books.company_years, "filing_blocks": books.filing_blocks, "withholding_rates": books.rates,
        "vendor_overrides": books.overrides, "section_labels": books.labels, "label_replies": books.replies,
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
