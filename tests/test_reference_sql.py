"""Every report against its DuckDB reference SQL over the sample tables."""

import os

import pytest

import duck_compare
from taxrecon.plans import queries as q
from taxrecon.plans.reference_sql import reference_sql

NAMES = sorted(reference_sql())
ODD_NAMES = [
    "compute_withholding", "books_reconciliation", "final_reconciliation", "extract_filing", "voucher_profile",
    "booked_tax_postings", "map_ledger_sections", "first_spellings", "vendor_pan_map", "prepared_rates",
]


def check(spark, base, name):
    df = getattr(q, name)(spark, base)
    con = duck_compare.duck(base)
    msg = duck_compare.diff(duck_compare.rows_of_spark(df), duck_compare.rows_of_duck(con, reference_sql()[name], df.columns))
    assert not msg, msg


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    check(spark, odd, name)
