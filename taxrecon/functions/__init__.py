"""Column functions: keys, money, dates, tax ids and filed-return recognisers."""

from taxrecon.functions.dates import fy_quarter, month_label, month_of, parse_payment_date
from taxrecon.functions.filing import banner_vendor, is_banner, section_heading, stripped_cells
from taxrecon.functions.money import (
    MONEY,
    RATE,
    apply_sign,
    parse_amount,
    parse_number,
    percent_of,
    round_away,
    tax_on,
    zero_money,
)
from taxrecon.functions.taxid import pan_type, resolve_pan
from taxrecon.functions.text import (
    WHITESPACE,
    WS,
    WS_CLASS,
    compact_key,
    contains_word,
    fold_key,
    is_blank,
    normalize_ledger,
    reco_key,
    row_digest,
    strip,
)

__all__ = [
    "MONEY", "RATE", "WHITESPACE", "WS", "WS_CLASS",
    "apply_sign", "banner_vendor", "compact_key", "contains_word", "fold_key", "fy_quarter",
    "is_banner", "is_blank", "month_label", "month_of", "normalize_ledger", "pan_type",
    "parse_amount", "parse_number", "parse_payment_date", "percent_of", "reco_key",
    "resolve_pan", "round_away", "row_digest", "section_heading", "strip", "stripped_cells", "tax_on",
    "zero_money",
]
