"""Business constants and tunables shared by the operators.

The group names, header texts and sentinels are the values the books and returns use; the
threshold and tolerance are the rule parameters. All of them are plain values so that a job can
pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Ledger groups whose lines are expenses, matched exactly (case and padding matter).
EXPENSE_GROUPS = ("Direct Expenses", "Indirect Expenses", "Purchase Accounts", "Fixed Assets")

# The same groups as folded keys, used where the group is matched ignoring case and padding.
EXPENSE_GROUP_KEYS = ("direct expenses", "indirect expenses", "purchase accounts", "fixed assets")

# Folded group keys of vendor-side lines: creditors and unsecured loans.
CREDITOR_GROUP_KEYS = ("sundry creditors", "unsecured loans")

# Folded group key of the lines that carry tax ledgers.
TAX_GROUP_KEY = "duties & taxes"

# Vendor name used when an expense line has neither a party nor a creditor.
UNASSIGNED = "Unassigned"

# Tax id used when neither the PAN nor the GST id yields one.
PAN_NOT_FOUND = "PAN not found"

# Section text meaning "no withholding section".
NO_SECTION = "NA"

# Section of goods purchases, taxed above a running threshold and gated by turnover.
GOODS_SECTION = "194Q"

# Salary section, never applicable in the expense report.
SALARY_SECTION = "192"

# Running goods purchases above this many rupees are taxed under the goods section.
GOODS_THRESHOLD = 5_000_000

# A reconciliation difference beyond this many rupees (either way) is a variance.
VARIANCE_TOLERANCE = 1

# Header cells a filed-return deduction table must carry, exactly.
FILING_DATE_HEADER = "Date of Payment /Credit"
FILING_AMOUNT_HEADER = "Amount of Payment /Credit"
FILING_TAX_HEADER = "Amount of Tax Deducted"
FILING_CHALLAN_NO_HEADER = "Challan No."
FILING_CHALLAN_DATE_HEADER = "Challan Date"
FILING_HEADERS = (
    FILING_DATE_HEADER,
    FILING_AMOUNT_HEADER,
    FILING_TAX_HEADER,
    FILING_CHALLAN_NO_HEADER,
    FILING_CHALLAN_DATE_HEADER,
)

# Text the first header cell must contain for a table to be a payment table.
FILING_PAYMENT_MARK = "Date of Payment"

# Section heading of a filed return: three digits, an optional letter, then a hyphen.
SECTION_HEADING_PATTERN = r"^([0-9]{{3}}[A-Za-z]?){ws}*-"

# Vendor banner of a filed return: NAME : PAN, the PAN being five capitals, four digits, a capital.
VENDOR_BANNER_PATTERN = r"^(.*?){ws}*:{ws}*([A-Z]{{5}}[0-9]{{4}}[A-Z])$"

# Names sent to the classifier per request.
CLASSIFIER_BATCH_SIZE = 10


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one computation run; defaults are the rules the books are checked against."""

    goods_threshold: int = GOODS_THRESHOLD
    variance_tolerance: int = VARIANCE_TOLERANCE
    expense_groups: tuple[str, ...] = EXPENSE_GROUPS
    filing_headers: tuple[str, ...] = field(default=FILING_HEADERS)
