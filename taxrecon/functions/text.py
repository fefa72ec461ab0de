"""Text keys used to match names across the books, masters, rule tables and returns.

Names arrive raw: mixed case, padding with tabs or no-break spaces, punctuation. Each lookup in the
pipeline uses one of a few fixed keys, and they must not be mixed up:

* ``strip``        - outer Unicode white space removed (what a person would call "trimmed").
* ``fold_key``     - stripped and lower-cased; overrides and ledger groups.
* ``compact_key``  - folded with every plain space removed; the tax-id lookup of vendors.
* ``reco_key``     - stripped and upper-cased; months, vendors and tax ids in the three-way report.
* ``normalize_ledger`` - letters, digits and single spaces only; the classification cache key.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space in Unicode text (the set str.isspace() accepts),
# derived from the rule rather than listed.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# The same set as a regular-expression class body, written with \x{...} escapes that both
# Java and RE2 regular expressions understand.
WS_CLASS = "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE)
WS = f"[{WS_CLASS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space of any kind (tabs, no-break spaces, ideographic space ...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after strip."""
    s = strip(c)
    return s.isNull() | (s == F.lit(""))


def fold_key(c: Column | str) -> Column:
    """Stripped, lower-cased text."""
    return F.lower(strip(c))


def compact_key(c: Column | str) -> Column:
    """Folded text with every U+0020 space removed; other punctuation stays."""
    return F.replace(fold_key(c), F.lit(" "), F.lit(""))


def reco_key(c: Column | str) -> Column:
    """Stripped, upper-cased text."""
    return F.upper(strip(c))


def normalize_ledger(c: Column | str) -> Column:
    """Lower-case, keep only a-z, 0-9 and white space, collapse white-space runs, strip.

    ``Staff Salary A/c`` becomes ``staff salary ac``; a name without any ASCII letter or digit
    becomes ``''``; NULL stays NULL.
    """
    # Replacing by pattern is slow, so only names that still need it after plain replacements get it.
    # Characters past the end of the replacement are deleted.
    plain = F.translate(F.lower(_col(c)), WHITESPACE + string.punctuation, " " * len(WHITESPACE))
    for _ in range(2):
        plain = F.replace(plain, F.lit("  "), F.lit(" "))
    rest = F.regexp_replace(F.regexp_replace(plain, "[^a-z0-9 ]+", ""), " {2,}", " ")
    return F.btrim(F.when(plain.rlike("[^a-z0-9 ]|  "), rest).otherwise(plain), F.lit(" "))


def contains_word(c: Column | str, word: str) -> Column:
    """True when ``word`` occurs not touching a letter, digit or underscore."""
    return _col(c).rlike(rf"(?<![\p{{L}}\p{{N}}_]){word}(?![\p{{L}}\p{{N}}_])")


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart by all their values, so that copies are found without moving whole rows.

    Equal rows always agree. That two different rows do is as good as impossible: two hashes, started
    differently, would have to coincide. Hashes pass over NULLs, so which columns are NULL goes in as well.
    """
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))
