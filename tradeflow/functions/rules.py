"""Entry rules of the data-entry forms as column expressions.

The forms validate the raw text: an e-mail needs one '@' and a dot in the
domain, a phone or contact 7 to 20 of digits, white space, '-', '+', '(' and
')'.  Digits and white space are meant in the Unicode sense of the original
Python rules, so the classes below spell out Python's white space (the
ASCII controls 09-0D and 1C-1F, U+0085 and every Unicode separator) and
Unicode decimal digits.  The same class text works in Java regex (Spark) and
RE2 (DuckDB), so both engines agree.  ``\\A`` and ``\\z`` make the whole
value match, with no allowance for a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str white space as a regex character class body.
WHITE = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"

# The e-mail rule: something@something.something without white space or a second '@'.
EMAIL_PATTERN = r"\A[^" + WHITE + r"@]+@[^" + WHITE + r"@]+\.[^" + WHITE + r"@]+\z"

# The phone and contact rule: 7 to 20 digits, white space, dashes, plus signs or parentheses.
PHONE_PATTERN = r"\A[\p{Nd}" + WHITE + r"\-\+\(\)]{7,20}\z"

# A value that is empty after trimming white space.
BLANK_PATTERN = r"\A[" + WHITE + r"]*\z"

# Surrounding white space, for trimming.
EDGE_WHITE_PATTERN = r"\A[" + WHITE + r"]+|[" + WHITE + r"]+\z"


def is_blank(c: Column) -> Column:
    """True when null or only white space."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def strip_text(c: Column) -> Column:
    """Remove surrounding white space (Unicode sense)."""
    return F.regexp_replace(c, EDGE_WHITE_PATTERN, "")


def strip_or_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_text(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def non_empty(c: Column) -> Column:
    """The raw value is present and not the empty string."""
    return c.isNotNull() & (c != "")


def bad_email(c: Column) -> Column:
    return non_empty(c) & ~c.rlike(EMAIL_PATTERN)


def bad_phone(c: Column) -> Column:
    return non_empty(c) & ~c.rlike(PHONE_PATTERN)


def not_in(c: Column, values) -> Column:
    """True unless the value is exactly one of ``values`` (null is not in)."""
    return F.coalesce(~c.isin(*values), F.lit(True))


def not_positive(c: Column) -> Column:
    """True unless the value is above 0 (null fails)."""
    return F.coalesce(c <= 0, F.lit(True))


def negative_or_null(c: Column) -> Column:
    """True unless the value is 0 or more (null fails)."""
    return F.coalesce(c < 0, F.lit(True))


def error_text(*rules: tuple[Column, str]) -> Column:
    """Messages of the broken rules, in the given order, joined by ' | '; null if none.

    ``concat_ws`` skips nulls, and ``when`` without ``otherwise`` is null for
    a rule that holds.
    """
    joined = F.concat_ws(" | ", *[F.when(cond, F.lit(msg)) for cond, msg in rules])
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)
