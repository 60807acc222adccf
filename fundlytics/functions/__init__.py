"""Column expressions shared by the operators.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space (U+2000 to
# U+200A), line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A finite decimal number: optional sign, digits, optional fraction, optional
# exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep inner text and case."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def normalize_transaction_type(c: Column | str) -> Column:
    """Trim, title-case each space-separated word, then spell 'Sip' as 'SIP'."""
    titled = F.initcap(strip_ws(c))
    return F.when(titled == F.lit("Sip"), F.lit("SIP")).otherwise(titled)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and aggregates skip it."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_decimal_text(c: Column | str) -> Column:
    """Lenient number parse: a trimmed finite decimal, else NULL."""
    t = strip_ws(c)
    value = t.try_cast("double")
    ok = t.rlike(_DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) < F.lit(math.inf))
    return F.when(ok, value).otherwise(F.lit(None).cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """A DATE when the text is exactly an ISO yyyy-MM-dd calendar date, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the way NumPy does: rint(x * 10^n) / 10^n, with -0.0 turned into 0.0."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_up(c: Column | str, digits: int) -> Column:
    """SQL rounding, halves away from zero on the decimal value."""
    return F.round(col_of(c), digits)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or NULL (never an error)."""
    return F.try_divide(a, b)


def is_weekday(c: Column | str) -> Column:
    """True Monday to Friday (``weekday`` is 0 for Monday)."""
    return F.weekday(col_of(c)) < 5
