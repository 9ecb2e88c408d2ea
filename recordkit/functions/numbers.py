"""Strict number parsing for text fields.

Spark's casts trim blanks and accept forms such as ``Infinity``; the record
formats here do not. Each parser first checks the exact textual form with a
regular expression and only then uses ``try_cast``, so an out-of-range value
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer: optional sign, digits only, no blanks.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent, e.g. -3, 2.5, 1.2E+02.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """32-bit signed integer, or NULL when the text is not one."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """64-bit signed integer, or NULL when the text is not one."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal number as a double, or NULL when the text is not one."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def digits_only(text: Column | str) -> Column:
    """Keep only the ASCII digits of a string."""
    return F.regexp_replace(_col(text), "[^0-9]", "")


def truncating_div(total: Column, count: Column) -> Column:
    """Integer division truncated toward zero: ``-7`` over ``2`` is ``-3``.

    Spark's ``div`` truncates toward zero, where floor division would give -4.
    """
    return F.call_function("div", total.cast("bigint"), count.cast("bigint"))
