"""Dates stored as ``yyyymmdd`` integers.

The decimal text of an integer is eight characters long exactly when the
value is in [10000000, 99999999] or [-9999999, -1000000], so lengths are
tested numerically, and dates are assembled from their digits with
``make_date`` instead of formatting and parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _c

INT_DATE_FORMAT = "yyyyMMdd"


def has_eight_digits(c: ColumnOrName) -> Column:
    """True when the value's decimal text (sign included) is eight characters."""
    c = _c(c)
    return c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)


def int_date_is_blank(c: ColumnOrName) -> Column:
    """Null, 0, or not eight characters of decimal text: means "no date"."""
    c = _c(c)
    return c.isNull() | (c == 0) | ~has_eight_digits(c)


def _assembled(c: Column) -> Column:
    year = (c / 10_000).cast("int")
    month = (c / 100).cast("int") % 100
    return F.make_date(year, month, c % 100)


def _parsed_or_null(c: Column) -> Column:
    return F.try_to_date(c.cast("string"), INT_DATE_FORMAT)


def int_to_date(c: ColumnOrName, on_invalid: str = "error") -> Column:
    """Convert a ``yyyymmdd`` integer to a date.

    Null, 0 and values whose text is not eight characters long give null.
    An eight-character value that is not a calendar date (20240231,
    -1234567) fails the job by default; ``on_invalid='null'`` turns it into
    null instead.
    """
    c = _c(c)
    if on_invalid == "error":
        made = _assembled(c)
        message = F.concat(F.lit("not a yyyymmdd date: "), c.cast("string"))
        parsed = F.when(made.isNull(), F.raise_error(message)).otherwise(made)
    elif on_invalid == "null":
        parsed = _parsed_or_null(c)
    else:
        raise ValueError("on_invalid must be 'error' or 'null'")
    return F.when(int_date_is_blank(c), F.lit(None).cast("date")).otherwise(parsed)


def int_date_is_invalid(c: ColumnOrName) -> Column:
    """True for an eight-character value that is not a real calendar date."""
    c = _c(c)
    return (~int_date_is_blank(c)) & _parsed_or_null(c).isNull()


def int_date_out_of_range(c: ColumnOrName, low: int = 19000101, high: int = 20500101) -> Column:
    """True for a non-null raw date that is not positive, not eight characters
    long, or outside ``[low, high]``."""
    c = _c(c)
    return c.isNotNull() & ((c <= 0) | ~has_eight_digits(c) | (c > high) | (c < low))
