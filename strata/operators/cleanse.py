"""Row-level cleansing operators.  All are narrow: none shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import amounts, dates, text


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Discard rows with a null business key."""
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    return df


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces; null stays null."""
    return df.withColumns({c: text.strip_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
                 default: str = text.MISSING) -> DataFrame:
    """Replace a code by its label; unknown, blank and null give ``default``."""
    return df.withColumn(col, text.decode(col, mapping, default))


def standardize_values(df: DataFrame, col: str, aliases: Mapping[str, str],
                       missing: str = text.MISSING) -> DataFrame:
    """Replace aliases by a standard value; others pass through as given."""
    return df.withColumn(col, text.standardize(col, aliases, missing))


def split_composite_key(df: DataFrame, col: str, prefix_col: str, prefix_len: int = 5,
                        sep: str = "-", joiner: str = "_") -> DataFrame:
    """Split ``XX-YY-rest`` into a category id (the first ``prefix_len``
    characters with ``sep`` turned into ``joiner``) and the rest after the
    character following the prefix."""
    return df.withColumns({
        prefix_col: F.translate(text.char_slice(col, 1, prefix_len), sep, joiner),
        col: text.char_slice(col, prefix_len + 2),
    })


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls by per-column defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Sequence[str], on_invalid: str = "error") -> DataFrame:
    """Turn ``yyyymmdd`` integers into dates (see ``int_to_date``)."""
    return df.withColumns({c: dates.int_to_date(c, on_invalid) for c in cols})


def repair_amount(df: DataFrame, amount: str, qty: str, price: str, out: str) -> DataFrame:
    """Write to ``out`` the amount, replaced by quantity x |price| when it is
    missing, not positive or inconsistent.  The inputs are left as they are,
    so ``derive_unit_price`` can still read the original amount."""
    return df.withColumn(out, amounts.repaired_amount(amount, qty, price))


def derive_unit_price(df: DataFrame, amount: str, qty: str, price: str, out: str) -> DataFrame:
    """Write to ``out`` the price, or, when it is missing or not positive, the
    original amount divided by quantity, truncated."""
    return df.withColumn(out, amounts.derived_unit_price(amount, qty, price))


def repair_sales_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and unit price together, both from the original values."""
    return df.withColumns({
        amount: amounts.repaired_amount(amount, qty, price),
        price: amounts.derived_unit_price(amount, qty, price),
    })


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading prefix, in any case, so keys of two systems match."""
    return df.withColumn(col, text.strip_prefix(col, prefix))


def strip_key_separators(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    """Remove separator characters from a key, then trim."""
    return df.withColumn(col, text.remove_chars(col, chars))


def null_future_dates(df: DataFrame, col: str, as_of: datetime) -> DataFrame:
    """Clear dates later than the run time; old dates stay."""
    limit = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumn(col, F.when(F.col(col).cast("timestamp_ntz") <= limit, F.col(col)))


def prefer_source(df: DataFrame, out: str, cols: Sequence[str],
                  missing: str = text.MISSING) -> DataFrame:
    """The first of ``cols`` that is neither null nor ``missing``, else ``missing``."""
    return df.withColumn(out, text.prefer_first(cols, missing))


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions that are still open: no end date."""
    return df.filter(F.col(end_col).isNull())


def stamp_load_time(df: DataFrame, as_of: datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(col, F.lit(as_of).cast("timestamp_ntz"))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and order columns under new names (``new: old``)."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])
