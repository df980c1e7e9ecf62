"""Data-quality rules.  Each returns the offending rows (empty means pass) or,
for profiles, the distinct values to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_padded


def duplicate_keys(df: DataFrame, keys: Sequence[str], flag_null: bool = True,
                   count_name: str = "duplicate_count", skip_null: bool = False) -> DataFrame:
    """Key values held by more than one row, with their row count.

    With ``flag_null`` a null key is reported even when it occurs once.  With
    ``skip_null`` rows with a null key are ignored.  The count is a grouped
    aggregate with map-side partial counts, so a hot key costs nothing extra.
    """
    src = df
    if skip_null:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    counted = src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if flag_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return counted.filter(bad)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns; null counts as a value."""
    return df.select(*cols).distinct()


def sorted_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with nulls first, for reports meant to be read."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def padded_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of the text columns has leading or trailing spaces."""
    cond = is_padded(cols[0])
    for c in cols[1:]:
        cond = cond | is_padded(c)
    return df.filter(cond)


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; a null predicate is not a violation."""
    return df.filter(F.coalesce(predicate, F.lit(False)))
