"""Join operators: lookups, surrogate-key swaps and orphan detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_surrogate_keys(fact: DataFrame,
                          dims: Sequence[tuple[DataFrame, Column, Column, Sequence[str]]]
                          ) -> DataFrame:
    """Attach dimension surrogate keys (and any other dimension columns) to
    fact rows by their natural keys.

    ``dims`` holds (dimension, fact natural-key expression, dimension
    natural-key expression, dimension columns to attach).  Joins are left
    outer: an unmatched row stays once with nulls, several matching dimension
    rows multiply it.  Each dimension side is projected to the key and the
    attached columns; adaptive execution chooses the join from their actual
    size and splits a hot key.
    """
    out = fact
    for i, (dim, fact_key, dim_key, cols) in enumerate(dims):
        key = f"__natural{i}"
        side = dim.select(dim_key.alias(key), *cols)
        out = out.join(side, fact_key == F.col(key), "left").drop(key)
    return out


def find_orphans(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Fact rows that miss any of the given dimensions.

    ``dims`` holds (dimension, fact key column, dimension key column).  A row
    is an orphan when any of its keys is unknown, an OR of tests (chained anti
    joins would compute AND).  Only distinct keys are joined to the whole fact;
    the dimensions' columns are then attached to the orphans, with their key
    columns renamed with a ``dim_`` prefix.
    """
    out, missing = fact, F.lit(False)
    for i, (dim, fact_key, dim_key) in enumerate(dims):
        known = dim.select(F.col(dim_key).alias(f"__key{i}")).distinct()
        out = out.join(known, F.col(fact_key) == F.col(f"__key{i}"), "left")
        missing = missing | F.col(f"__key{i}").isNull()
    out = out.filter(missing).select(*fact.columns)
    for dim, fact_key, dim_key in dims:
        side = dim.withColumnRenamed(dim_key, f"dim_{dim_key}")
        out = out.join(side, F.col(fact_key) == F.col(f"dim_{dim_key}"), "left")
    return out
