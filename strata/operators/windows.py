"""Window-style operators: newest rows per key, validity ranges, gap-free keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

from strata.functions.text import ColumnOrName, _c


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each key, every row whose ``order_col`` equals the key's
    greatest non-null value; a key whose values are all null keeps all rows.

    Ties all survive and exact copies stay copies.  Built as a grouped
    maximum joined back rather than a ranking window: the maximum is
    pre-aggregated on the map side, and the join back lets adaptive
    execution split a key that holds a large share of the rows instead of
    sorting all of them in one task.  Null keys form their own group.
    """
    newest = (df.groupBy(*keys).agg(F.max(order_col).alias("__newest"))
              .select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], "__newest"))
    cond = [df[k].eqNullSafe(newest[f"__key{i}"]) for i, k in enumerate(keys)]
    joined = df.join(newest, cond, "inner")
    keep = F.col("__newest").isNull() | (df[order_col] == F.col("__newest"))
    return joined.filter(keep).select(*[df[c] for c in df.columns])


def derive_validity_end(df: DataFrame, partition_by: Sequence[ColumnOrName],
                        order_by: Sequence[Column], start_col: str, out_col: str) -> DataFrame:
    """Type-2 history end dates: a row ends one day before the next row of its
    partition starts; the last row, or one followed by a null start, gets null."""
    w = Window.partitionBy(*[_c(p) for p in partition_by]).orderBy(*order_by)
    return df.withColumn(out_col, F.date_sub(F.lead(F.col(start_col)).over(w), 1))


def derive_validity_end_by_date(df: DataFrame, key: Column, rest: Sequence[str],
                                start_col: str, out_col: str) -> DataFrame:
    """``derive_validity_end`` ordered by start date, null first, then ``rest``, for
    keys that may hold a large share of the rows, such as a null one.

    Each start date of a key is a group of its own. Its last row is followed by the
    key's next date, found among the distinct dates only.
    """
    keyed = df.withColumn("__key", key)
    days = keyed.select("__key", F.col(start_col).alias("__day")).distinct().withColumn(
        "__next", F.lead("__day").over(Window.partitionBy("__key").orderBy(
            F.col("__day").asc_nulls_first()))).withColumnRenamed("__key", "__of")
    within = Window.partitionBy("__key", start_col).orderBy(
        *(F.col(c).asc_nulls_first() for c in rest))
    last = F.lead(F.lit(True)).over(within).isNull()
    joined = keyed.withColumn("__last", last).join(
        days, F.col("__key").eqNullSafe(F.col("__of"))
        & F.col(start_col).eqNullSafe(F.col("__day")))
    end = F.date_sub(F.when(F.col("__last"), F.col("__next")).otherwise(F.col(start_col)), 1)
    return joined.select(*df.columns, end.alias(out_col))


def count_smaller(df: DataFrame, value: str, name: str) -> DataFrame:
    """The distinct non-null values of a column, each with the number of rows below it.

    The rows are numbered in order over many tasks; a value's first number tells
    how many come before.
    """
    ordered = assign_surrogate_keys(df.select(value).where(F.col(value).isNotNull()), "__number",
                                    [F.col(value).asc()])
    return ordered.groupBy(value).agg((F.min("__number") - 1).alias(name))


def assign_surrogate_keys(df: DataFrame, key_name: str, order_by: Sequence[Column],
                          num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps or repeats, in ``order_by`` order.

    Equivalent to ``row_number()`` over a window with no partitioning, which
    Spark runs in a single task.  Instead the rows are range-partitioned on
    the ordering (plus a hash of the row, so that a run of equal values, even
    a third of the table, spreads over several partitions, and a task that
    runs again deals its rows as before), sorted within
    partitions, and materialised with a reliable checkpoint so that partition
    contents are fixed.  The row count of each partition, one number per
    partition and so bounded by the partition count, is collected; their
    running sums are each partition's offset, applied as a literal array.
    The key is offset + position in partition + 1, and reading the result
    is a plain scan of the checkpoint.  The new column comes first.

    Rows tied on the whole ordering are interchangeable only when they are
    identical, so callers should order by every output column.
    """
    checkpoint_root(df.sparkSession)
    order = list(order_by) + [F.col("__tiebreak")]
    parts = [num_partitions] if num_partitions else []  # else by size, chosen at run time
    ranged = (df.withColumn("__tiebreak", F.xxhash64(*df.columns))
              .repartitionByRange(*parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id())
              .drop("__tiebreak"))
    ranged = ranged.checkpoint(eager=True)
    sizes = dict(ranged.groupBy("__part").agg(F.count(F.lit(1))).collect())
    width = max(sizes, default=0) + 1
    offsets, total = [], 0
    for part in range(width):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                          F.col("__part") + 1)
    position = F.col("__pos") - F.shiftleft(F.col("__part").cast("long"), 33)
    return ranged.select((offset + position + 1).alias(key_name), *df.columns)
