"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such sketches estimate resemblance, containment and the number of distinct
shingles, and the sketch of a union comes from the sketches of its parts.
Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
WIDTH = 5  # words in a shingle
BLANKS = "\t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending.

    Words are split at ASCII white space. A text of fewer than five words is
    one shingle; a null, empty or blank text has an empty sketch.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    words = F.transform(F.filter(F.split(spaced, " "), lambda word: word != ""),
                        lambda word: F.xxhash64(word))

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - WIDTH, F.lit(0))
        found = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(hashes, i + place) for place in range(WIDTH))))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(found)

    return F.slice(F.sort_array(F.array_distinct(_let(words, shingles))), 1, size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two shingle sets, 0 to 1; exact for small sets."""
    union = F.slice(F.sort_array(F.array_union(one, other)), 1, size)
    both = _let(union, lambda least: F.size(F.array_intersect(
        F.array_intersect(one, other), least)) / F.size(least))
    return F.when(one == other, 1.0).otherwise(both)


def distinct_shingles(sketched: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    share = (F.element_at(sketched, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise(
        (size - 1) / share)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has."""
    union = F.slice(F.sort_array(F.array_union(one, other)), 1, size)
    shared = resemblance(one, other, size) * distinct_shingles(union, size)
    return F.when(F.size(one) > 0, F.least(F.lit(1.0), shared / distinct_shingles(one, size)))


def merge_sketches(parts: DataFrame, by: str, column: str, size: int = SIZE) -> DataFrame:
    """One sketch of the union of all parts with the same ``by``; groups may be of any size."""
    hashes = parts.select(by, F.explode(column).alias("hash")).distinct()
    least = Window.partitionBy(by).orderBy("hash")
    return (hashes.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= size)
            .groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias(column)))


def to_text(sketched: Column) -> Column:
    """A sketch as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(sketched, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Each document with the given columns of the next one in ``doc_id`` order, as ``next``.

    The last document is followed by the first. Documents are dealt to about
    ``buckets`` ranges of ids; the first document of each range is also sent to
    the range before it, so no range needs the whole order.
    """
    ids = docs.select("doc_id")
    steps = min(buckets, 64)  # ranges of about equal size; each is cut evenly into smaller ones
    bounds = sorted({int(x) for x in ids.approxQuantile(
        "doc_id", [i / steps for i in range(steps)], 0.002)}) or [0]
    top = ids.agg(F.max("doc_id")).first()[0] or 0
    parts = -(-buckets // steps)

    def place(low: int, high: int) -> Column:
        if high - low > 1:
            middle = (low + high) // 2
            return F.when(F.col("doc_id") < bounds[middle], place(low, middle)).otherwise(
                place(middle, high))
        end = bounds[high] if high < len(bounds) else max(top, bounds[low]) + 1
        inner = F.floor((F.col("doc_id") - bounds[low]) / (end - bounds[low]) * parts)
        return low * parts + F.greatest(F.lit(0), F.least(inner, F.lit(parts - 1)))

    bucket = place(0, len(bounds)).cast("int")
    firsts = ids.groupBy(bucket.alias("bucket")).agg(F.min("doc_id").alias("doc_id")) \
        .orderBy("bucket").collect()  # a row for each bucket
    guests = [(row["doc_id"], firsts[i - 1]["bucket"]) for i, row in enumerate(firsts)]
    guests = docs.sparkSession.createDataFrame(guests, "doc_id long, before int")
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest"))
    order = Window.partitionBy("at.bucket").orderBy("at.guest", "doc_id")
    return (docs.join(F.broadcast(guests), "doc_id", "left")
            .withColumn("at", F.explode(F.when(F.col("before").isNull(), F.array(own))
                                        .otherwise(F.array(own, guest))))
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where("not at.guest").drop("before", "at"))
