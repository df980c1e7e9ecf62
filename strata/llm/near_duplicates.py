"""Near-duplicate documents: minhash tables from combined tuples, exact confirmation.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75. Candidates come from tensored banding: of
two collections of 16 minhash tuples each, every pair of one tuple from either
side forms the key of a table. That gives 256 tables of six minhashes from 96
minhash functions instead of 1,536. A pair at the threshold shares a table
with probability 0.9996.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import slices
from strata.llm.components import connected_components
from strata.llm.packing import documents_to_encode
from strata.llm.shingles import mix, shingle_sets
from strata.session import scratch_folder

SIMILAR = 75  # percent of the union that the intersection must reach
SIDE, ROWS = 16, 3  # tuples in either collection, minhashes in a tuple
#: A pair is checked exactly if this share of its minhashes agree. That is more than five
#: standard deviations below the threshold, so next to no link is lost here.
LIKELY = 0.5
CHUNK = 1000  # documents of either side that a task compares with each other at once

_MULTIPLY = np.random.default_rng(11).integers(1, 1 << 63, 2 * SIDE * ROWS, np.uint64) | \
    np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch["text"])
        counts = np.array([len(found) for found in sets])
        signed = np.zeros((len(sets), len(_MULTIPLY)), np.uint32)
        if counts.any():
            full, joined = counts > 0, np.concatenate(sets)
            starts = np.append(0, np.cumsum(counts[full]))[:-1]
            for i, a in enumerate(_MULTIPLY):
                signed[full, i] = np.minimum.reduceat(joined * a, starts) >> np.uint64(32)
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(counts, pa.int64()),
            "set_a": pa.array([x.sum(dtype=np.uint64).view(np.int64) for x in sets], pa.int64()),
            "set_b": pa.array([mix(x).sum(dtype=np.uint64).view(np.int64) for x in sets],
                              pa.int64()),
            "signature": pa.array([x.tobytes() for x in signed], pa.binary()),
            "tuples": pa.array(list(_tuples(signed)), pa.list_(pa.int64()))})


def _tuples(signatures: np.ndarray) -> np.ndarray:
    """One hash for each tuple of each signature; the tuple's place is part of the hash."""
    total = np.arange(2 * SIDE, dtype=np.uint64)
    for part in np.moveaxis(signatures.reshape(-1, 2 * SIDE, ROWS).astype(np.uint64), 2, 0):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
    return total.view(np.int64)


def _table_keys(distinct: DataFrame) -> DataFrame:
    """Rows (key, doc_id) for each table in which a document may meet another.

    A tuple that no other document has cannot be part of a shared key, so those
    are left out before tuples are combined; most documents end there.
    """
    each = distinct.select("doc_id", F.posexplode("tuples").alias("place", "tuple"))
    shared = each.groupBy("tuple").agg(F.count("*").alias("n")).where("n > 1").select("tuple")
    sides = each.join(shared, "tuple", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("place") < SIDE, F.col("tuple"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= SIDE, F.col("tuple"))).alias("right"))
    return (sides.select("doc_id", F.explode("left").alias("one"), "right")
            .select("doc_id", "one", F.explode("right").alias("other"))
            .select(F.xxhash64("one", "other").alias("key"), "doc_id"))


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets overlap enough."""
    if len(one) > len(other):
        one, other = other, one
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    both = int((other[at] == one).sum())
    return 100 * both >= SIMILAR * (len(one) + len(other) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair))
                    for pair in zip(batch["one"], batch["other"])]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"))


def _further_links(stars: DataFrame, distinct: DataFrame, sets: DataFrame,
                   components: DataFrame) -> DataFrame:
    """Links between components among the documents that were compared with the same one.

    Any two documents of a table's bucket were compared with its smallest one,
    so they meet here. Large groups are compared in blocks of ``CHUNK`` members,
    so no task holds a whole group.
    """
    members = (stars.select("a", F.col("b").alias("doc_id"))
               .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    groups = (members.groupBy("a").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                       F.max("component").alias("high"))
              .where("low < high")
              .select("a", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    block = ["a", "low", "high"]
    return (members.join(groups, "a")
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .join(distinct.select("doc_id", "signature"), "doc_id").join(sets, "doc_id")
            .select("a", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "doc_id", "component", "signature",
                    "hashes")
            .repartition(*block).sortWithinPartitions(*block)
            .mapInPandas(_linked_in_blocks, "a long, b long"))


def _linked_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the members of each block; blocks are sorted and may span batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        block = batch[["a", "low", "high"]].to_numpy()
        start = np.append(0, np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1)
        for begin, end in zip(start[:-1], start[1:]):
            yield _linked(batch[begin:end])
        rest = batch[start[-1]:].reset_index(drop=True)
    if rest is not None:
        yield _linked(rest)


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the components of a block; none within a component."""
    doc, part = rows["doc_id"].to_numpy(), rows["component"].to_numpy().copy()
    signed = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), -1)
    sets = [np.frombuffer(x, np.uint64) for x in rows["hashes"]]
    size, found = np.array([len(x) for x in sets]), []
    for i in range(len(rows) - 1):
        small, large = np.minimum(size[i], size[i + 1:]), np.maximum(size[i], size[i + 1:])
        at = np.flatnonzero((part[i + 1:] != part[i]) & (100 * small >= SIMILAR * large)) + i + 1
        for j in at[(signed[at] == signed[i]).mean(axis=1) >= LIKELY]:
            if part[j] != part[i] and _similar(sets[i], sets[j]):
                found.append((doc[i], doc[j]))
                part[part == part[j]] = part[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _sets(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield pa.record_batch({"doc_id": batch["doc_id"], "hashes": pa.array(
                [x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())})

    return docs.mapInArrow(read, "doc_id long, hashes binary")


def _store(docs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Writes DataFrames below one new folder of the shared storage and reads them back."""
    folder, names = scratch_folder(docs.sparkSession, "near"), iter(range(1 << 30))

    def store(df: DataFrame) -> DataFrame:
        df.write.parquet(path := f"{folder}/{next(names)}")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return store


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: one row per document.

    Columns: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest ``doc_id`` reachable over links) and ``kept`` (whether that is
    the document itself). Needs the columns ``doc_id`` (unique, not null) and
    ``text``; a null, empty or blank text has no shingles and is linked with
    nothing. Documents with equal sets count as one until the end, and only
    documents that share a table with another one have their sets compared.
    """
    docs, store = documents_to_encode(docs), _store(docs)
    signed = store(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, "
                     "tuples array<long>"))
    equal = ["n_shingles", "set_a", "set_b"]
    classes = store(signed.select("doc_id", *equal).join(
        signed.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("class_id")),
        equal, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id")
                              .alias("class_id")))
    distinct = signed.where("n_shingles > 0").join(
        classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    keys = store(_table_keys(distinct))
    # First every document is compared with the smallest one of each table ...
    stars = store(keys.join(keys.groupBy("key").agg(F.min("doc_id").alias("a")), "key")
                  .where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct())
    sets = store(_sets(docs.join(keys.select("doc_id").distinct(), "doc_id", "left_semi")))
    links = store(_confirmed(stars, sets))
    components = connected_components(links, store)
    # ... then with the others that were, unless they are joined already.
    more = store(_further_links(stars, distinct, sets, components))
    if not more.isEmpty():
        components = connected_components(links.union(more), store)
    return (classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
