"""Removing passages that already occurred in an earlier document, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller ``doc_id``. Sorting every suffix of a corpus would move
many times its size, so the suffixes to sort are found first:

1. Every string of ``length`` bytes selects the 16-byte gram in it that has the
   smallest hash. Equal strings select equal grams, and about one position in
   eighteen is selected. Grams found in one document only end here.
2. The strings that selected a shared gram lie side by side, so they are cut from
   their text as one piece. Pieces are brought together by gram, and their
   suffixes are sorted deep-shallow.
3. Equal neighbours in that order are the repeated strings; the spans they
   cover are cut from their documents.

Each gram, piece and span is a row of its own, so their number grows as the texts
do. Exact copies of a document are settled beforehand by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import ranges, release_memory, slices, utf8
from strata.llm.packing import documents_to_encode
from strata.llm.shingles import prefix_hashes, span_hashes
from strata.llm.suffix_sort import sort_suffixes
from strata.session import scratch_folder

GRAM = 16
BUCKET_BYTES = 12 << 20  # text whose grams meet in one task, on average
SORTS = 12  # as many groups to sort for each of those, as one gram brings up to 35 suffixes
HASH_BITS = 48  # of a gram; a false match costs time only, as strings are compared later


def selected_grams(data: np.ndarray, offsets: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The grams that the strings of ``length`` bytes select, and which strings do.

    ``data`` holds texts one after the other, with n + 1 ``offsets``; strings
    do not cross them. Of equal hashes in a string the leftmost is selected.
    Returns each gram's position and hash, where the first string that selects
    it starts, and how many do; they start at consecutive bytes.
    """
    if len(data) < length:
        return tuple(np.zeros((4, 0), np.int64))
    starts = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(prefix_hashes(data), starts, starts + GRAM)
    least, at = (hashes >> np.uint64(32)).astype(np.uint32), starts.astype(np.int32)
    span, window = 1, length - GRAM + 1
    while span < window:  # minima of ever longer windows
        step = min(span, window - span)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    inside = np.zeros(len(at) + 1, np.int8)
    lengths = np.diff(offsets)
    long = lengths >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    strings = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    at = at[strings].astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
    return at[new], _short(hashes[at[new]]), strings[new], np.diff(np.append(new, len(at)))


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _shared_grams(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The grams that two documents or more have: one row for each place.

    ``first`` is where the first string that selects the gram starts, ``strings``
    how many do, and ``shift`` how far behind ``first`` the gram is.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch["text"])
            at, grams, first, strings = selected_grams(data, offsets, length)
            which = np.searchsorted(offsets, at, "right") - 1
            yield pa.record_batch({
                "gram": pa.array(grams), "doc_id": pa.array(batch["doc_id"].to_numpy()[which]),
                "first": pa.array((first - offsets[which]).astype(np.int32)),
                "shift": pa.array((at - first).astype(np.int32)),
                "strings": pa.array(strings.astype(np.int32))})

    def share(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before this one took
        grams, docs = table["gram"].to_numpy(), table["doc_id"].to_numpy()
        order = np.argsort(grams)
        grams, docs = grams[order], docs[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        shared = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)
        order = order[np.repeat(shared, np.diff(np.append(first, len(docs))))]
        return pa.table({c: table[c].to_numpy()[order]
                         for c in ("doc_id", "first", "shift", "strings")})

    places = "doc_id long, first int, shift int, strings int"
    return (docs.mapInArrow(select, "gram long, " + places)
            .groupBy(F.pmod("gram", F.lit(buckets))).applyInArrow(share, places))


def _by_document(rows: DataFrame, parts: int) -> DataFrame:
    """One row per document with all its numbers, as 32-bit integers."""
    names = [c for c in rows.columns if c != "doc_id"]

    def gather(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before this one took
        docs = table["doc_id"].to_numpy()
        order = np.argsort(docs, kind="stable")
        numbers = np.stack([table[c].to_numpy()[order] for c in names], 1)
        first = np.flatnonzero(np.append(True, np.diff(docs[order]) != 0))
        return pa.table({"doc_id": docs[order][first], "places": pa.array(
            [numbers[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(docs)))],
            pa.binary())})

    return (rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
            .applyInArrow(gather, "doc_id long, places binary"))


def _pieces(docs: DataFrame, grams: DataFrame, length: int) -> DataFrame:
    """The bytes of the strings that selected each shared gram."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch["text"])
            lists = batch["places"].to_pylist()
            first, shift, strings = np.frombuffer(b"".join(lists), np.int32).reshape(
                -1, 3).astype(np.int64).T
            which = np.repeat(np.arange(len(lists)), [len(x) // 12 for x in lists])
            starts, lengths = first + offsets[which], strings + length - 1
            at = starts + shift
            ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
            yield pa.record_batch({
                "gram": pa.array(_short(span_hashes(prefix_hashes(data), at, at + GRAM))),
                "doc_id": pa.array(batch["doc_id"].to_numpy()[which]),
                "first": pa.array(first.astype(np.int32)),
                "piece": pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(ends), pa.py_buffer(data[ranges(starts, lengths)])])})

    return docs.join(grams, "doc_id").select("doc_id", "text", "places").mapInArrow(
        cut, "gram long, doc_id long, first int, piece binary")


def repeated_spans(text: np.ndarray, lengths: np.ndarray, docs: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by strings that also start in a smaller document.

    ``text`` holds pieces of so many ``lengths`` (``length`` at least) that
    belong to ``docs``. Returns piece number, start and end within the piece.
    """
    strings = lengths - length + 1
    piece = np.repeat(np.arange(len(lengths)), strings)
    shift = ranges(np.zeros(len(lengths), np.int64), strings)
    order, new = sort_suffixes(text, (np.cumsum(lengths) - lengths)[piece] + shift, length)
    first = np.flatnonzero(new)
    owner = docs[piece]
    least = np.minimum.reduceat(owner[order], first)
    repeated = np.zeros(len(order), bool)
    repeated[order] = owner[order] > np.repeat(least, np.diff(np.append(first, len(order))))
    follows = np.append(False, repeated[:-1]) & (shift > 0)  # the string one byte before it
    begins = np.flatnonzero(repeated & ~follows)
    goes_on = np.append(repeated[1:], False) & np.append(shift[1:] > 0, False)
    ends = np.flatnonzero(repeated & ~goes_on)
    return piece[begins], shift[begins], shift[ends] + length


def _sorted_spans(pieces: DataFrame, length: int, buckets: int) -> DataFrame:
    """The spans of each document that strings of smaller ones cover."""
    def sort(table: pa.Table) -> pa.Table:
        release_memory()  # what the group before this one took
        docs, places = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
        text, offsets = utf8(table["piece"].combine_chunks())
        lengths = np.diff(offsets)
        # Equal pieces are sorted once, for the smallest document that has them.
        starts = np.cumsum(lengths) - lengths
        hashes = span_hashes(prefix_hashes(text), starts, starts + lengths)
        order = np.lexsort((docs, lengths, hashes))
        new = np.append(True, (hashes[order][1:] != hashes[order][:-1])
                        | (lengths[order][1:] != lengths[order][:-1]))
        kept = order[new]
        piece = np.empty(len(docs), np.int64)
        piece[order] = np.cumsum(new) - 1
        copies = np.flatnonzero(docs > docs[kept][piece])
        which, begin, end = repeated_spans(text[ranges(starts[kept], lengths[kept])],
                                           lengths[kept], docs[kept], length)
        # Other pieces of the same smallest document have the same repeated spans.
        same = np.flatnonzero(docs == docs[kept][piece])
        same = same[np.argsort(piece[same], kind="stable")]
        count = np.bincount(piece[same], minlength=len(kept))
        again = same[ranges((np.cumsum(count) - count)[which], count[which])]
        begin, end = np.repeat(begin, count[which]), np.repeat(end, count[which])
        return pa.table({
            "doc_id": np.append(docs[copies], docs[again]),
            "start": np.append(places[copies], places[again] + begin).astype(np.int32),
            "end": np.append(places[copies] + lengths[copies],
                             places[again] + end).astype(np.int32)})

    return (pieces.groupBy(F.pmod("gram", F.lit(buckets)))
            .applyInArrow(sort, "doc_id long, start int, end int"))


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) in ascending order, with touching and overlapping ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    first = np.append(True, spans[1:, 0] > reach[:-1])[:len(spans)]
    last = np.append(first[1:], True)[:len(spans)]
    return np.stack([spans[first, 0], reach[last]], 1)


def whole_characters(text: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Spans without the characters that they hold only a part of."""
    inner = np.append((text & 0xC0) == 0x80, False)  # bytes within a character
    return np.array([[start, end] for start, end in (
        (start + int(np.argmin(inner[start:start + 4])),
         end - int(np.argmin(inner[max(0, end - 3):end + 1][::-1]))) for start, end in spans)
        if start < end], np.int64).reshape(-1, 2)


def without_repeated_passages(docs: DataFrame, length: int = 50, carry: tuple[str, ...] = (),
                              split_characters: bool = True) -> DataFrame:
    """Cut passages that occurred before: one row per document.

    Columns: ``doc_id``, ``kept`` (the remaining bytes, in order), ``n_bytes``,
    ``n_removed`` and ``n_spans``, then the columns named by ``carry``. Without
    ``split_characters``, a character stays whole if any byte of it stays, so
    ``kept`` is text. Needs ``doc_id`` (unique, not null) and ``text`` (null
    counts as empty); texts shorter than ``length`` bytes stay whole.
    """
    every, docs, spark = docs, documents_to_encode(docs), docs.sparkSession
    folder = scratch_folder(spark, "passages")
    (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                 F.sha2("text", 256).alias("content"))
     .write.parquet(f"{folder}/contents"))
    contents = spark.read.parquet(f"{folder}/contents")
    total = contents.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    copies = contents.join(contents.groupBy("content").agg(F.min("doc_id").alias("first")),
                           "content").where("doc_id > first and n_bytes >= " + str(length))
    _by_document(_shared_grams(docs, length, buckets), buckets).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams").join(
        copies.select("doc_id"), "doc_id", "left_anti")
    _by_document(_sorted_spans(_pieces(docs, grams, length), length, SORTS * buckets), buckets) \
        .write.parquet(f"{folder}/spans")
    copies = copies.select("doc_id", F.lit(True).alias("copy"))
    spans = (spark.read.parquet(f"{folder}/spans")
             .withColumnRenamed("places", "spans").join(copies, "doc_id", "full_outer"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch["text"])
            kept, removed, counts = [], [], []
            for i, (spans, copy) in enumerate(zip(batch["spans"].to_pylist(),
                                                  batch["copy"].to_pylist())):
                text = data[offsets[i]:offsets[i + 1]]
                found = np.frombuffer(spans or b"", np.int32).reshape(-1, 2)
                found = np.array([[0, len(text)]]) if copy else joined_spans(found)
                if not split_characters:
                    found = whole_characters(text, found)
                edges = np.concatenate([[0], found.ravel(), [len(text)]]).tolist()
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                counts.append(len(found))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(counts, pa.int64()), **{c: batch[c] for c in carry}})

    whole = every.select(F.col("doc_id").cast("long"), "text", *carry)
    types = "".join(f", `{field.name}` {field.dataType.simpleString()}"
                    for field in every.select(*carry).schema)
    return whole.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long" + types)
