"""Packing documents into training windows of equal length with little padding.

A document longer than the window is first cut into full windows; the rest of
it, and every shorter document, is placed by best-fit decreasing: longest
first, each into the open window that it leaves with the least room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import ranges, slices
from strata.llm.encoding import encoder

TEXT_BYTES = 4 << 20  # text encoded at once
BLOCK_TOKENS = 4 << 20  # tokens that a task packs together; bounds its memory

PACKED = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("token_ids", pa.list_(pa.int32())),
])


class OpenWindows:
    """Segment tree over the remaining capacities 0 to ``window``.

    A leaf holds the open windows that have exactly that much room left, an
    inner node the number of open windows below it, so the tightest window
    with enough room is found in a logarithmic number of steps.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, which: int) -> None:
        self.at[room].append(which)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the open window with the least room >= need: (room, window), or None."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.at[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; a piece has 1 to ``window`` tokens."""
    windows, used = np.zeros(len(lengths), np.int64), 0
    offsets, tree = np.zeros(len(lengths), np.int64), OpenWindows(window)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, which = tree.take_tightest(length) or (window, used)
        used += which == used
        windows[i], offsets[i] = which, window - room
        if room > length:
            tree.add(room - length, which)
    return windows, offsets


def cut(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of so many tokens: document number, start and length."""
    pieces = -(-tokens // window)
    which = np.repeat(np.arange(len(tokens)), pieces)
    start = ranges(np.zeros(len(tokens), np.int64), pieces) * window
    return which, start, np.minimum(window, tokens[which] - start)


def packed_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
                   window: int) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one task; batches have the columns ``doc_id`` and ``text``."""
    sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
    block: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    held = 0
    for batch in slices(batches, "text", TEXT_BYTES):
        ids, ends = encoder(tokenizer).encode(batch["text"], end_id)
        keys = batch["doc_id"]
        block.append((keys, ids, np.diff(ends)))
        held += len(ids)
        if held >= BLOCK_TOKENS:
            packed, sequence = _pack_block(block, sequence, window)
            yield from packed
            block, held = [], 0
    if block:
        yield from _pack_block(block, sequence, window)[0]


def _pack_block(block: list, sequence: int, window: int) -> tuple[list[pa.RecordBatch], int]:
    keys = pa.concat_arrays([part[0] for part in block])
    ids = np.concatenate([part[1] for part in block]).view(np.int32)
    tokens = np.concatenate([part[2] for part in block])
    which, start, length = cut(tokens, window)
    windows, offsets = best_fit_decreasing(length, window)
    bounds = np.append(0, np.cumsum(length))  # pieces lie in the order of the ids
    out = []
    for a in range(0, len(which), 1000):
        b = min(a + 1000, len(which))
        lists = pa.ListArray.from_arrays(pa.array(bounds[a:b + 1] - bounds[a], pa.int32()),
                                         pa.array(ids[bounds[a]:bounds[b]]))
        out.append(pa.RecordBatch.from_arrays(
            [keys.take(pa.array(which[a:b])), pa.array(start[a:b]), pa.array(length[a:b]),
             pa.array(tokens[which[a:b]]), pa.array(sequence + windows[a:b]),
             pa.array(offsets[a:b]), lists], schema=PACKED))
    return out, sequence + int(windows.max(initial=-1)) + 1


def documents_to_encode(docs: DataFrame) -> DataFrame:
    """The two columns that encoding needs; other columns may have any names."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Encode documents and pack them into windows of at most ``window`` tokens.

    One row per piece: its document, where it starts there, its token ids, the
    sequence that holds it and its offset in that sequence. Every document ends
    with ``end_id``; a null or empty text is that id alone. Repeated rows are
    packed as often as they occur, and an empty table gives no rows. Each task
    packs its own documents, so nothing is shuffled; the last few sequences of
    a task may be short.
    """
    return documents_to_encode(docs).mapInArrow(
        lambda batches: packed_batches(batches, tokenizer, end_id, window),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
        "offset long, token_ids array<int>")
