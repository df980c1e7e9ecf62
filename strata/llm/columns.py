"""UTF-8 text columns as numpy arrays, for code that works inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
_kept: dict[tuple, Any] = {}


def _stage() -> int | None:
    return TaskContext.get().stageId() if TaskContext.get() else None


def kept_in_stage(name: str, make: Callable[[], Any]) -> Any:
    """What all tasks of a stage need, made once in each worker and dropped by the next stage."""
    key = _stage(), name
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def release_memory() -> None:
    """Give back to the system what this worker took and no longer needs.

    Workers are used again by later stages, whose memory it would add to.
    """
    for key in [key for key in _kept if key[0] != _stage()]:
        del _kept[key]
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the n + 1 offsets of its values; null counts
    as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(offsets) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text column holds about ``size`` bytes at most (one text at least).

    What a batch took goes back to the system with the next one.
    """
    release_memory()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        release_memory()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``arange(start, start + length)`` for each pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; sorting is many times faster than ``np.unique`` here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
