"""Benchmark passages inside training documents, also when reworded.

Latent semantic retrieval: a randomised SVD of the TF-IDF vectors of the whole
benchmark, computed in tasks, gives a latent space of few dimensions. Every window
of every document is projected into it, and windows near a passage are compared with
that passage: first by the cosine of their full vectors, then word by word. A leak
needs a long common subsequence, and unless that is nearly the whole passage, also
the passage's answer. Long passages are searched by their parts and compared as a
whole; a short one must occur word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import distinct, ranges, slices
from strata.llm.packing import documents_to_encode
from strata.llm.shingles import words
from strata.session import scratch_folder

COUNTERS = 1 << 16  # document frequencies are kept by word hash; words may share a counter
RANK = 128  # dimensions of the latent space
SPARE = 10  # further directions that the SVD follows, so that those kept are accurate
PASSES = 2  # times that the SVD reads the benchmark
BLOCK_BYTES = 1 << 23  # text of passages that a task searches for at once
PART = 64  # words of a passage that are searched as one, at most
SHORT = 12  # words below which a passage must occur word for word; a window holds it whole
STEP = 16  # words between the starts of two windows; a window has two steps
BLOCKS = 256  # windows projected at once
NEAR = 0.22  # cosine estimated in the latent space from which full vectors are compared
CLOSE = 0.35  # cosine from which a window is compared word by word
SIMILAR, SURE = 0.6, 0.85  # share of a passage's words in common, in order
ANSWER = 0.5  # share of the answer's words that must be among them


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each counter over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(COUNTERS, np.int64), 0
        for batch in slices(batches, "text"):
            hashes, offsets = words(batch["text"], signs=False)
            which = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            total += np.bincount(distinct(which * COUNTERS + _counter(hashes)) % COUNTERS,
                                 minlength=COUNTERS)
            n += len(batch)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(np.append(used, COUNTERS)),
                               "n": pa.array(np.append(total[used], n))})

    rows = (docs.mapInArrow(count, "counter long, n long").groupBy("counter")
            .agg(F.sum("n").alias("n")).toArrow())  # at most COUNTERS + 1 rows
    counts = np.zeros(COUNTERS + 1)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, first word and end of each part of passages of so many words."""
    count = np.maximum(1, -(-sizes // PART))
    item = np.repeat(np.arange(len(sizes)), count)
    place = ranges(np.zeros(len(sizes), np.int64), count)
    return item, sizes[item] * place // count[item], sizes[item] * (place + 1) // count[item]


def _unit_vectors(terms: np.ndarray, sizes: np.ndarray, weights: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF vectors of length one of parts with so many of the ``terms`` each.

    Returns part, term and value of every entry, and the vectors' former lengths.
    """
    keys, count = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(weights) + terms,
                            return_counts=True)
    part, term = keys // len(weights), keys % len(weights)
    value = count * weights[term].astype(np.float64)
    norms = np.sqrt(np.bincount(part, value ** 2, len(sizes)))
    return part, term, value / np.maximum(norms, 1e-9)[part], norms


def latent_space(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Randomised SVD of all passages: the main directions among the counters, a column each.

    Tasks multiply their own passages; the driver only holds the sums, which
    have COUNTERS rows however large the benchmark is.
    """
    spark = passages.sparkSession
    basis = np.random.default_rng(5).standard_normal((COUNTERS, RANK + SPARE)).astype(np.float32)
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((COUNTERS, RANK + SPARE), np.float32)
            for batch in slices(batches, "text"):
                hashes, offsets = words(batch["text"], signs=False)
                _, starts, ends = _parts(np.diff(offsets))
                part, term, value, _ = _unit_vectors(_counter(hashes), ends - starts, weights)
                value = value.astype(np.float32)[:, None]
                rows = np.zeros((len(starts), RANK + SPARE), np.float32)
                np.add.at(rows, part, value * shared.value[term])
                np.add.at(total, term, value * rows[part])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch({"range": pa.array(used >> 10), "counter": pa.array(used),
                                   "row": pa.array([x.tobytes() for x in total[used]],
                                                   pa.binary())})

        def add(table: pa.Table) -> pa.Table:
            used, at = np.unique(table["counter"].to_numpy(), return_inverse=True)
            total = np.zeros((len(used), RANK + SPARE), np.float32)
            np.add.at(total, at, _matrix(table))
            return pa.table({"counter": pa.array(used), "row": pa.array(
                [x.tobytes() for x in total], pa.binary())})

        sums = (passages.mapInArrow(multiply, "range long, counter long, row binary")
                .groupBy("range").applyInArrow(add, "counter long, row binary").toArrow())
        shared.unpersist()
        used, product = sums["counter"].to_numpy(), _matrix(sums)
        last = basis[used]
        axes = np.linalg.qr(product)[0]
        basis = np.zeros((COUNTERS, RANK + SPARE), np.float32)
        basis[used, :axes.shape[1]] = axes  # fewer where few words are used
    # ``last`` spans the space; its main directions are those of the small matrix within it.
    values, turn = np.linalg.eigh((last.T @ product).astype(np.float64))
    kept = [i for i in np.argsort(-values)[:RANK] if values[i] > 1e-5 * values.max()]
    space = np.zeros((COUNTERS, len(kept)), np.float32)
    space[used] = last @ turn[:, kept]
    return space


def _matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(
        -1, RANK + SPARE)


class Passages:
    """Some benchmark passages with the latent vectors of their parts."""

    def __init__(self, items: list[tuple[int, str, str]], weights: np.ndarray, space: np.ndarray):
        self.ids = [item for item, _, _ in items]
        self.weights = weights
        hashes, offsets = words(pa.array([text for _, text, _ in items], pa.string()), False)
        self.words = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        answers, ends = words(pa.array([answer for _, _, answer in items], pa.string()), False)
        self.answers = [set(answers[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
        self.vocabulary = np.unique(hashes)
        item, starts, stops = _parts(np.diff(offsets))
        self.parts = list(zip(item.tolist(), starts.tolist(), stops.tolist()))
        # Weighted vectors of the words; the last row stands for words the passages lack.
        weight = np.append(weights[_counter(self.vocabulary)], np.float32(0))
        self.vectors = np.append(space[_counter(self.vocabulary)],
                                 np.zeros((1, space.shape[1]), np.float32), axis=0)
        part, term, value, norms = _unit_vectors(
            np.searchsorted(self.vocabulary, hashes), stops - starts, weight)
        self.entries, self.values = part * len(weight) + term, value * weight[term]
        latent = np.zeros((len(starts), space.shape[1]), np.float32)
        for a in range(0, len(part), 1 << 16):
            some = slice(a, a + (1 << 16))
            np.add.at(latent, part[some],
                      value[some, None].astype(np.float32) * self.vectors[term[some]])
        # The space holds only a share of each passage; products are scaled to make up for it.
        self.latent = latent / np.maximum((latent ** 2).sum(axis=1), 1e-9)[:, None]
        self.vectors *= weight[:, None]
        # A window that holds a short passage reaches the passage's own length along it.
        self.short = np.flatnonzero(np.diff(offsets)[item] < SHORT)
        self.whole = np.full(len(norms), np.inf)
        self.whole[self.short] = norms[self.short] * 0.999
        self.least = min((float((weights[_counter(found)].astype(np.float64) ** 2).sum())
                          for found in self.words if len(found) < SHORT), default=np.inf) * 0.999

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, part and cosine of windows of the given texts that are close to a part.

        Pairs are found in the latent space and confirmed on full vectors. The
        cosine can't exceed the share of a window's weight that lies in words of
        the passages, so only windows with enough of it are projected. A window
        that may hold a short passage counts as close whatever else it has.
        """
        blocks = -(-np.diff(offsets) // STEP)
        starts = ranges(np.zeros(len(blocks), np.int64), blocks) * STEP + \
            np.repeat(offsets[:-1], blocks)
        if not len(starts) or not len(self.vocabulary):
            return starts[:0], starts[:0], np.zeros(0)
        stops = np.repeat(offsets[1:], blocks)
        ends = np.minimum(starts + 2 * STEP, stops)
        weight = self.weights[_counter(hashes)].astype(np.float64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        at[self.vocabulary[at] != hashes] = len(self.vocabulary)
        energy = np.append(0, np.cumsum(weight ** 2))
        inside = np.append(0, np.cumsum(np.where(at < len(self.vocabulary), weight, 0) ** 2))
        norm, own = energy[ends] - energy[starts], inside[ends] - inside[starts]
        likely = ((own > 0) & (own >= CLOSE ** 2 * norm)) | (own >= self.least)
        out = []
        for a in range(0, len(starts), BLOCKS):
            part = np.flatnonzero(likely[a:a + BLOCKS])
            if len(part):
                # A window is its own step and the next one, unless its text ends before that.
                steps = self._steps(at, starts[a:a + BLOCKS + 1], stops[a:a + BLOCKS + 1])
                both = starts[a + part] + STEP < stops[a + part]
                sums = steps[part]
                sums[both] += steps[part[both] + 1]
                along = sums @ self.latent.T
                length = np.sqrt(np.maximum(norm[a + part], 1e-9))
                near = (NEAR * length[:, None]).astype(np.float32)
                hits = along >= near
                hits[:, self.short] |= along[:, self.short] >= self.whole[self.short] - near
                window, item = np.nonzero(hits)
                first = starts[a + part[window]]
                exact = self._along(at, first, ends[a + part[window]], item)
                cosine = exact / length[window]
                close = (cosine >= CLOSE) | (exact >= self.whole[item])
                out.append((first[close], item[close], cosine[close]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (starts[:0],) * 3

    def _along(self, at: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               parts: np.ndarray) -> np.ndarray:
        """Length of each window's full vector along that of a part."""
        total = np.zeros(len(starts))
        for place in range(2 * STEP):
            word = at[np.minimum(starts + place, len(at) - 1)]
            key = parts * len(self.vectors) + word
            entry = np.minimum(np.searchsorted(self.entries, key), len(self.entries) - 1)
            total += np.where((self.entries[entry] == key) & (starts + place < ends),
                              self.values[entry], 0)
        return total

    def _steps(self, at: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Sum of the word vectors of each step; few steps at once, so that they stay in cache."""
        total = np.zeros((len(starts), self.vectors.shape[1]), np.float32)
        for place in range(STEP):
            word = at[np.minimum(starts + place, len(at) - 1)]
            word[starts + place >= stops] = len(self.vocabulary)
            total += self.vectors[word]
        return total

    def common(self, item: int, text: np.ndarray) -> tuple[float, bool]:
        """Longest common subsequence as a share of the passage, and whether it has the answer."""
        passage, place = self.words[item], {}
        if len(passage) < SHORT:
            runs = np.lib.stride_tricks.sliding_window_view(text, min(len(passage), len(text)))
            found = len(text) >= len(passage) and bool((runs == passage).all(axis=1).any())
            return float(found), found
        for i, word in enumerate(passage.tolist()):
            place[word] = place.get(word, 0) | 1 << i
        full = state = (1 << len(passage)) - 1
        for word in text.tolist():  # bit-parallel: a zero bit is a match that adds to the length
            match = state & place.get(word, 0)
            state = ((state + match) | (state - match)) & full
        share = (len(passage) - state.bit_count()) / max(1, len(passage))
        answer = self.answers[item]
        return share, len(answer & set(text.tolist())) >= ANSWER * len(answer)


def last_sentence(text: str) -> str:
    """What follows the last end of a sentence or line within a text."""
    ends = [i for i, letter in enumerate(text.rstrip()[:-1]) if letter in ".?!\n"]
    return text[ends[-1] + 1:] if ends else text


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark passage: ``doc_id``, ``item_id``, ``common``, ``cosine``.

    ``common`` is the share of the passage's words found in order. Needs
    ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark; its
    answers are in the column ``answer``, or else the last sentence counts as
    one. Null and blank texts match nothing; repeated items are reported each.
    A large benchmark is searched in blocks, so that tasks and driver hold one
    block at a time; each block reads the documents once.
    """
    docs, spark = documents_to_encode(docs), docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text", answer.cast("string")
                                 .alias("answer")).where("text rlike '[^\\\\s]'")
    columns = "doc_id long, item_id long, common double, cosine double"
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0]
    if not size:
        return spark.createDataFrame([], columns)
    weights, folder = word_weights(docs), scratch_folder(spark, "leaks")
    space, blocks = latent_space(benchmark, weights), 1 + size // BLOCK_BYTES
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(item, text, last_sentence(text) if answer is None else answer)
                 for item, text, answer in items.collect()]  # about BLOCK_BYTES
        shared = spark.sparkContext.broadcast(Passages(items, weights, space))
        docs.mapInArrow(_search(shared), columns).write.parquet(f"{folder}/{block}")
        shared.unpersist()
    return spark.read.schema(columns).parquet(*(f"{folder}/{block}" for block in range(blocks)))


def _search(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that compares documents with the shared passages."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = words(batch["text"], signs=False)
            yield compare(shared.value, batch["doc_id"].to_pylist(), hashes, offsets)

    def compare(passages: Passages, ids: list[int], hashes: np.ndarray,
                offsets: np.ndarray) -> pa.RecordBatch:
        best = {}
        starts, found, cosines = passages.candidates(hashes, offsets)
        which = np.searchsorted(offsets, starts, "right") - 1
        for start, part, cosine, doc in zip(starts.tolist(), found.tolist(), cosines.tolist(),
                                            which.tolist()):
            item, first, end = passages.parts[part]
            size = len(passages.words[item])
            if end - first < size and (doc, item) in best:
                continue  # another part has led to the passage
            before = max(end * 5 // 4, STEP)
            after = max((size - first) * 5 // 4, STEP)
            text = hashes[max(offsets[doc], start + STEP - before):
                          min(offsets[doc + 1], start + STEP + after)]
            common, answered = passages.common(item, text)
            if common >= SURE or (common >= SIMILAR and answered):
                best[doc, item] = max(best.get((doc, item), (0, 0)), (common, cosine))
        rows = [(ids[doc], passages.ids[item], *value) for (doc, item), value in best.items()]
        return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
            names=["doc_id", "item_id", "common", "cosine"])

    return search
