"""Token ids in Arrow files whose rows all have the same length.

The texts of a corpus, each closed by an end id, form one stream in ascending
``doc_id`` order. A part of it is an Arrow IPC file: every row holds
``length`` ids as a fixed-size list and a mask that is false only on the
padding after the part's last id. Record batches have ``BATCH_ROWS`` rows, so
row ``i`` of a memory-mapped part is found by arithmetic and read without a
copy. A second file beside each part says where its documents start.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from strata.llm.columns import slices
from strata.llm.encoding import TEXT_BYTES, encoder
from strata.llm.packing import documents_to_encode

BATCH_ROWS = 512
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """A folder given as a path or URI; ``file:/x`` is how Spark writes ``file:///x``."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


class SequenceWriter:
    """Cuts a stream of ids into rows of equal length and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, vocabulary: int, length: int):
        self.type = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        self.length, self.rest = length, np.zeros(0, self.type)
        self.schema = pa.schema([
            ("token_ids", pa.list_(pa.from_numpy_dtype(self.type), length)),
            ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.type)])
        size = BATCH_ROWS * self.length
        while len(self.rest) >= size:
            self._write(self.rest[:size], size)
            self.rest = self.rest[size:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)],
            schema=self.schema))

    def close(self) -> None:
        if real := len(self.rest):
            self._write(np.pad(self.rest, (0, -real % self.length)), real)
        self.file.close()


class SequenceFile:
    """Random access to the equal-length rows of one part."""

    def __init__(self, folder: str, part: str):
        files, root = _open(folder)
        path = f"{root}/{part}.arrow"
        source = (pa.memory_map(path) if isinstance(files, fs.LocalFileSystem)
                  else files.open_input_file(path))
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("token_ids").type.list_size
        self.documents = pa.ipc.open_file(files.open_input_file(
            f"{root}/{part}.documents.arrow")).read_all()

    def row(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file when it is local) and mask of one row."""
        batch = self.file.get_batch(i // BATCH_ROWS).slice(i % BATCH_ROWS, 1)
        return batch["token_ids"].flatten().to_numpy(), batch["mask"].flatten()

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from one position of the part's stream on, in pieces."""
        size = BATCH_ROWS * self.length
        while count > 0:
            batch, at = divmod(start, size)
            ids = self.file.get_batch(batch)["token_ids"].flatten().to_numpy()[at:at + count]
            yield ids
            start, count = start + len(ids), count - len(ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = 2048) -> DataFrame:
    """Write the corpus below ``folder`` and return its parts in stream order.

    Columns: ``part`` (file name without ending), ``n_documents``, ``n_tokens``.
    A null text counts as empty and gives the end id alone; documents with the
    same id lie side by side; an empty table gives no parts. A part appears
    under its name only when complete, so a task that runs again replaces it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, parts, tokens = f"part-{TaskContext.get().partitionId():06d}", [], 0
        files, root = _open(folder)
        hidden = f"{root}/.{part}-{uuid.uuid4().hex}"
        sink = writer = None
        for batch in slices(batches, "text", TEXT_BYTES):
            if writer is None:
                files.create_dir(root)
                sink = files.open_output_stream(hidden)
                writer = SequenceWriter(sink, encoder(tokenizer).vocabulary, length)
            ids, ends = encoder(tokenizer).encode(batch["text"], end_id)
            writer.add(ids)
            parts.append(pa.record_batch([batch["doc_id"], pa.array(tokens + ends[:-1]),
                                          pa.array(np.diff(ends))], schema=DOCUMENTS))
            tokens += len(ids)
        if writer is None:
            return
        writer.close()
        sink.close()
        with files.open_output_stream(f"{hidden}.documents") as out, \
                pa.ipc.new_file(out, DOCUMENTS) as index:
            for rows in parts:
                index.write_batch(rows)
        files.move(f"{hidden}.documents", f"{root}/{part}.documents.arrow")
        files.move(hidden, f"{root}/{part}.arrow")
        yield pa.record_batch({"part": [part], "n_documents": [sum(map(len, parts))],
                               "n_tokens": [tokens]})

    (documents_to_encode(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "part string, n_documents long, n_tokens long")
     .write.parquet(f"{folder}/parts"))
    return docs.sparkSession.read.parquet(f"{folder}/parts").orderBy("part")


def document_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back from its files: where it starts in the whole stream,
    its number of ids, and their CRC-32 as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = SequenceFile(folder, row["part"])
            for docs in file.documents.to_batches():
                sums = []
                for start, count in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist()):
                    crc = 0
                    for ids in file.tokens(start, count):
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                starts = docs["start"].to_numpy() + row["before"]
                yield pa.record_batch({"doc_id": docs["doc_id"], "start": pa.array(starts),
                                       "n_tokens": docs["n_tokens"],
                                       "ids_crc32": pa.array(sums, pa.int64())})

    parts, before = [], 0  # a row for each file, whatever the number of documents
    for row in spark.read.parquet(f"{folder}/parts").orderBy("part").toLocalIterator():
        parts.append((row["part"], before))
        before += row["n_tokens"]
    rows = spark.sparkContext.parallelize(parts, max(1, len(parts)))
    return spark.createDataFrame(rows, "part string, before long").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
