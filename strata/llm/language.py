"""Language identification by compression.

Each language has a zstandard dictionary of raw text in it. A text is encoded
with every dictionary, and the language whose dictionary makes it smallest
wins; a narrow win is no answer. Only letters and word breaks are encoded,
in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import slices
from strata.llm.packing import documents_to_encode

DICTIONARY_BYTES = 110 << 10
EXCERPT_BYTES = 2000  # that one document gives to a dictionary
SAMPLE_DOCUMENTS = 120  # per language; bounds what the model is fitted on
PIECE_BYTES = 1200  # encoded at once, so that the dictionary counts throughout a text
LEVEL = 6
UNKNOWN = "und"

# Keeps the letters a-z and all bytes of other alphabets.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letters(text: str) -> bytes:
    """Lower-case words of letters, joined by single spaces; empty if there is no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Text of each language from a bounded sample of rows (doc_id, text, lang).

    Up to ``SAMPLE_DOCUMENTS`` documents per language, picked by a hash of
    their ids, most frequent language first. Rows without text or language are
    ignored.
    """
    labelled = labelled.where("text is not null and lang is not null")
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labelled.select("doc_id", "lang").withColumn("rank", F.row_number().over(ranked))
              .where(F.col("rank") <= SAMPLE_DOCUMENTS).select("doc_id"))
    texts: dict[str, list[bytes]] = {}
    for row in (labelled.join(F.broadcast(sample.distinct()), "doc_id", "left_semi")
                .select("lang", "doc_id", F.substring("text", 1, 2 * EXCERPT_BYTES).alias("text"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator()):
        texts.setdefault(row["lang"], []).append(letters(row["text"])[:EXCERPT_BYTES])
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    return {lang: b" ".join(texts[lang])[:DICTIONARY_BYTES]
            for lang in sorted(texts, key=lambda lang: (-counts[lang], lang))}


class LanguageEncoder:
    """Compares the sizes that a text has with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.encoders = {}
        for lang, text in dictionaries.items():
            if len(text) >= 8:
                data = zstandard.ZstdCompressionDict(text,
                                                     dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=LEVEL)
                self.encoders[lang] = zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=data, write_content_size=False)

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """Language, margin to the second best as a share of its size, and bytes of letters.

        The more frequent language wins a tie. Without letters, or without any
        language to choose from, the answer is ``UNKNOWN``.
        """
        data = letters(text or "")
        if not data or not self.encoders:
            return UNKNOWN, 0.0, len(data)
        pieces = [b" " + data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = {lang: sum(len(encoder.compress(piece)) for piece in pieces)
                 for lang, encoder in self.encoders.items()}
        best = min(sizes, key=sizes.get)
        second = min((size for lang, size in sizes.items() if lang != best), default=0)
        return best, 1 - sizes[best] / second if second else 1.0, len(data)


def _judged(batch: pa.RecordBatch, encoder: LanguageEncoder, narrow: float, enough: int) -> tuple:
    """Language, margin and rejection of each text. A margin counts only if there was a choice."""
    lang, score, size = zip(*map(encoder.predict, batch["text"].to_pylist()))
    choice = len(encoder.encoders) > 1
    return lang, score, [not n or (choice and n >= enough and s <= narrow)
                         for s, n in zip(score, size)]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       narrow: float = 0.005, enough: int = 200) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``rejected``.

    ``score`` is the margin of the best language, 0 to 1. A text is rejected if
    it has no letters, or if it has ``enough`` bytes of them and still no
    language wins by more than the share ``narrow``; less text than that can't
    be held against a document, nor can a lack of languages to compare. A null
    text has no letters.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LanguageEncoder(dictionaries)
        for batch in slices(batches, "text"):
            lang, score, rejected = _judged(batch, encoder, narrow, enough)
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(lang),
                                   "score": pa.array(score), "rejected": pa.array(rejected)})

    return documents_to_encode(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")


def in_known_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       narrow: float = 0.005, enough: int = 200) -> DataFrame:
    """The documents that ``identify_languages`` doesn't reject, with all their columns.

    Rows are filtered as they are read, so no text is shuffled.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LanguageEncoder(dictionaries)
        for batch in slices(batches, "text"):
            rejected = _judged(batch, encoder, narrow, enough)[2]
            yield batch.filter(pa.array([not r for r in rejected]))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no language model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
