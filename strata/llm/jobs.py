"""The corpus operators applied to the tables of a folder, with production settings.

Each job is a function of (spark, folder of parquet tables) and returns its
result for every row of its table.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (benchmark_leaks, fingerprints, language, licences, near_duplicates,
                        packing, quality_rules, repeated_passages, token_counts, token_files,
                        web_pages)
from strata.session import scratch_folder

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as equal-length id sequences and read each one back."""
    out = scratch_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), out,
                                  _vocabulary("byte_bpe_50k.json"), END_ID)
    return token_files.document_checksums(spark, out)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; one row per piece, ids as a checksum."""
    tokenizer = _vocabulary("word_bpe_49k.json")

    def pack(batches):
        for batch in packing.packed_batches(batches, tokenizer, END_ID, 4096):
            ids = batch["token_ids"]
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "start": batch["start"], "length": batch["length"],
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": batch["doc_tokens"],
                "sequence_id": batch["sequence_id"], "offset": batch["offset"]})

    return packing.documents_to_encode(_table(spark, folder, "documents")).mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 50 bytes or more that an earlier document already has."""
    cut = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by dictionaries from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.is_held_out(F.col("doc_id"))
    found = language.identify_languages(
        docs, language.language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and again with its second half taken from the next one."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("sketch", fingerprints.sketch(F.col("text")))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (fingerprints.with_next(docs, ["text", "sketch"], buckets)
              .withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(
                  F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                  F.substring("next.text", F.lit(1), half)))
              .withColumn("edited_sketch", fingerprints.sketch(F.col("edited"))))
    own = F.col("sketch")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.to_text(own).alias("fingerprint"),
        fingerprints.to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(own, F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(own, F.col("next.sketch")).alias("near_next"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _vocabulary("piece_bpe_32k.model"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in all documents."""
    return licences.find_licences(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return web_pages.main_texts(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of the benchmark."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by what is usual for their language and source."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))
