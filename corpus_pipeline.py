"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, folder of the source tables).
All but the last return documents with the columns they came with. Every stage
works on what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import benchmark_leaks, language, near_duplicates, packing, repeated_passages
from strata.session import scratch_folder

END_ID = 2


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` isn't among ``ids``.

    The ids are stored first: knowing their size, Spark shuffles the texts only
    where the ids are too many to be sent to every task.
    """
    stored = scratch_folder(docs.sparkSession, "ids")
    ids.select("doc_id").write.parquet(stored)
    return docs.join(docs.sparkSession.read.parquet(stored), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.in_known_languages(docs, language.language_dictionaries(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document may end up empty."""
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own")
    cut = repeated_passages.without_repeated_passages(
        docs.select("doc_id", "text", own), carry=("own",), split_characters=False)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*((new[c] if c in new else F.col(f"own.`{c}`")).alias(c)
                        for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, leaks.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left and pack it into windows of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "word_bpe_49k.json"), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read back."""
    out = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
