"""All stages of the corpus pipeline on small documents. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def words(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(8)
    plain = [words(rng, "etaoinshrdlu", 90) for _ in range(30)]
    passage = words(rng, "etaoinshrdlu", 40)
    texts = plain + [plain[3], plain[4] + " more", f"{plain[5][:100]} {passage} {plain[6][:90]}",
                     None, "", " \n ", "ééé 中文 " * 60, words(rng, "etaoin", 30_000)]
    rows = [(i, text, None, "web", len(text or ""), 1, True, "x", "y")
            for i, text in enumerate(texts)]
    # Columns named like those that the stages work with.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "kept int, copy boolean, `spans` string, `n_bytes` string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_without_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert {r["doc_id"] for r in docs.collect()} == {*range(30), 36, 37}
    assert all(r["n_chars"] == len(r["text"]) and r["kept"] == 1 for r in docs.collect())


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in found.select("doc_id").distinct().collect()} == {
        *range(30), 36, 37}
