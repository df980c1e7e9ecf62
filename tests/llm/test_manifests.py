"""Merkle manifests against trees built in plain Python. All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifests


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def prove(levels: list[list[str]], i: int, node: str) -> tuple[str, str]:
    """The siblings of leaf ``i`` on its way up, and the root that ``node`` in its place gives."""
    siblings = ""
    for level in levels[:-1]:
        run, slot = level[i // 8 * 8:i // 8 * 8 + 8], i % 8
        siblings += "".join(run[:slot] + run[slot + 1:])
        node, i = digest(*run[:slot], node, *run[slot + 1:]), i // 8
    return siblings, node


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "de": 1}, {"en": 4100, "fr": 65, "": 64}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(i * 3 - 5, lang, digest(str(lang), str(i)), None if i % 3 else digest("changed"))
            for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(
        rows, "doc_id long, lang string, leaf string, claimed string").repartition(7)
    found = {(r["leaf"]): r for r in manifests.merkle_proofs(leaves).collect()}
    assert len(found) == len(rows)
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([r[2] for r in rows if r[1] == lang]) for lang in order}
    top = tree([trees[lang][-1][0] for lang in order])
    for lang in order:
        for i, (doc_id, _, leaf, claimed) in enumerate(r for r in rows if r[1] == lang):
            low, subroot = prove(trees[lang], i, claimed or leaf)
            high, root = prove(top, order.index(lang), subroot)
            row = found[leaf]
            assert row["doc_id"] == doc_id and row["subroot"] == trees[lang][-1][0]
            assert row["root"] == top[-1][0] and row["proof_sha256"] == digest(low, high)
            assert row["folded_root"] == root and row["verified"] == (claimed is None)


def test_many_languages(spark):
    leaves = spark.range(300).select(F.col("id").alias("doc_id"), F.lpad("id", 3, "0").alias("lang"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("leaf"),
                                     F.lit(None).cast("string").alias("claimed"))
    found = manifests.merkle_proofs(leaves).collect()
    root = tree([digest(str(i)) for i in range(300)])[-1][0]
    assert len(found) == 300 and all(r["root"] == root and r["verified"] for r in found)


def test_no_documents_and_repeated_ones(spark):
    schema = "doc_id long, lang string, leaf string, claimed string"
    assert manifests.merkle_proofs(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, None, digest("a"), None), (1, None, digest("b"), None)] * 2
    found = manifests.merkle_proofs(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert found[0]["root"] == digest(digest("a"), digest("a"), digest("b"), digest("b"))


def test_leaves_tell_null_from_text(spark):
    rows = [(1, None, "é"), (1, "-", "é"), (None, "", None)]
    found = spark.createDataFrame(rows, "a long, b string, c string").select(
        manifests.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [digest("1:1-2:é"), digest("1:11:-2:é"), digest("-0:-")]
