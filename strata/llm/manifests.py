"""Merkle manifests: one hash for a whole data set, and a proof for each document.

Documents of a language are the leaves of a tree whose nodes each hash up to
eight children; the languages' roots are joined by another such tree. A node
keeps a copy of its hash state before each child. To fold a changed document
into a new root, the state before it is resumed with the new child and those
to its right, so what lies to the left is never hashed again.

A task builds four levels at a time, 4096 nodes at most, however many
documents a language has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import assign_surrogate_keys

CHILDREN = 8
LEVELS = 4  # that one task builds at once
BLOCK = CHILDREN ** LEVELS

_PATH = "lefts array<string>, rights array<string>, subroot string, root string"


def leaf_digest(*values: Column) -> Column:
    """Hash of a row: the byte count and the text of each value, ``-`` for a null one."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"),
                                                 text), F.lit("-")) for text in texts)), 256)


class Node:
    """The hash of some children, resumable before each of them."""

    def __init__(self, children: Sequence[str]):
        state, self.slots = sha256(), []
        for i, child in enumerate(children):
            self.slots.append((state.copy(), "".join(children[:i]), "".join(children[i + 1:])))
            state.update(child.encode())
        self.digest = state.hexdigest()


def _resume(slot: tuple, child: str) -> str:
    """The parent's hash with another child in a slot."""
    state = slot[0].copy()
    state.update((child + slot[2]).encode())
    return state.hexdigest()


def _build(digests: list[str], levels: int) -> list[list[Node]]:
    """The nodes above some digests, level by level."""
    found = []
    for _ in range(levels):
        found.append([Node(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [node.digest for node in found[-1]]
    return found


def _block(table: pa.Table) -> tuple[pa.Table, list[list[Node]]]:
    table = table.sort_by("place")
    levels = min(LEVELS, table["height"][0].as_py())
    return table, _build(table["digest"].to_pylist(), levels)


def _slots(nodes: list[list[Node]], i: int) -> list[tuple]:
    """Where leaf ``i`` of a block hangs, from the lowest level up."""
    return [level[i // CHILDREN ** (k + 1)].slots[i // CHILDREN ** k % CHILDREN]
            for k, level in enumerate(nodes)]


def _top(table: pa.Table) -> pa.Table:
    """The node that a block ends in."""
    table, nodes = _block(table)
    return pa.table({
        "tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // BLOCK]),
        "height": pa.array([max(0, table["height"][0].as_py() - LEVELS)], pa.int32()),
        "digest": pa.array([nodes[-1][0].digest if nodes else table["digest"][0].as_py()])})


def _paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings of each node of a block, up to the root."""
    table, nodes = _block(table)
    path = above.to_pylist()[0]
    slots = [_slots(nodes, i) for i in range(table.num_rows)]
    return pa.table({
        "tree": table["tree"], "place": table["place"], "digest": table["digest"],
        "lefts": pa.array([[s[1] for s in own] + path["lefts"] for own in slots],
                          pa.list_(pa.string())),
        "rights": pa.array([[s[2] for s in own] + path["rights"] for own in slots],
                           pa.list_(pa.string())),
        "subroot": pa.array([path["subroot"]] * len(slots), pa.string()),
        "root": pa.array([path["root"]] * len(slots), pa.string())})


def _fold(table: pa.Table, above: pa.Table) -> pa.Table:
    """Fold the claimed digest of each leaf of a block into a root of its own."""
    table, nodes = _block(table)
    path = above.to_pylist()[0]
    upper = [(sha256(left.encode()), left, right)
             for left, right in zip(path["lefts"], path["rights"])]
    proofs, roots = [], []
    for i, node in enumerate(table["claimed"].to_pylist()):
        proof = sha256()
        for slot in _slots(nodes, i) + upper:
            proof.update((slot[1] + slot[2]).encode())
            node = _resume(slot, node)
        proofs.append(proof.hexdigest())
        roots.append(node)
    rows = table.num_rows
    return pa.table({
        "doc_id": table["doc_id"], "leaf": table["digest"],
        "subroot": pa.array([path["subroot"]] * rows, pa.string()),
        "root": pa.array([path["root"]] * rows, pa.string()), "proof_sha256": pa.array(proofs),
        "folded_root": pa.array(roots)})


def _height(total: Column) -> Column:
    """Levels above so many leaves."""
    return sum(((total > CHILDREN ** k).cast("int") for k in range(1, 21)),
               (total > 1).cast("int"))


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Nodes after each four levels, until every tree has one left."""
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    stages = [nodes]
    for _ in range(max(1, -(-tallest // LEVELS))):
        stages.append(_blocks(stages[-1]).applyInArrow(
            _top, "tree long, place long, height int, digest string").checkpoint())
    return stages


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of each block of the lowest stage, given those of the trees' tops."""
    for nodes in reversed(stages):
        above = _blocks(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(
            _paths, f"tree long, place long, digest string, {_PATH}")
    return above


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Prove documents against the manifest of a data set.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the digest that the manifest
    holds) and ``claimed`` (the digest of the document at hand; null: the same).
    Returns for each leaf ``doc_id``, ``leaf``, the roots of its language's
    tree and of all (``subroot``, ``root``), the hash of all siblings on its way up
    (``proof_sha256``), ``folded_root``, which the claimed digest leads to, and
    ``verified``: whether that is the root.

    Leaves ascend by ``doc_id``, null first; equal ids by digest. A null language
    is one of its own, before all others. No leaves give no rows.
    """
    first = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "leaf", "claimed")]
    leaves = assign_surrogate_keys(
        leaves.select("doc_id", "lang", "leaf", F.coalesce("claimed", "leaf").alias("claimed")),
        "number", first)
    languages = assign_surrogate_keys(
        leaves.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("total")),
        "tree", first[:1])
    named = languages.select(F.col("lang").alias("named"), "tree", "first", "total")
    nodes = leaves.join(named, F.col("lang").eqNullSafe(F.col("named"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"),
        _height(F.col("total")).alias("height"), F.col("leaf").alias("digest"), "doc_id",
        "claimed")
    stages = _climb(nodes)

    together = _height(F.lit(languages.count()))
    tops = _climb(stages[-1].select(F.lit(0).cast("long").alias("tree"),
                                    (F.col("tree") - 1).alias("place"),
                                    together.alias("height"), "digest"))
    none = F.array().cast("array<string>")
    roots = _descend(tops[:-1], tops[-1].select(
        "tree", "place", none.alias("lefts"), none.alias("rights"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")))
    subroots = roots.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"),
                            "lefts", "rights", F.col("digest").alias("subroot"), "root")
    above = _descend(stages[1:-1], subroots)
    return _blocks(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(
        _fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string").withColumn("verified", F.expr("folded_root = root"))
