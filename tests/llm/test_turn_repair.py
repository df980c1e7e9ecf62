"""Repair of conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm.turn_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"
LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest (cost, edits) of all edits up to four inserts, and its text."""
    seen, usable = set(), []
    for row in rows:
        usable.append(bool(row[1].strip(" \t\n\v\f\r")) and row not in seen)
        seen.add(row)
    best = None
    names = {"u": "user", "a": "assistant"}
    for inserts in range(4):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserts):
            for edits in itertools.product("KRD", repeat=len(rows)):
                if any(e != "D" and not ok for e, ok in zip(edits, usable)):
                    continue
                cost, steps = 3 * inserts, []
                for i in range(len(rows) + 1):
                    steps += [("I", None)] * places.count(i)
                    if i < len(rows):
                        steps.append((edits[i], rows[i]))
                        cost += {"K": 0, "R": 3, "D": 4}[edits[i]] + 3 * (
                            edits[i] != "D" and rows[i][1].rstrip()[-1] not in ".!?")
                audit = "".join(edit for edit, _ in steps)
                left = [(edit, row) for edit, row in steps if edit != "D"]
                # Renamed and inserted turns take the only role that fits their place.
                odd = len(left) % 2
                fit = "s" * odd + "ua" * (len(left) // 2)
                if any(row[0][:1] != want if edit == "K" else want == "s"
                       for (edit, row), want in zip(left, fit)) or not LEGAL.fullmatch(fit):
                    continue
                if best is None or (cost, audit) < best[:2]:
                    text = "\n".join(f"{row[0] if edit == 'K' else names[want]}:"
                                     f"{row[1] if row else ''}"
                                     for (edit, row), want in zip(left, fit))
                    best = cost, audit, sha256(text.encode()).hexdigest()
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    talks = {i: [(rng.choice(["system", "user", "assistant", "assistant", "user", "tool"]),
                  rng.choice(["Yes.", "No!", "Why?", "and then", " \t", ""]) if rng.random() < 0.6
                  else f"Turn {k}.") for k in range(rng.randint(0, 5))] for i in range(60)}
    rows = [(i, k, *turn, "x") for i, talk in talks.items() for k, turn in enumerate(talk)]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"])
             for r in repair_conversations(turns, ids).collect()}
    assert found == {i: every_repair(talk) for i, talk in talks.items()}


def test_faults_are_counted_once(spark):
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."),
            (1, 5, "assistant", "Hello"), (1, 6, None, None), (None, None, None, "?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    found = {r["conv_id"]: r for r in repair_conversations(turns, turns).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (
        2, 1, 1, 1, 2)
    assert (one["cost"], one["audit"]) == (4 + 3 + 4, "KKDKD")
    assert found[None]["audit"] == "D" and found[None]["gaps"] == 0


def test_a_long_conversation_keeps_all_its_edits(spark):
    n = 30_000
    turns = spark.range(n).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id"), F.lit(".")).alias("text"), F.lit("x").alias("cost"))
    found = repair_conversations(turns.where("id != 20001"), turns).collect()[0]
    assert (found["cost"], found["gaps"]) == (3, 1)
    assert found["audit"] == "K" * 20001 + "I" + "K" * (n - 20002)
    lines = [f"{'assistant' if i % 2 else 'user'}:" + (f"{i}." if i != 20001 else "")
             for i in range(n)]
    assert found["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("known", [0, 2])
def test_conversations_without_turns(spark, known):
    ids = spark.range(known).withColumnRenamed("id", "conv_id")
    found = repair_conversations(spark.createDataFrame([], TURNS), ids).collect()
    assert len(found) == known
    assert all(r["audit"] == "" and r["cost"] == 0
               and r["repaired_sha256"] == sha256(b"").hexdigest() for r in found)
