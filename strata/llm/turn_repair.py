"""Repair of conversations whose turns don't alternate as they should.

A conversation may open with a system turn and then is made of pairs, a user's
turn and the assistant's answer. An LR parser reads the roles. Where they don't
fit, it goes on with every edit at once: delete or rename the turn, or insert
one. The stacks that arise share what they have in common, and of those with
equal tops, which accept the same continuations, only the cheapest stays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
DELETE, RENAME, INSERT, TRUNCATED = 4, 3, 3, 3  # costs

# The parser's table. A shifted user turn waits for its answer; the answer
# completes a pair, which is reduced onto whatever lies below the user's turn.
START, OPENED, ASKED, PAIRS = range(4)
SHIFT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, PAIRS: {"u": ASKED}, ASKED: {}}
GOTO = {START: PAIRS, OPENED: PAIRS, PAIRS: PAIRS}
ACCEPTING = (START, PAIRS)

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


@dataclass
class Stack:
    """The top of a stack, the state below it, and how it came about."""

    below: int | None = None
    cost: int = 0
    audit: str = ""
    text: object = field(default_factory=sha256)  # running hash of the repaired turns
    lines: tuple[str, ...] = ()  # not hashed yet


class Parser:
    """Reads one conversation's turns in order; holds at most four stacks."""

    def __init__(self):
        self.tops = {START: Stack()}
        self.audit: list[str] = []  # what all stacks have in common
        self.empty = True

    def _offer(self, found: dict, top: int, stack: Stack) -> bool:
        best = found.get(top)
        if best is None or (stack.cost, stack.audit) < (best.cost, best.audit):
            found[top] = stack
            return True
        return False

    def _read(self, top: int, stack: Stack, initial: str) -> tuple[int, int | None] | None:
        """The top and the state below it after a role; None if the role doesn't fit."""
        if top == ASKED:
            return (GOTO[stack.below], None) if initial == "a" else None
        after = SHIFT[top].get(initial)
        return None if after is None else (after, top)

    def _insert(self) -> None:
        """Add the stacks that inserted turns lead to."""
        waiting = list(self.tops)
        while waiting:
            top = waiting.pop()
            stack = self.tops[top]
            for initial, role in ROLES.items():
                if after := self._read(top, stack, initial):
                    if self._offer(self.tops, after[0], Stack(
                            after[1], stack.cost + INSERT, stack.audit + "I", stack.text,
                            stack.lines + (f"{role}:",))):
                        waiting.append(after[0])

    def turn(self, role: str, text: str, unusable: bool, truncated: bool) -> None:
        """Read a turn; an unusable one must go."""
        self._insert()
        found: dict[int, Stack] = {}
        for top, stack in self.tops.items():
            self._offer(found, top, Stack(stack.below, stack.cost + DELETE, stack.audit + "D",
                                          stack.text, stack.lines))
            if unusable:
                continue
            for initial, new, cost, letter in ((role[:1], role, 0, "K"), *(
                    (i, name, RENAME, "R") for i, name in ROLES.items())):
                if after := self._read(top, stack, initial):
                    self._offer(found, after[0], Stack(
                        after[1], stack.cost + cost + TRUNCATED * truncated,
                        stack.audit + letter, stack.text, stack.lines + (f"{new}:{text}",)))
        self.tops = found
        self._settle()

    def _settle(self) -> None:
        """Hash pending turns, and set aside the edits that all stacks agree on."""
        for stack in self.tops.values():
            if stack.lines:
                stack.text = stack.text.copy()
                # Each turn ends in a line feed; the last one is held back.
                stack.text.update("".join(f"{line}\n" for line in stack.lines[:-1]).encode())
                stack.lines = stack.lines[-1:]
        common = os.path.commonprefix([stack.audit for stack in self.tops.values()])
        if len(common) > 64:
            self.audit.append(common)
            for stack in self.tops.values():
                stack.audit = stack.audit[len(common):]

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and hash of the cheapest repair."""
        self._insert()
        best = min((self.tops[top] for top in ACCEPTING if top in self.tops),
                   key=lambda stack: (stack.cost, stack.audit))
        text = best.text.copy()
        text.update("\n".join(best.lines).encode())
        return best.cost, "".join(self.audit) + best.audit, text.hexdigest()


class Conversation:
    """The faults of one conversation's turns, counted as they pass, and its parser."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.parser = conv_id, Parser()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        words = text.rstrip(BLANKS)
        blank, truncated = not words, False
        duplicate = repeated and not blank
        if not blank and not duplicate:
            truncated = words[-1] not in ENDS
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.parser.turn(role or " ", text, blank or duplicate, truncated)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *self.parser.finish())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (c.split() for c in RESULT.split(", "))])
    current, done = None, []

    def rows() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)

    for batch in batches:
        for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = Conversation(conv_id)
            current.add(turn, role, text, repeated)
        yield rows()
        done.clear()
    if current:
        done.append(current.result())
        yield rows()


def repair_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation named in ``ids`` (``conv_id``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as a space. Turns are read by number, null first, then by role and text.
    Each has one fault at most: blank; a duplicate of an earlier turn; truncated,
    so without a closing mark. ``illegal`` counts neighbours whose roles don't
    follow each other, ``gaps`` the turn numbers that are missing.

    ``audit`` lists the edits in order: K keeps, R renames the role, D deletes, I
    inserts an empty turn. Of equally cheap repairs the first in ASCII order is
    taken. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. A
    conversation without turns needs no repair.

    Turns stream through a task in order and none are held there, so a conversation
    may be of any length; Spark sorts them and spills where needed.
    """
    space = F.lit(" ")
    whole = ["conv_id", "role", "text"]
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                            F.coalesce("text", space).alias("text"))
               .repartition("conv_id")
               .withColumn("repeated", F.row_number().over(
                   Window.partitionBy(*whole).orderBy(F.col("turn").asc_nulls_first())) > 1)
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text",
                                     "repeated"))
    found = ordered.mapInArrow(_parse, RESULT)
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
