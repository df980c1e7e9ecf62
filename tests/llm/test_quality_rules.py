"""Quality rules against plain Python and planted junk. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strata.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(300)]
    junk = [re.sub(r"(\w) ", r"\1*** ", text) for text in texts[:5]]  # every word is marked
    line = prose(rng, 12)
    odd = [None, "", " \n\t ", "a b c", "a a a a", "x" * 100_000, f"{line}\n{line}\n\n{line}\x0b",
           "é è 中文 " * 40, "the same " * 20_000, prose(rng, 50_000)]
    rows = [(i, text, ["en", None][i % 2], f"s{i % 3}" if i % 7 else None, "x", "y")
            for i, text in enumerate(texts + junk + odd)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    return rows, {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}


def test_counts_equal_plain_python(judged):
    rows, found = judged
    assert len(found) == len(rows)
    for row in rows:
        want, got = count(row[1]), found[row[0]]
        assert tuple(got)[1:6] == want
        assert got["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_marked_words_fail_and_prose_stays(judged):
    _, found = judged
    assert all(found[i]["kept"] for i in range(300))
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in range(300, 305))


def test_limits_follow_the_source(spark):
    rng = random.Random(5)
    # One source writes prices everywhere; symbols are usual there and only there.
    rows = [(i, " ".join(f"${w}" if i % 2 else w for w in prose(rng, 80).split()), "en",
             f"s{i % 2}", "", "") for i in range(500)]
    rows += [(900, rows[1][1], "en", "s0", "", ""), (901, rows[0][1], "en", "new", "", "")]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not found.pop(900) and all(found.values())


def test_no_documents(spark):
    assert quality_rules.apply_rules(spark.createDataFrame([], SCHEMA)).collect() == []
