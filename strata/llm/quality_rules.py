"""Quality rules whose limits follow the data instead of fixed numbers.

Each document gets a few shares (symbols, repeated lines, repeated words) and its
mean word length. A quantile sketch of each share is kept per language and
source; sketches merge, so they are filled in parallel and a small source can
borrow from its language. A document fails if a share lies far outside of what
is usual for its language and source. All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3  # words
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
FENCE = 3.0  # quartile distances beyond the quartiles: "far out" in Tukey's terms
ENOUGH = 200  # documents that a source needs for limits of its own
SHARES = {  # name: (value, least distance from the quartiles that counts)
    "word_length": ("try_divide(word_chars, n_words)", 2.0),
    "symbol_share": ("try_divide(n_symbols, n_words)", 0.1),
    "line_share": ("try_divide(n_dup_lines, n_words)", 0.05),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.3),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three found twice or more in the text."""
    def windows(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW), lambda i: F.xxhash64(
            *(F.get(found, i + k) for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; each marks its own words.
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"),
                                                                        i.alias("i"))))
        same = _let(placed, lambda p: F.filter(p, lambda one, k: (
            F.get(p, k - 1)["x"] == one["x"]) | (F.get(p, k + 1)["x"] == one["x"])))
        marks = F.flatten(F.transform(same, lambda one: F.sequence(
            one["i"], one["i"] + WINDOW - 1)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            F.size(F.array_distinct(marks)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(_let(words, windows), covered))


def measure(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each whole text: ``doc_id``, ``lang``, ``source`` and counts.

    ``n_dup_lines`` counts lines that repeat an earlier one, ``n_repeat_words``
    words within a repeated run of three. A null text has no words.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _let(F.col("words"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    return (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", words_of(F.col("text")))
            .select("doc_id", "lang", "source", counted.alias("counted"),
                    F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
                    .cast("long").alias("n_dup_lines"))
            .select("doc_id", "lang", "source", "counted.n_words", "counted.word_chars",
                    "n_symbols", "n_dup_lines", "counted.n_repeat_words"))


def limits(measured: DataFrame, fence: float = FENCE, enough: int = ENOUGH) -> DataFrame:
    """The usual range of each share per ``lang`` and ``source``, from merged quantile sketches.

    A source with fewer than ``enough`` documents of a language takes the range
    of all documents in that language. Columns: ``<share>_low``, ``<share>_high``.
    """
    own = measured.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(F.expr(value)).alias(name)
          for name, (value, _) in SHARES.items()), F.count("*").alias("n"))
    whole = own.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_all")
                                      for name in SHARES)).withColumnRenamed("lang", "of")
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("of")))

    def ends(name: str, least: float) -> list[Column]:
        sketch = F.when(F.col("n") < enough, F.col(f"{name}_all")).otherwise(F.col(name))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(fence * (high - low), F.lit(least))
        return [(low - room).alias(f"{name}_low"), (high + room).alias(f"{name}_high")]

    return both.select("lang", "source", *(end for name, (_, least) in SHARES.items()
                                           for end in ends(name, least)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 50 words and for those with over
    half of their words in repeated runs. The others are kept unless a share lies
    outside of the limits of their language and source; only they shape the limits.
    Null languages and sources are groups of their own. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measure(docs).withColumn("base_failed", failed).checkpoint()
    usual = limits(measured.where("not base_failed")).withColumnsRenamed(
        {"lang": "of_lang", "source": "of_source"}).checkpoint()
    within = F.lit(True)
    for name, (value, _) in SHARES.items():
        within &= F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(
        usual, F.col("lang").eqNullSafe(F.col("of_lang"))
        & F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.when(F.col("base_failed"), False).otherwise(within).alias("kept"))
