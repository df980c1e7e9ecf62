"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``. Alternates two steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond"): every node points its
    larger, then its smaller neighbours to the smallest one it knows. The
    number of links never grows, both steps are grouped minima and joins that
    tolerate hub nodes, and a few rounds suffice. ``store`` writes a round to
    shared storage, so a lost executor costs no more than one round.
    """
    links = store(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .where("node != to").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("to"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                              F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
            .alias("link")).select("link.*").where("node != to").distinct()
        links = store(small)
        now = links.select(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            return links.select("node", F.col("to").alias("component"))
        before = now
