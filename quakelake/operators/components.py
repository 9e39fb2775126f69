"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all linked nodes but the roots.

    ``edges`` has the columns ``a`` and ``b``.  Two steps alternate: every node
    links its larger neighbours, then its smaller ones, to the smallest.  No
    node's neighbours are ever gathered in one place, and the number of rounds
    grows with the logarithm of the number of nodes.  Each round is stored in
    the checkpoint folder, so a lost executor costs only the round at work.
    """
    checkpoint_root(edges.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        return pairs.join(low, "u")

    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        linked = smallest(large)
        small = linked.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(linked.select("u", F.col("low").alias("v")))
        now = small.distinct().checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
