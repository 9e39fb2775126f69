"""Top-k per group with ties, safe against one group holding most rows.

The largest k distinct values of each group are found first, from counts that
every task combines before the shuffle.  Only rows at or above the k-th value
go on; their ranks come from counts per value, so no window runs over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked_with_ties(df: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """Distinct rows whose rank (1 + distinct rows of the group with a strictly
    larger ``order``) is at most ``k``, with the rank in column ``rank``."""
    from_largest = Window.partitionBy(group).orderBy(F.col(order).desc())
    values = df.where(F.col(order).isNotNull()).select(group, order).distinct()
    cut = (
        values.withColumn("_place", F.row_number().over(from_largest))
        .where(F.col("_place") <= k)
        .groupBy(group)
        .agg(F.min(order).alias("_cut"))
    )
    largest = df.join(cut, group).where(F.col(order) >= F.col("_cut")).drop("_cut").distinct()
    larger = F.sum("_n").over(from_largest.rowsBetween(Window.unboundedPreceding, -1))
    ranks = (
        largest.groupBy(group, order)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, order, (F.coalesce(larger, F.lit(0)) + 1).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
    )
    return largest.join(ranks, [group, order])
