"""Per-key aggregates as separate building blocks.

``plans.catalog.summarise_years`` computes count, mean and maximum in one
aggregate (one shuffle).  The separate forms below are kept for callers that
need a single statistic, and ``join_on_key`` chains such per-key results; a
summary built this way and then stripped of NULL rows equals the one-pass
summary whenever no magnitude is NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def yearly_count(df: DataFrame, key: str = "Year", name: str = "Count") -> DataFrame:
    """Rows per key, incomplete rows included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def yearly_max(
    df: DataFrame, key: str = "Year", value: str = "magnitude", name: str = "MAX_Magnitude"
) -> DataFrame:
    """Largest value per key, NULLs skipped."""
    return df.groupBy(key).agg(F.max(value).alias(name))


def yearly_avg(
    df: DataFrame, key: str = "Year", value: str = "magnitude", name: str = "AVG_Magnitude"
) -> DataFrame:
    """Mean value per key, NULLs skipped."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def join_on_key(frames: Sequence[DataFrame], key: str = "Year") -> DataFrame:
    """Inner equi-join of per-key results; the key appears once and a NULL
    key never matches."""
    result = frames[0]
    for other in frames[1:]:
        result = result.join(other, [key], "inner")
    return result
