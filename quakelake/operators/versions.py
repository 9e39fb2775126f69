"""Pick one row per key by an ordering, as an aggregate rather than a window.

``max(struct(order..., payload...))`` is an ordinary aggregate: each task
keeps only its best row per key before the shuffle, so a key with millions of
versions costs one row per task.  Struct comparison is field by field, NULL
lowest, strings in code-point (UTF-8 byte) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(order: Sequence[Column], carry: Sequence[str], order_names: Sequence[str]):
    extra = [c for c in carry if c not in order_names]
    fields = list(order) + [F.col(c).alias(f"__carry_{c}") for c in extra]
    return F.struct(*fields), extra


def _order_names(df: DataFrame, order: Sequence[Column]) -> list[str]:
    return df.select(*order).columns


def latest_by(
    df: DataFrame, key: str, order: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the ``carry`` columns of the row greatest by ``order``."""
    return _pick(df, key, order, carry, F.max)


def _pick(df, key, order, carry, agg) -> DataFrame:
    carry = [c for c in carry if c != key]
    names = _order_names(df, order)
    packed, extra = _packed(order, carry, names)
    best = df.groupBy(key).agg(agg(packed).alias("_best"))
    cols = [
        F.col(f"_best.__carry_{c}").alias(c) if c in extra else F.col(f"_best.{c}").alias(c)
        for c in carry
    ]
    return best.select(key, *cols)
