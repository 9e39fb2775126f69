"""Equal-width, right-closed binning over the observed range of a column.

The rule matches the chart library the dashboard was built on: take the
smallest and largest finite value, widen a zero-width range by 0.1 percent,
split it into ``bins`` equal steps and count how many inner edges a value
lies strictly above.  The minimum lands in bin 0 and a value exactly on an
edge falls in the lower bin.

The bounds are one global aggregate (a partial min/max per task and a
one-row final), fetched as two numbers; the bin itself is then a sum of
comparisons against literal edges, which Catalyst keeps in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.parse import finite_or_null


@dataclass(frozen=True)
class BinEdges:
    """Bounds and step of an equal-width binning; ``lo`` is None for no data."""

    lo: float | None
    hi: float | None
    bins: int

    @property
    def step(self) -> float | None:
        if self.lo is None or self.hi is None:
            return None
        return (self.hi - self.lo) / self.bins

    def inner_edges(self) -> list[float]:
        if self.step is None:
            return []
        return [self.lo + i * self.step for i in range(1, self.bins)]

    def low_edge(self, b: Column) -> Column:
        return F.lit(self.lo) + b.cast("double") * F.lit(self.step)

    def high_edge(self, b: Column) -> Column:
        return F.lit(self.lo) + (b.cast("double") + F.lit(1.0)) * F.lit(self.step)


def widen(lo: float, hi: float) -> tuple[float, float]:
    """Move equal bounds apart by 0.1 percent of their size, or 0.001 at zero."""
    if lo != hi:
        return lo, hi
    lo = lo - 0.001 * abs(lo) if lo != 0 else lo - 0.001
    hi = hi + 0.001 * abs(hi) if hi != 0 else hi + 0.001
    return lo, hi


def observed_edges(df: DataFrame, col: str, bins: int = 20) -> BinEdges:
    """Equal-width edges over the finite values of ``col`` in ``df``."""
    row = df.agg(
        F.min(finite_or_null(col)).alias("lo"), F.max(finite_or_null(col)).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return BinEdges(None, None, bins)
    lo, hi = widen(float(row["lo"]), float(row["hi"]))
    return BinEdges(lo, hi, bins)


def bin_index(col: str | Column, edges: BinEdges) -> Column:
    """Bin number 0..bins-1 of a finite value; NULL for non-finite values."""
    c = F.col(col) if isinstance(col, str) else col
    if edges.lo is None:
        return F.lit(None).cast("int")
    total = F.lit(0)
    for edge in edges.inner_edges():
        total = total + F.when(c > F.lit(edge), F.lit(1)).otherwise(F.lit(0))
    return F.when(finite_or_null(c).isNotNull(), total.cast("int"))


def equal_width_bins(
    df: DataFrame, col: str = "depth", bins: int = 20, name: str = "depth_bin"
) -> DataFrame:
    """``df`` plus column ``name``: the equal-width, right-closed bin of ``col``
    over its observed finite range."""
    return df.withColumn(name, bin_index(col, observed_edges(df, col, bins)))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """One row with the smallest and largest value of ``col`` (NULLs when empty)."""
    return df.agg(F.min(col).alias("low"), F.max(col).alias("high"))
