"""Periods of steady reporting, cut from the monthly counts of each network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.parse import day_first_date, normalise_code
from quakelake.sources.tables import CATALOG, read_table


def steady_periods(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the best cut begin; the first begins at 0.

    A period of m months with N events scores N * ln(N / m), and each change
    costs ``penalty``.  The best cut up to each month follows from the best cuts
    up to earlier ones.  A month where no best cut can begin its last period
    any more is dropped, so long and steady series stay cheap.  Equal scores go
    to fewer periods, then to the earlier first differing change.
    """
    total = np.r_[0, np.cumsum(counts)]
    best, periods, begins = np.zeros(len(total)), np.zeros(len(total), int), np.zeros(len(total), int)
    best[0] = penalty
    starts = np.zeros(1, int)

    def changes(end: int) -> list[int]:
        found = []
        while end:
            end = begins[end]
            found.append(int(end))
        return found[::-1]

    for end in range(1, len(total)):
        events = total[end] - total[starts]
        scores = best[starts] - penalty + events * np.log(np.maximum(events, 1) / (end - starts))
        equal = 1e-9 + 1e-13 * abs(scores.max())  # more than rounding makes of equal scores
        top = starts[scores >= scores.max() - equal]
        top = top[periods[top] == periods[top].min()]
        begin = min(top.tolist(), key=lambda i: [*changes(i), i]) if len(top) > 1 else int(top[0])
        best[end], periods[end], begins[end] = scores.max(), periods[begin] + 1, begin
        # Cutting a period in two never lowers its score.
        starts = np.append(starts[scores >= best[end] - penalty - equal], end)
    return changes(len(counts))


def rate_changes(monthly: DataFrame, penalty: float) -> DataFrame:
    """``monthly`` has ``code``, ``month`` (counted from year 0) and ``events``, one row for each that has events.

    A network's months fit into one task: there are as many as the calendar has.
    """

    def cut(table: pa.Table) -> pa.Table:
        month, events = table["month"].to_numpy(), table["events"].to_numpy()
        counts = np.zeros(month.max() - month.min() + 1, np.int64)
        counts[month - month.min()] = events
        begins = steady_periods(counts, penalty)
        ends = [*begins[1:], len(counts)]
        held = np.add.reduceat(counts, begins)
        first = month.min()
        return pa.table(
            {
                "code": pa.array([table["code"][0].as_py()] * len(begins), pa.string()),
                "first": pa.array(np.array(begins) + first, pa.int64()),
                "last": pa.array(np.array(ends) - 1 + first, pa.int64()),
                "events": pa.array(held, pa.int64()),
            }
        )

    periods = monthly.groupBy("code").applyInArrow(cut, "code string, first long, last long, events long")
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))
    return periods.select(
        "code",
        day("first").alias("first_month"),
        day("last").alias("last_month"),
        "events",
        (F.col("events") / (F.col("last") - F.col("first") + 1)).alias("monthly_rate"),
    )


def catalog_rate_changes(spark: SparkSession, data_dir: str, penalty: float = 10.0) -> DataFrame:
    """The periods in which each network reported at a steady rate."""
    date = day_first_date("date")
    monthly = (
        read_table(spark, data_dir, CATALOG)
        .select(normalise_code("source").alias("code"), (F.year(date) * 12 + F.month(date) - 1).cast("long").alias("month"))
        .where("code IS NOT NULL AND month IS NOT NULL")
        .groupBy("code", "month")
        .agg(F.count("*").alias("events"))
    )
    return rate_changes(monthly, penalty)
