"""How fast the aftershocks of large earthquakes die away.

The rate of aftershocks t days after a large event follows K * (t + c) ** -p
(the law of Omori and Utsu).  The likelihood of c and p depends on the
aftershocks only through their number and the sum of log(t + c), so one
aggregate with a sum for each tried c holds all that the fit needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.plans.seismicity import DAY, catalog_origins, events_after
from quakelake.sources.tables import CATALOG, read_table
from quakelake.sources.workspace import materialise

#: Values of c in days, and of p, that the fit chooses from.
DELAYS = (0.003, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2, 2.0, 3.0)
POWERS = tuple(i / 50 for i in range(10, 126))


def _integral(c: Column, p: Column, days: float) -> Column:
    """Of (t + c) ** -p over t from 0 to ``days``."""
    power = 1 - p
    whole = (F.pow(c + days, power) - F.pow(c, power)) / power
    return F.when(F.abs(power) < 1e-9, F.log((c + days) / c)).otherwise(whole)


def fit_decay(
    delays: DataFrame,
    days: float,
    least: int = 20,
    quiet_rate: float = 1 / 30,
    tried_c: Sequence[float] = DELAYS,
    tried_p: Sequence[float] = POWERS,
) -> DataFrame:
    """Per ``id``, the likeliest decay of its aftershocks.

    ``delays`` has a row for each aftershock: ``id`` and ``delay``, the days
    since its large event, above 0 and up to ``days``.  Returns ``id``,
    ``aftershocks``, ``k``, ``c``, ``p`` and ``quiet_after_days``, when the
    rate falls to ``quiet_rate`` events a day (0 if it never was above).  With
    fewer than ``least`` aftershocks there is no fit and these are NULL.
    Equally likely pairs go to the smaller c, then the smaller p.
    """
    sums = [F.sum(F.log(F.col("delay") + c)) for c in tried_c]
    counted = delays.groupBy("id").agg(F.count(F.lit(1)).alias("aftershocks"), F.array(*sums).alias("sums"))
    number = F.col("aftershocks")

    def fits(c: Column, i: Column) -> Column:
        def fit(p: Column) -> Column:
            # The likeliest K makes the expected number of events the counted one.
            score = -number * F.log(_integral(c, p, days)) - p * F.get("sums", i)
            return F.struct(score.alias("score"), (-c).alias("c"), (-p).alias("p"))

        return F.array_max(F.transform(F.array(*map(F.lit, tried_p)), fit))

    best = F.array_max(F.transform(F.array(*map(F.lit, tried_c)), fits))
    c, p = -F.col("best.c"), -F.col("best.p")
    fitted = counted.withColumn("best", F.when(number >= least, best)).select(
        "id", "aftershocks", (number / _integral(c, p, days)).alias("k"), c.alias("c"), p.alias("p")
    )
    quiet = F.pow(F.col("k") / quiet_rate, 1 / F.col("p")) - F.col("c")
    return fitted.withColumn("quiet_after_days", F.when(quiet > 0, quiet).when(quiet <= 0, 0.0))


def aftershock_decay(
    spark: SparkSession,
    data_dir: str,
    magnitude: float = 7.0,
    days: int = 150,
    distance_km: float = 100.0,
    least: int = 20,
) -> DataFrame:
    """Per large catalogue event, how its aftershocks die away and when its surroundings are quiet again."""
    events = materialise(catalog_origins(read_table(spark, data_dir, CATALOG)), "origins")
    large = events.where(F.col("magnitude") >= magnitude)
    seconds = F.col("near_origin_time").cast("double") - F.col("origin_time").cast("double")
    delays = (
        events_after(large, events.select("latitude", "longitude", "origin_time"), distance_km, days)
        .select("id", (seconds / DAY).alias("delay"))
    )
    return large.select("id", "origin_time", "magnitude").join(fit_decay(delays, days, least), "id", "left").withColumn(
        "aftershocks", F.coalesce("aftershocks", F.lit(0))
    )
