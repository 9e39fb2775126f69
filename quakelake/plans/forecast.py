"""Forecast of strong earthquakes per map cell, tested on past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.operators.forest import DEFAULT_SEED, TRAINING_PARTITIONS, score, train_forest
from quakelake.plans.seismicity import catalog_origins, map_cell
from quakelake.sources.tables import CATALOG, read_table
from quakelake.sources.workspace import materialise

CELL = ["cell_lat", "cell_lon"]
#: What the forest sees of a cell before a year.
INPUTS = ("cell_lat", "cell_lon", "past_events", "past_strong", "last_year_events", "last_five_events", "largest", "quiet_years", "observed_years")


def cell_years(events: DataFrame, last: int, magnitude: float) -> DataFrame:
    """One row per cell and year after the cell's first event, up to ``last``.

    Sums run over the years of one cell, of which there are as many as the
    catalogue has, and never over its events.  All columns but ``year`` and
    ``happened`` describe the time before the year.
    """
    strong = F.col("magnitude") >= magnitude
    by_year = events.groupBy(*CELL, F.year("origin_time").alias("year")).agg(
        F.count("*").alias("n"), F.count(F.when(strong, 1)).alias("strong"), F.max("magnitude").alias("most")
    )
    years = by_year.groupBy(*CELL).agg(F.min("year").alias("first")).select(*CELL, "first", F.explode(F.sequence("first", F.lit(last))).alias("year"))
    cell = Window.partitionBy(*CELL).orderBy("year")
    before = cell.rowsBetween(Window.unboundedPreceding, -1)
    number = F.coalesce("n", F.lit(0))
    last_strong = F.max(F.when(F.col("strong") > 0, F.col("year"))).over(before)
    return (
        years.join(by_year, [*CELL, "year"], "left")
        .select(
            *CELL,
            "year",
            "first",
            F.sum(number).over(before).alias("past_events"),
            F.sum(F.coalesce("strong", F.lit(0))).over(before).alias("past_strong"),
            F.sum(number).over(cell.rowsBetween(-1, -1)).alias("last_year_events"),
            F.sum(number).over(cell.rowsBetween(-5, -1)).alias("last_five_events"),
            F.max("most").over(before).alias("largest"),
            (F.col("year") - F.coalesce(last_strong, F.col("first") - 1)).alias("quiet_years"),
            (F.col("year") - F.col("first")).alias("observed_years"),
            (F.coalesce("strong", F.lit(0)) > 0).alias("happened"),
        )
        .where("year > first")
        .drop("first")
    )


def strong_event_forecast(
    spark: SparkSession,
    data_dir: str,
    magnitude: float = 6.5,
    test_years: int = 10,
    seed: int = DEFAULT_SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """The chance of a strong event per cell and year: the coming year, and the last ones as a test.

    Past years are forecast by a forest that has seen none of them, so
    ``chance`` can be held against ``happened``.  The coming year, whose
    ``happened`` is NULL, is forecast from all years.
    """
    events = materialise(catalog_origins(read_table(spark, data_dir, CATALOG)).select("*", *map_cell()), "cell-events")
    latest = events.agg(F.max(F.year("origin_time"))).first()[0]
    if latest is None:
        raise ValueError("a forecast needs at least one event")
    rows = materialise(cell_years(events, latest + 1, magnitude).withColumn("label", F.col("happened").cast("double")), "cell-years")
    tested = latest - test_years + 1
    result = None
    for known, wanted in ((tested, F.col("year").between(tested, latest)), (latest + 1, F.col("year") == latest + 1)):
        forest = train_forest(rows.where(F.col("year") < known), INPUTS, "label", seed, partitions)
        part = score(forest, rows.where(wanted))
        result = part if result is None else result.unionByName(part)
    return result.select(
        *CELL, "year", "past_events", "past_strong", F.when(F.col("year") <= latest, F.col("happened")).alias("happened"), F.col("prediction").alias("chance")
    )
