"""Bring magnitudes of many scales onto the moment magnitude scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.parse import is_finite, normalise_label, to_number
from quakelake.plans import sqlrules as R
from quakelake.plans.catalog import clean_history_frame
from quakelake.plans.feed import raw_feed
from quakelake.sources.workspace import materialise

#: All scales whose names begin so are moment magnitude.
MOMENT = "mw"


def scale_of(kind: str) -> Column:
    """Name of a magnitude scale, whatever its case; NULL for none."""
    name = normalise_label(kind)
    return F.when(name.startswith(MOMENT), MOMENT).when(name != "", name)


def conversion_lines(feed: DataFrame, least: int = 10) -> DataFrame:
    """``scale``, ``a`` and ``b`` of the line moment = a + b * value for each scale that has one.

    Learned by least squares from the events that ``feed`` (raw rows) reports
    both on the scale and in moment magnitude, each with its mean value.  A
    scale needs ``least`` of them, with different values.
    """
    values = (
        feed.select("id", "updated", scale_of("mag_type").alias("scale"), to_number("mag").alias("value"))
        .where(F.col("id").isNotNull() & F.col("scale").isNotNull() & is_finite("value"))
        .distinct()  # copies count once
        .groupBy("id", "scale")
        .agg(F.avg("value").alias("value"))
    )
    moment = F.col("scale") == MOMENT
    both = values.groupBy("id").agg(
        F.max(F.when(moment, F.col("value"))).alias("moment"),
        F.collect_list(F.when(~moment, F.struct("scale", "value"))).alias("others"),  # as many as there are scales
    )
    pairs = both.where("moment IS NOT NULL").select("moment", F.inline("others"))
    return (
        pairs.groupBy("scale")
        .agg(
            F.regr_intercept("moment", "value").alias("a"),
            F.regr_slope("moment", "value").alias("b"),
            F.count("*").alias("ids"),
            (F.max("value") > F.min("value")).alias("differ"),
        )
        .where((F.col("ids") >= least) & F.col("differ"))
        .select("scale", "a", "b")
    )


def unify_magnitudes(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """The clean catalogue with ``moment_magnitude``, NULL where the scale can't be converted."""
    # Stored, the few lines have a known size, and Spark need not shuffle the catalogue to join them.
    lines = materialise(conversion_lines(raw_feed(spark, data_dir), least), "scale-lines")
    clean = clean_history_frame(spark, data_dir)
    magnitude, scale = F.col("magnitude"), scale_of("magnitude_type")
    converted = F.when(scale == MOMENT, magnitude).otherwise(F.col("a") + F.col("b") * magnitude)
    return clean.join(lines, scale == F.col("scale"), "left").select(*clean.columns, converted.alias("moment_magnitude"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _scale(x: str) -> str:
    return f"(CASE WHEN starts_with({R.label(x)}, 'mw') THEN 'mw' ELSE nullif({R.label(x)}, '') END)"


UNIFY_MAGNITUDES_SQL = f"""
WITH v AS (SELECT id, s, avg(m) AS m FROM (
             SELECT DISTINCT id, updated, {_scale('mag_type')} AS s, {R.num('mag')} AS m FROM quake_feed) x
           WHERE id IS NOT NULL AND s IS NOT NULL AND isfinite(m) GROUP BY id, s),
l AS (SELECT o.s, regr_intercept(w.m, o.m) AS a, regr_slope(w.m, o.m) AS b
      FROM v o JOIN v w ON o.id = w.id AND w.s = 'mw' AND o.s <> 'mw'
      GROUP BY o.s HAVING count(*) >= 10 AND max(o.m) > min(o.m))
SELECT c.*, CASE WHEN {_scale('magnitude_type')} = 'mw' THEN magnitude ELSE a + b * magnitude END AS moment_magnitude
FROM ({R.CLEAN_HISTORY}) c LEFT JOIN l ON l.s = {_scale('magnitude_type')}
"""
