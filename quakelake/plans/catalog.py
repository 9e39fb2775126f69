"""Catalogue jobs: typing, cleaning and yearly, network and depth summaries.

Every job reads ``quake_catalog`` (all text) from a data folder and returns a
DataFrame.  Aggregations group on small keys (year, month, code, class), so
Spark aggregates each task's rows before the shuffle and a hot key — one
network delivers a tenth of all rows, later years hold more events — costs one
partial row per task, not a straggler.  Each ``*_SQL`` constant states what
the job returns as DuckDB SQL over the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions.parse import (
    day_first_date,
    finite_or_null,
    normalise_code,
    normalise_label,
    not_nan_or_null,
    to_number,
)
from quakelake.operators.cleaning import (
    clean_history_rows,
    incomplete_condition,
    type_history_rows,
)
from quakelake.operators.ranking import top_ranked_with_ties
from quakelake.plans import sqlrules as R
from quakelake.sources.tables import CATALOG, NETWORKS, publish, read_table
from quakelake.sources.workspace import fresh_dir, materialise

# Probabilities reported by the depth quantile job.
DEPTH_QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Relative accuracy parameter of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-id sketch; 5 percent is five
# standard deviations away.
DISTINCT_RSD = 0.01


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_history_rows(raw_catalog(spark, data_dir))


def clean_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_history_rows(typed_history(spark, data_dir))


def _with_year(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("Year").isNotNull())


def summarise_years(typed: DataFrame) -> DataFrame:
    """quakes_freq from typed rows: one aggregate, computed before cleaning.

    Count includes rows with a NULL magnitude or NULL elsewhere; a year whose
    magnitudes are all NULL, or any of them NaN, is left out.
    """
    return (
        _with_year(typed)
        .groupBy("Year")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.avg("magnitude").alias("AVG_Magnitude"),
            F.max("magnitude").alias("MAX_Magnitude"),
            F.count("magnitude").alias("_known"),
            F.max(F.isnan("magnitude")).alias("_any_nan"),
        )
        .where((F.col("_known") > 0) & ~F.col("_any_nan"))
        .select("Year", "Count", "AVG_Magnitude", "MAX_Magnitude")
    )


def type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows: unused columns dropped, measures as doubles and
    ``Year`` from the strictly day-first date; one row per raw row."""
    return typed_history(spark, data_dir)


def clean_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish the quakes table: typed rows complete in every column."""
    target = target or fresh_dir(spark, "quakes")
    return publish(clean_history_frame(spark, data_dir), target)


def yearly_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish quakes_freq: count, mean and largest magnitude per year."""
    target = target or fresh_dir(spark, "quakes_freq")
    return publish(summarise_years(typed_history(spark, data_dir)), target)


def yearly_summary_clean_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count, mean and largest magnitude over the clean rows only."""
    return (
        clean_history_frame(spark, data_dir)
        .groupBy("Year")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.avg("magnitude").alias("AVG_Magnitude"),
            F.max("magnitude").alias("MAX_Magnitude"),
        )
    )


def _magnitude_stats() -> list:
    good = not_nan_or_null("magnitude")
    return [F.avg(good).alias("mean_magnitude"), F.max(good).alias("max_magnitude")]


def yearly_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count and magnitudes per event type (trimmed, lower-cased)."""
    return (
        _with_year(typed_history(spark, data_dir))
        .withColumn("event_type", normalise_label("type"))
        .groupBy("Year", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), *_magnitude_stats())
    )


def yearly_summary_by_magnitude_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count, magnitudes and share of the year per magnitude scale."""
    per_scale = (
        _with_year(typed_history(spark, data_dir))
        .withColumn("scale", normalise_code("magnitude_type"))
        .groupBy("Year", "scale")
        .agg(F.count(F.lit(1)).alias("events"), *_magnitude_stats())
    )
    # The window runs over the aggregated (year, scale) rows only.
    year_total = F.sum("events").over(Window.partitionBy("Year"))
    return per_scale.withColumn("share", F.col("events") / year_total)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per reporting network with names, magnitudes and years.

    The catalogue is aggregated per code first; only the per-code rows meet
    the network list, so the join never sees event rows.
    """
    raw = raw_catalog(spark, data_dir)
    typed = type_history_rows(raw.withColumn("_source", F.col("source")))
    per_code = (
        typed.withColumn("code", normalise_code("_source"))
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            *_magnitude_stats(),
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
        )
    )
    networks = read_table(spark, data_dir, NETWORKS).select(
        F.upper("code").alias("code"), "name", "kind"
    )
    # Row count of the whole table: answered from the Parquet footers.
    total = raw.count()
    return per_code.join(networks, "code", "left").select(
        "code",
        "name",
        "kind",
        "events",
        (F.col("events") / F.lit(float(total) if total else None)).alias("share"),
        "mean_magnitude",
        "max_magnitude",
        "first_year",
        "last_year",
    )


def catalog_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and magnitudes by year, network and event type, with all subtotals.

    ``by_year``, ``by_network`` and ``by_type`` say which of the three a row is
    for; the others are NULL there and stand for all their values.  A NULL with
    its flag set stands for rows without that value.  Events are aggregated
    once by all three, and only those few rows are added up to subtotals.
    """
    keys = {"year": "Year", "network": normalise_code("_source"), "event_type": normalise_label("type")}
    good = not_nan_or_null("magnitude")
    finest = (
        type_history_rows(raw_catalog(spark, data_dir).withColumn("_source", F.col("source")))
        .withColumns({name: F.col(key) if isinstance(key, str) else key for name, key in keys.items()})
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count(good).alias("known"), F.sum(good).alias("total"), F.max(good).alias("largest"))
    )
    return finest.cube(*keys).agg(
        *[(F.grouping(key) == 0).alias(flag) for key, flag in zip(keys, ("by_year", "by_network", "by_type"), strict=True)],
        F.sum("n").alias("events"),
        (F.sum("total") / F.sum("known")).alias("mean_magnitude"),
        F.max("largest").alias("max_magnitude"),
    )


def monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per year and calendar month of the day-first date."""
    good = not_nan_or_null("magnitude")
    return (
        _with_year(typed_history(spark, data_dir))
        .withColumn("month", F.month(day_first_date("date")).cast("int"))
        .groupBy("Year", "month")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(good).alias("with_magnitude"),
            F.max(good).alias("max_magnitude"),
        )
    )


def depth_class(depth: str = "depth"):
    """Standard depth class: shallow below 70 km, intermediate below 300, else deep."""
    d = F.col(depth)
    return (
        F.when(d < F.lit(70.0), F.lit("shallow"))
        .when(d < F.lit(300.0), F.lit("intermediate"))
        .otherwise(F.lit("deep"))
    )


def depth_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per depth class with share and magnitudes."""
    per_class = (
        clean_history_frame(spark, data_dir)
        .withColumn("depth_class", depth_class())
        .groupBy("depth_class")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    total = F.sum("events").over(Window.partitionBy())
    return per_class.select(
        "depth_class",
        "events",
        (F.col("events") / total).alias("share"),
        "mean_magnitude",
        "max_magnitude",
    )


def top_events_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest distinct clean events of each year, ties at the cut kept."""
    ranked = top_ranked_with_ties(clean_history_frame(spark, data_dir), "Year", "magnitude", k)
    return ranked.select(
        "Year", "rank", "id", "date", "latitude", "longitude", "depth", "magnitude"
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 0.1 magnitude step, and cumulative counts at or above each step.

    Steps run from the smallest to the largest magnitude, empty steps
    included, so the step table is generated from the two extremes.
    """
    mags = clean_history_frame(spark, data_dir).select(
        finite_or_null("magnitude").alias("m")
    ).where(F.col("m").isNotNull())
    k0 = F.floor(F.col("m") * F.lit(10.0))
    step = (
        F.when(F.col("m") < k0 / F.lit(10.0), k0 - 1)
        .when(F.col("m") >= (k0 + 1) / F.lit(10.0), k0 + 1)
        .otherwise(k0)
    )
    # One pass over the catalogue; the small per-step table is then reused
    # for the bounds, the step range and the cumulative counts.
    per_step = materialise(
        mags.groupBy(step.alias("k")).agg(F.count(F.lit(1)).alias("events_in_step")),
        "magnitude_steps",
    )
    bounds = per_step.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        # No finite magnitude at all: an empty table with the result columns.
        return per_step.where(F.lit(False)).select(
            F.lit(None).cast("double").alias("threshold"),
            F.col("events_in_step").cast("bigint"),
            F.col("events_in_step").cast("bigint").alias("events_at_least"),
        )
    # Cumulative count from the top step down, over steps with events only; the
    # empty steps above each one are filled in afterwards with the same count.
    down = Window.orderBy(F.col("k").desc())
    full = per_step.select(
        "k",
        "events_in_step",
        F.sum("events_in_step").over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("at_least"),
        F.coalesce(F.lead("k").over(down) + 1, F.col("k")).alias("from"),
    ).withColumn("step", F.explode(F.sequence("from", "k")))
    return full.select(
        (F.col("step") / F.lit(10.0)).alias("threshold"),
        F.when(F.col("step") == F.col("k"), F.col("events_in_step")).otherwise(0).cast("bigint").alias("events_in_step"),
        F.col("at_least").cast("bigint").alias("events_at_least"),
    )


def review_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed, automatic and other records per year, with the reviewed share."""
    raw = raw_catalog(spark, data_dir)
    status = normalise_label("status")
    counts = (
        raw.withColumn("Year", F.year(day_first_date("date")).cast("int"))
        .where(F.col("Year").isNotNull())
        .groupBy("Year")
        .agg(
            F.count(F.when(status == "reviewed", 1)).alias("reviewed"),
            F.count(F.when(status == "automatic", 1)).alias("automatic"),
            F.count(F.lit(1)).alias("_all"),
        )
    )
    return counts.select(
        "Year",
        "reviewed",
        "automatic",
        (F.col("_all") - F.col("reviewed") - F.col("automatic")).alias("other"),
        (F.col("reviewed") / F.col("_all")).alias("reviewed_share"),
    )


def network_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-quality indicators per reporting network."""
    raw = raw_catalog(spark, data_dir)

    def good(c: str):
        return finite_or_null(to_number(c))

    return (
        raw.withColumn("code", normalise_code("source"))
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(good("root_mean_square")).alias("mean_rms"),
            F.avg(good("azimuthal_gap")).alias("mean_gap"),
            F.avg(good("horizontal_error")).alias("mean_horizontal_error"),
            F.avg(good("depth_error")).alias("mean_depth_error"),
            F.count(good("azimuthal_gap")).alias("_gaps"),
        )
        .select(
            "code",
            "rows",
            "mean_rms",
            "mean_gap",
            "mean_horizontal_error",
            "mean_depth_error",
            (F.col("_gaps") / F.col("rows")).alias("gap_coverage"),
        )
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate depth quantiles of the clean catalogue (rank error <= n/10000)."""
    probs = list(DEPTH_QUANTILE_PROBABILITIES)
    q = F.percentile_approx(
        finite_or_null("depth"), F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY
    )
    filled = F.coalesce(q, F.array_repeat(F.lit(None).cast("double"), len(probs)))
    return (
        clean_history_frame(spark, data_dir)
        .agg(filled.alias("q"))
        .select(F.posexplode("q").alias("i", "depth"))
        .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "depth")
    )


def approx_distinct_ids_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct ids per year, from a HyperLogLog++ sketch."""
    return (
        _with_year(typed_history(spark, data_dir))
        .where(F.col("id").isNotNull())
        .groupBy("Year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("id", rsd=DISTINCT_RSD).alias("distinct_ids"),
        )
    )


def approx_magnitude_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median magnitude per year from a quantile sketch."""
    return (
        _with_year(typed_history(spark, data_dir))
        .where(F.col("magnitude").isNotNull() & ~F.isnan("magnitude"))
        .groupBy("Year")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx("magnitude", 0.5, QUANTILE_ACCURACY).alias("median_magnitude"),
        )
    )


def yearly_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, typed rows kept and dropped by cleaning."""
    typed = typed_history(spark, data_dir)
    kept = ~incomplete_condition(typed)
    return (
        _with_year(typed)
        .groupBy("Year")
        .agg(
            F.count(F.lit(1)).alias("typed_rows"),
            F.count(F.when(kept, 1)).alias("clean_rows"),
        )
        .select(
            "Year",
            "typed_rows",
            "clean_rows",
            (F.col("typed_rows") - F.col("clean_rows")).alias("dropped_rows"),
            ((F.col("typed_rows") - F.col("clean_rows")) / F.col("typed_rows")).alias(
                "dropped_share"
            ),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names).

TYPE_HISTORY_SQL = R.TYPED_HISTORY

CLEAN_HISTORY_SQL = R.CLEAN_HISTORY

YEARLY_SUMMARY_SQL = f"""
SELECT Year, count(*) AS Count, avg(magnitude) AS AVG_Magnitude,
       max(magnitude) AS MAX_Magnitude
FROM ({R.TYPED_HISTORY}) t WHERE Year IS NOT NULL
GROUP BY Year
HAVING count(magnitude) > 0 AND NOT bool_or(coalesce(isnan(magnitude), false))
"""

YEARLY_SUMMARY_CLEAN_ONLY_SQL = f"""
SELECT Year, count(*) AS Count, avg(magnitude) AS AVG_Magnitude,
       max(magnitude) AS MAX_Magnitude
FROM ({R.CLEAN_HISTORY}) t GROUP BY Year
"""

YEARLY_SUMMARY_BY_TYPE_SQL = f"""
SELECT Year, {R.label('type')} AS event_type, count(*) AS events,
       avg({R.not_nan('magnitude')}) AS mean_magnitude,
       max({R.not_nan('magnitude')}) AS max_magnitude
FROM ({R.TYPED_HISTORY}) t WHERE Year IS NOT NULL GROUP BY ALL
"""

YEARLY_SUMMARY_BY_MAGNITUDE_TYPE_SQL = f"""
SELECT *, events / sum(events) OVER (PARTITION BY Year) AS share FROM (
  SELECT Year, {R.code('magnitude_type')} AS scale, count(*) AS events,
         avg({R.not_nan('magnitude')}) AS mean_magnitude,
         max({R.not_nan('magnitude')}) AS max_magnitude
  FROM ({R.TYPED_HISTORY}) t WHERE Year IS NOT NULL GROUP BY ALL) s
"""

NETWORK_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {R.code('source')} AS code, {R.num('magnitude')} AS magnitude,
         {R.year_of('date')} AS Year
  FROM quake_catalog),
agg AS (
  SELECT code, count(*) AS events, avg({R.not_nan('magnitude')}) AS mean_magnitude,
         max({R.not_nan('magnitude')}) AS max_magnitude, min(Year) AS first_year,
         max(Year) AS last_year
  FROM t GROUP BY code)
SELECT a.code, n.name, n.kind, a.events, a.events / sum(a.events) OVER () AS share,
       a.mean_magnitude, a.max_magnitude, a.first_year, a.last_year
FROM agg a LEFT JOIN seismic_networks n ON upper(n.code) = a.code
"""

CATALOG_SUMMARY_CUBE_SQL = f"""
SELECT year, network, event_type, grouping(year) = 0 AS by_year, grouping(network) = 0 AS by_network,
       grouping(event_type) = 0 AS by_type, count(*) AS events,
       avg({R.not_nan('magnitude')}) AS mean_magnitude, max({R.not_nan('magnitude')}) AS max_magnitude
FROM (SELECT {R.year_of('date')} AS year, {R.code('source')} AS network, {R.label('type')} AS event_type,
             {R.num('magnitude')} AS magnitude FROM quake_catalog) t
GROUP BY CUBE (year, network, event_type)
"""

MONTHLY_EVENT_COUNTS_SQL = f"""
SELECT Year, {R.month_of('date')} AS month, count(*) AS events,
       count({R.not_nan('magnitude')}) AS with_magnitude,
       max({R.not_nan('magnitude')}) AS max_magnitude
FROM ({R.TYPED_HISTORY}) t WHERE Year IS NOT NULL GROUP BY ALL
"""

DEPTH_CLASS_SUMMARY_SQL = f"""
SELECT depth_class, count(*) AS events, count(*) / sum(count(*)) OVER () AS share,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM (SELECT *, CASE WHEN depth < 70 THEN 'shallow' WHEN depth < 300 THEN 'intermediate'
                     ELSE 'deep' END AS depth_class
      FROM ({R.CLEAN_HISTORY}) c) t
GROUP BY depth_class
"""

TOP_EVENTS_PER_YEAR_SQL = f"""
SELECT Year, rank, id, date, latitude, longitude, depth, magnitude FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY Year ORDER BY magnitude DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM ({R.CLEAN_HISTORY}) c) d) r
WHERE rank <= 10
"""

MAGNITUDE_FREQUENCY_SQL = f"""
WITH m AS (
  SELECT magnitude AS m FROM ({R.CLEAN_HISTORY}) c WHERE isfinite(magnitude)),
s AS (
  SELECT CASE WHEN m < floor(m * 10.0) / 10.0 THEN floor(m * 10.0) - 1
              WHEN m >= (floor(m * 10.0) + 1) / 10.0 THEN floor(m * 10.0) + 1
              ELSE floor(m * 10.0) END AS k
  FROM m),
steps AS (SELECT range AS k FROM range((SELECT CAST(min(k) AS BIGINT) FROM s),
                                       (SELECT CAST(max(k) AS BIGINT) FROM s) + 1))
SELECT steps.k / 10.0 AS threshold,
       (SELECT count(*) FROM s WHERE s.k = steps.k) AS events_in_step,
       (SELECT count(*) FROM s WHERE s.k >= steps.k) AS events_at_least
FROM steps
"""

REVIEW_STATUS_BY_YEAR_SQL = f"""
SELECT Year, reviewed, automatic, total - reviewed - automatic AS other,
       reviewed / total AS reviewed_share FROM (
  SELECT {R.year_of('date')} AS Year,
         count(*) FILTER (WHERE {R.label('status')} = 'reviewed') AS reviewed,
         count(*) FILTER (WHERE {R.label('status')} = 'automatic') AS automatic,
         count(*) AS total
  FROM quake_catalog GROUP BY 1) t
WHERE Year IS NOT NULL
"""

NETWORK_QUALITY_SUMMARY_SQL = f"""
SELECT code, "rows", mean_rms, mean_gap, mean_horizontal_error, mean_depth_error,
       gaps / "rows" AS gap_coverage FROM (
  SELECT {R.code('source')} AS code, count(*) AS "rows",
         avg({R.finite(R.num('root_mean_square'))}) AS mean_rms,
         avg({R.finite(R.num('azimuthal_gap'))}) AS mean_gap,
         avg({R.finite(R.num('horizontal_error'))}) AS mean_horizontal_error,
         avg({R.finite(R.num('depth_error'))}) AS mean_depth_error,
         count({R.finite(R.num('azimuthal_gap'))}) AS gaps
  FROM quake_catalog GROUP BY 1) t
"""

YEARLY_CLEANING_LOSS_SQL = f"""
SELECT Year, typed_rows, clean_rows, typed_rows - clean_rows AS dropped_rows,
       (typed_rows - clean_rows) / typed_rows AS dropped_share FROM (
  SELECT t.Year, count(*) AS typed_rows,
         count(*) FILTER (WHERE date IS NOT NULL AND latitude IS NOT NULL
             AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
             AND type IS NOT NULL AND depth IS NOT NULL AND NOT isnan(depth)
             AND magnitude IS NOT NULL AND NOT isnan(magnitude)
             AND magnitude_type IS NOT NULL AND horizontal_distance IS NOT NULL
             AND horizontal_error IS NOT NULL AND id IS NOT NULL) AS clean_rows
  FROM ({R.TYPED_HISTORY}) t WHERE Year IS NOT NULL GROUP BY t.Year) s
"""
