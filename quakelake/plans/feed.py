"""Feed jobs: cleaning, latest versions, revision audits and feed summaries.

The feed delivers each event several times as it is revised.  Reducing it to
one row per event uses an aggregate, ``max`` over a struct whose first field
is the publication instant, rather than a window: Spark combines the versions
inside each task before the shuffle, so an event (or network) with a huge
number of rows never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions.geo import haversine_km
from quakelake.functions.parse import (
    finite_or_null,
    instant_fraction,
    instant_utc_day,
    normalise_code,
    normalise_label,
    to_instant,
    to_number,
)
from quakelake.operators.cleaning import clean_feed_rows
from quakelake.operators.versions import latest_by
from quakelake.plans import sqlrules as R
from quakelake.plans.catalog import clean_history_frame
from quakelake.sources.tables import FEED, NETWORKS, read_table

# Columns of the raw feed, in table order.
FEED_COLUMNS = tuple(
    "time latitude longitude depth mag mag_type nst gap dmin rms net id updated place "
    "type horizontal_error depth_error mag_error mag_nst status location_source mag_source".split()
)
# Prefix of places given relative to a coast instead of a town.
COAST_PREFIX = "off the coast of "


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows under catalogue names, measures as doubles, incomplete rows
    removed; every version and repeat of an event is kept."""
    return clean_feed_rows(raw_feed(spark, data_dir))


def version_order(df: DataFrame) -> list[Column]:
    """Ordering of feed versions: publication instant (unreadable lowest) to
    the nanosecond, then every raw column as text, NULL lowest."""
    published = to_instant("updated")
    fraction = F.when(published.isNotNull(), instant_fraction("updated"))
    return [published.alias("_published"), fraction.alias("_fraction")] + [
        F.col(c) for c in FEED_COLUMNS
    ]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per non-NULL id: its latest version.

    One aggregate by id; the result keeps that partitioning, so joins on id
    need no new shuffle.
    """
    keyed = raw.where(F.col("id").isNotNull())
    return latest_by(keyed, "id", version_order(keyed), FEED_COLUMNS)


def version_counts(raw: DataFrame) -> DataFrame:
    """Per non-NULL id, its number of versions and of delivered rows."""
    per_version = raw.where(F.col("id").isNotNull()).groupBy("id", "updated").agg(F.count(F.lit(1)).alias("n"))
    return per_version.groupBy("id").agg(F.count("updated").alias("versions"), F.sum("n").alias("rows"))


def feed_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published version of each feed event."""
    raw = raw_feed(spark, data_dir)
    return latest_versions(raw).join(version_counts(raw), "id").select(*FEED_COLUMNS, "versions", "rows")


def month_starts(first: date, last: date) -> list[datetime]:
    """00:00 UTC on the first day of each month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in months]


def states_at(raw: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """The latest version of each event among those published by each instant, which is ``as_of``.

    Instants without a time zone are UTC.  Of each event, only the best version
    that became known between two instants is kept, so an event takes part with
    at most one row for each instant, however often it was revised.  Each of
    them holds from its instant until a better one is known.
    """
    times = sorted({t if t.tzinfo else t.replace(tzinfo=timezone.utc) for t in instants})
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    known_times = F.array(*[F.timestamp_micros(F.lit((t - epoch) // timedelta(microseconds=1)).cast("long")) for t in times]).cast("array<timestamp>")
    rows = raw.where(F.col("id").isNotNull())
    published, finer = to_instant("updated"), F.substring(instant_fraction("updated"), 7, 3)
    late = F.filter(known_times, lambda t: (t < published) | ((t == published) & (finer > "000")))
    # A version whose instant can't be read was known all along.
    since = F.when(published.isNull(), 0).otherwise(F.size(late)).alias("since")
    best = (
        rows.select("id", since, F.struct(*version_order(rows)).alias("version"))
        .where(F.col("since") < len(times))
        .groupBy("id", "since")
        .agg(F.max("version").alias("version"))
    )
    by_id = Window.partitionBy("id").orderBy("since")
    until = F.coalesce(F.lead("since").over(by_id), F.lit(len(times)))
    held = best.select("since", until.alias("until"), F.max("version").over(by_id).alias("version"))
    return held.select(
        F.explode(F.slice(known_times, F.col("since") + 1, F.col("until") - F.col("since"))).alias("as_of"),
        *[F.col(f"version.{c}").alias(c) for c in FEED_COLUMNS],
    )


def feed_state_at(spark: SparkSession, data_dir: str, instants: Sequence[datetime] | None = None) -> DataFrame:
    """The feed as it stood at past moments, by default at the start of each month of its year."""
    if instants is None:
        instants = month_starts(date(2024, 2, 1), date(2025, 1, 1))
    return states_at(raw_feed(spark, data_dir), instants)


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: rows, versions, first and last publication, magnitude change
    from the earliest to the latest version, and whether it became reviewed."""
    raw = raw_feed(spark, data_dir).where(F.col("id").isNotNull())
    published = to_instant("updated")
    version = F.struct(*version_order(raw))
    picked = raw.groupBy("id").agg(
        F.min(published).alias("first_published"),
        F.max(published).alias("last_published"),
        F.max(version).alias("_last"),
        F.min(version).alias("_first"),
    )
    stats = picked.join(version_counts(raw), "id")
    last_mag = to_number(F.col("_last.mag"))
    first_mag = to_number(F.col("_first.mag"))
    bad = (
        last_mag.isNull() | first_mag.isNull() | F.isnan(last_mag) | F.isnan(first_mag)
    )
    became = (normalise_label(F.col("_last.status")) == F.lit("reviewed")) & ~F.coalesce(
        normalise_label(F.col("_first.status")) == F.lit("reviewed"), F.lit(False)
    )
    return stats.select(
        "id",
        "rows",
        "versions",
        "first_published",
        "last_published",
        F.when(~bad, last_mag - first_mag).alias("magnitude_change"),
        F.coalesce(became, F.lit(False)).alias("became_reviewed"),
    )


def feed_update_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and events per whole day of delay between event and publication."""
    raw = raw_feed(spark, data_dir)
    t, u = to_instant("time"), to_instant("updated")
    lag = F.floor((F.unix_micros(u) - F.unix_micros(t)) / F.lit(86_400_000_000))
    per_lag = (
        raw.where(t.isNotNull() & u.isNotNull())
        .groupBy(lag.cast("bigint").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("events"))
    )
    # The window runs over the per-lag rows only.
    total = F.sum("rows").over(Window.partitionBy())
    return per_lag.withColumn("share", F.col("rows") / total)


def _finite_mag() -> Column:
    return finite_or_null(to_number("mag"))


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day of the latest version's origin time."""
    latest = latest_versions(raw_feed(spark, data_dir))
    return (
        latest.withColumn("day", instant_utc_day("time"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg(_finite_mag()).alias("mean_mag"),
            F.max(_finite_mag()).alias("max_mag"),
        )
    )


def place_region(place: Column) -> Column:
    """Region named by a free-text place: the part after the last comma, the
    rest after 'off the coast of ', or the whole normalised text."""
    norm = F.lower(F.trim(F.regexp_replace(place, r"(?U)\s+", " ")))
    after_comma = F.trim(F.substring_index(norm, ",", -1))
    region = (
        F.when(F.instr(norm, ",") > 0, after_comma)
        .when(norm.startswith(COAST_PREFIX), F.substring(norm, len(COAST_PREFIX) + 1, 1 << 30))
        .otherwise(norm)
    )
    return F.when(place.isNotNull() & (norm != F.lit("")), region)


def feed_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and largest magnitude per region parsed from the place text."""
    latest = latest_versions(raw_feed(spark, data_dir))
    return latest.groupBy(place_region(F.col("place")).alias("region")).agg(
        F.count(F.lit(1)).alias("events"), F.max(_finite_mag()).alias("max_mag")
    )


def feed_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per contributing network (latest versions), names and review share."""
    latest = latest_versions(raw_feed(spark, data_dir))
    per_code = latest.groupBy(normalise_code("net").alias("code")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(_finite_mag()).alias("mean_mag"),
        F.count(F.when(normalise_label("status") == "reviewed", 1)).alias("_reviewed"),
    )
    networks = read_table(spark, data_dir, NETWORKS).select(
        F.upper("code").alias("code"), "name", "kind"
    )
    return per_code.join(networks, "code", "left").select(
        "code",
        "name",
        "kind",
        "events",
        "mean_mag",
        (F.col("_reviewed") / F.col("events")).alias("reviewed_share"),
    )


def catalog_events(clean: DataFrame) -> DataFrame:
    """One clean catalogue row per id: the row with the largest magnitude,
    remaining ties to the greatest row in column order."""
    keyed = clean.where(F.col("id").isNotNull())
    order = [F.col("magnitude").alias("_largest")] + [F.col(c) for c in clean.columns]
    return latest_by(keyed, "id", order, [c for c in clean.columns if c != "id"])


def feed_catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue values beside the latest feed version for every shared id."""
    cat = catalog_events(clean_history_frame(spark, data_dir)).select(
        "id",
        F.col("magnitude").alias("catalog_magnitude"),
        F.col("depth").alias("catalog_depth"),
        F.col("latitude").alias("_clat"),
        F.col("longitude").alias("_clon"),
    )
    feed = latest_versions(raw_feed(spark, data_dir)).select(
        "id",
        to_number("mag").alias("feed_magnitude"),
        to_number("depth").alias("feed_depth"),
        to_number("latitude").alias("_flat"),
        to_number("longitude").alias("_flon"),
    )

    def valid(*cols: str) -> Column:
        ok = F.lit(True)
        for c in cols:
            ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
        return ok

    moved = haversine_km(F.col("_clat"), F.col("_clon"), F.col("_flat"), F.col("_flon"))
    return cat.join(feed, "id").select(
        "id",
        "catalog_magnitude",
        "feed_magnitude",
        F.when(
            valid("catalog_magnitude", "feed_magnitude"),
            F.col("feed_magnitude") - F.col("catalog_magnitude"),
        ).alias("magnitude_change"),
        "catalog_depth",
        "feed_depth",
        F.when(valid("_clat", "_clon", "_flat", "_flon"), moved).alias("moved_km"),
    )


def latest_clean_feed_events(raw: DataFrame) -> DataFrame:
    """Latest feed version per id, typed as in feed cleaning and dropped when
    any of its five values is NULL or NaN."""
    typed = latest_versions(raw).select(
        "id",
        F.col("time").alias("date"),
        to_number("latitude").alias("latitude"),
        to_number("longitude").alias("longitude"),
        to_number("depth").alias("depth"),
        to_number("mag").alias("magnitude"),
    )
    return typed.dropna(subset=["date", "latitude", "longitude", "depth", "magnitude"])


def feed_magnitude_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC month and magnitude scale (latest versions), with the
    scale's share of the month, to compare the feed's scale mix over time."""
    latest = latest_versions(raw_feed(spark, data_dir))
    per_scale = (
        latest.where(to_instant("time").isNotNull())
        .groupBy(F.substring("time", 1, 7).alias("month"), normalise_code("mag_type").alias("scale"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    # The window runs over the aggregated (month, scale) rows only.
    return per_scale.withColumn(
        "share", F.col("events") / F.sum("events").over(Window.partitionBy("month"))
    )


def network_magnitude_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed network, how the latest feed magnitude of events shared with
    the catalogue differs from the catalogue magnitude: events compared, mean
    and mean absolute change, over changes computed from readable values."""
    cat = catalog_events(clean_history_frame(spark, data_dir)).select(
        "id", F.col("magnitude").alias("_catalog")
    )
    feed = latest_versions(raw_feed(spark, data_dir)).select(
        "id", normalise_code("net").alias("code"), to_number("mag").alias("_feed")
    )
    change = F.col("_feed") - F.col("_catalog")
    usable = F.col("_feed").isNotNull() & ~F.isnan("_feed")
    return (
        cat.join(feed, "id")
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("shared_events"),
            F.count(F.when(usable, 1)).alias("compared"),
            F.avg(F.when(usable, change)).alias("mean_change"),
            F.avg(F.when(usable, F.abs(change))).alias("mean_abs_change"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CLEAN_FEED_SQL = R.CLEAN_FEED

FEED_LATEST_VERSIONS_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)}, versions, "rows" FROM ({R.LATEST_FEED}) l
"""

_FIRST_FEED = R.LATEST_FEED.replace("DESC NULLS LAST", "ASC NULLS FIRST")

FEED_REVISION_HISTORY_SQL = f"""
WITH s AS (
  SELECT id, count(*) AS "rows", count(DISTINCT updated) AS versions,
         min({R.instant('updated')}) AS first_published,
         max({R.instant('updated')}) AS last_published
  FROM quake_feed WHERE id IS NOT NULL GROUP BY id),
l AS (SELECT id, {R.num('mag')} AS m, {R.label('status')} AS st FROM ({R.LATEST_FEED}) x),
f AS (SELECT id, {R.num('mag')} AS m, {R.label('status')} AS st FROM ({_FIRST_FEED}) y)
SELECT s.id, s."rows", s.versions, s.first_published, s.last_published,
       CASE WHEN l.m IS NULL OR f.m IS NULL OR isnan(l.m) OR isnan(f.m) THEN NULL
            ELSE l.m - f.m END AS magnitude_change,
       coalesce(l.st = 'reviewed' AND NOT coalesce(f.st = 'reviewed', false), false)
           AS became_reviewed
FROM s JOIN l USING (id) JOIN f USING (id)
"""

FEED_UPDATE_LAG_PROFILE_SQL = f"""
SELECT lag_days, count(*) AS "rows", count(DISTINCT id) AS events,
       count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT id, CAST(floor((epoch_us({R.instant('updated')}) - epoch_us({R.instant('time')}))
                        / 86400000000.0) AS BIGINT) AS lag_days
  FROM quake_feed
  WHERE {R.instant('updated')} IS NOT NULL AND {R.instant('time')} IS NOT NULL) t
GROUP BY lag_days
"""

FEED_DAILY_COUNTS_SQL = f"""
SELECT CAST(substr(time, 1, 10) AS DATE) AS day, count(*) AS events,
       avg({R.finite(R.num('mag'))}) AS mean_mag, max({R.finite(R.num('mag'))}) AS max_mag
FROM ({R.LATEST_FEED}) l WHERE {R.instant('time')} IS NOT NULL GROUP BY 1
"""

_NORM_PLACE = r"lower(trim(regexp_replace(place, '\s+', ' ', 'g')))"

FEED_REGION_COUNTS_SQL = f"""
SELECT CASE WHEN place IS NULL OR {_NORM_PLACE} = '' THEN NULL
            WHEN strpos({_NORM_PLACE}, ',') > 0
              THEN trim(regexp_extract({_NORM_PLACE}, '[^,]*$'))
            WHEN starts_with({_NORM_PLACE}, 'off the coast of ')
              THEN substr({_NORM_PLACE}, 18)
            ELSE {_NORM_PLACE} END AS region,
       count(*) AS events, max({R.finite(R.num('mag'))}) AS max_mag
FROM ({R.LATEST_FEED}) l GROUP BY 1
"""

FEED_NETWORK_SUMMARY_SQL = f"""
SELECT a.code, n.name, n.kind, a.events, a.mean_mag, a.reviewed / a.events AS reviewed_share
FROM (SELECT {R.code('net')} AS code, count(*) AS events,
             avg({R.finite(R.num('mag'))}) AS mean_mag,
             count(*) FILTER (WHERE {R.label('status')} = 'reviewed') AS reviewed
      FROM ({R.LATEST_FEED}) l GROUP BY 1) a
LEFT JOIN seismic_networks n ON upper(n.code) = a.code
"""

CATALOG_EVENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY magnitude DESC, date DESC,
      latitude DESC, longitude DESC, type DESC, depth DESC, magnitude DESC,
      magnitude_type DESC, horizontal_distance DESC, horizontal_error DESC, Year DESC) AS rn
  FROM ({R.CLEAN_HISTORY}) c) t WHERE rn = 1
"""

FEED_CATALOG_REVISIONS_SQL = f"""
WITH c AS ({CATALOG_EVENTS_SQL}),
f AS (SELECT id, {R.num('mag')} AS fm, {R.num('depth')} AS fd, {R.num('latitude')} AS fla,
             {R.num('longitude')} AS flo FROM ({R.LATEST_FEED}) l)
SELECT c.id, c.magnitude AS catalog_magnitude, f.fm AS feed_magnitude,
       CASE WHEN f.fm IS NULL OR isnan(f.fm) THEN NULL ELSE f.fm - c.magnitude END
           AS magnitude_change,
       c.depth AS catalog_depth, f.fd AS feed_depth,
       CASE WHEN f.fla IS NULL OR f.flo IS NULL OR isnan(f.fla) OR isnan(f.flo) THEN NULL
            ELSE 2 * 6371.0 * asin(sqrt(pow(sin(radians(f.fla - c.latitude) / 2), 2)
                 + cos(radians(c.latitude)) * cos(radians(f.fla))
                 * pow(sin(radians(f.flo - c.longitude) / 2), 2))) END AS moved_km
FROM c JOIN f USING (id)
"""

FEED_MAGNITUDE_TYPE_MIX_SQL = f"""
SELECT month, scale, events, events / sum(events) OVER (PARTITION BY month) AS share FROM (
  SELECT substr(time, 1, 7) AS month, {R.code('mag_type')} AS scale, count(*) AS events
  FROM ({R.LATEST_FEED}) l WHERE {R.instant('time')} IS NOT NULL GROUP BY 1, 2) t
"""

NETWORK_MAGNITUDE_BIAS_SQL = f"""
WITH c AS ({CATALOG_EVENTS_SQL}),
f AS (SELECT id, {R.code('net')} AS code, {R.num('mag')} AS fm FROM ({R.LATEST_FEED}) l)
SELECT f.code, count(*) AS shared_events,
       count(*) FILTER (WHERE f.fm IS NOT NULL AND NOT isnan(f.fm)) AS compared,
       avg(CASE WHEN f.fm IS NOT NULL AND NOT isnan(f.fm) THEN f.fm - c.magnitude END) AS mean_change,
       avg(CASE WHEN f.fm IS NOT NULL AND NOT isnan(f.fm) THEN abs(f.fm - c.magnitude) END)
           AS mean_abs_change
FROM c JOIN f USING (id) GROUP BY f.code
"""

FEED_STATE_AT_SQL = f"""
WITH s AS (SELECT unnest(range(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH)) AS as_of),
f AS (SELECT DISTINCT *, {R.instant('updated')} AS p FROM quake_feed WHERE id IS NOT NULL),
k AS (SELECT * FROM s JOIN f ON p IS NULL OR p < as_of
         OR (p = as_of AND rpad(substr(regexp_extract(updated, '\\.(\\d+)', 1), 7), 3, '0') = '000'))
SELECT as_of, {', '.join(FEED_COLUMNS)} FROM k
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY p DESC NULLS LAST,
    CASE WHEN p IS NOT NULL THEN rpad(regexp_extract(updated, '\\.(\\d+)', 1), 9, '0') END DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in FEED_COLUMNS)}) = 1
"""
