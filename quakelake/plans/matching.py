"""Find which feed event and which catalogue event are the same earthquake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.geo import haversine_km
from quakelake.functions.parse import to_instant, to_number
from quakelake.plans.feed import latest_versions, raw_feed
from quakelake.plans.seismicity import DAY, catalog_origins, events_near
from quakelake.sources.tables import CATALOG, read_table
from quakelake.sources.workspace import materialise

PLACE = ("origin_time", "latitude", "longitude")


def located(feed: DataFrame) -> DataFrame:
    """``id`` and place of the latest versions with a readable time and position."""
    return feed.select("id", to_instant("time").alias("origin_time"), *[to_number(c).alias(c) for c in PLACE[1:]]).where(
        F.col("origin_time").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )


def matched_in_order(pairs: DataFrame) -> DataFrame:
    """The pairs of ``id`` and ``near_id`` that match when all are taken in the order of ``rank``.

    A pair matches if neither side is matched yet.  A pair that comes first for
    both of its sides is certain to match, whatever happens elsewhere.  Each
    round takes all of those at once and drops the pairs they rule out.
    """
    found = None
    while True:
        first = pairs.groupBy("id").agg(F.min("rank").alias("rank"))
        near_first = pairs.groupBy("near_id").agg(F.min("rank").alias("near_rank"))
        both = first.join(near_first, (F.col("rank.near_id") == F.col("near_id")) & (F.col("rank") == F.col("near_rank")))
        new = materialise(both.select("id", "near_id"), "matches")
        found = new if found is None else found.unionByName(new)
        pairs = materialise(pairs.join(new.select("id"), "id", "left_anti").join(new.select("near_id"), "near_id", "left_anti"), "open-pairs")
        if pairs.isEmpty():
            return found


def match_events(feed: DataFrame, catalog: DataFrame, seconds: float = 16.0, distance_km: float = 100.0) -> DataFrame:
    """Each row of ``feed`` (latest versions) with the raw ``catalog`` event that is the same earthquake.

    Equal ids match first.  The rest match by time and place, closest in time
    first, within ``seconds`` and ``distance_km``; no event matches twice.
    """
    ids = materialise(catalog.where("id IS NOT NULL").select("id").distinct(), "catalog-ids")
    origins = materialise(catalog_origins(catalog).select("id", *PLACE), "catalog-places")
    events = materialise(feed.select("id", "time", "latitude", "longitude"), "feed-events")
    places = located(events)
    same = events.select("id").join(ids, "id").select("id", F.col("id").alias("near_id"))

    gap = F.abs(F.unix_micros("origin_time") - F.unix_micros("near_origin_time"))
    km = haversine_km(*map(F.col, ("latitude", "longitude", "near_latitude", "near_longitude")))
    pairs = (  # the search compares whole seconds, so it looks one further
        events_near(places.join(ids, "id", "left_anti"), origins.join(events.select("id"), "id", "left_anti"), distance_km, (seconds + 1) / DAY)
        .where(gap <= seconds * 1e6)
        .select("id", "near_id", F.struct(gap.alias("gap"), km.alias("km"), "id", "near_id").alias("rank"))
    )
    matches = same.unionByName(matched_in_order(materialise(pairs, "near-pairs")))
    near = origins.select([F.col(c).alias(f"near_{c}") for c in origins.columns])
    measured = matches.join(places, "id").join(near, "near_id").select(
        "id", ((F.unix_micros("origin_time") - F.unix_micros("near_origin_time")) / 1e6).alias("seconds"), km.alias("km")
    )
    return events.select("id").join(matches, "id", "left").join(measured, "id", "left").select(
        "id", F.col("near_id").alias("catalog_id"), "seconds", "km"
    )


def match_feed_to_catalog(
    spark: SparkSession, data_dir: str, seconds: float = 16.0, distance_km: float = 100.0
) -> DataFrame:
    """The catalogue event behind each feed event, NULL where there is none."""
    return match_events(latest_versions(raw_feed(spark, data_dir)), read_table(spark, data_dir, CATALOG), seconds, distance_km)
