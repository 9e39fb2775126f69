"""Data-quality audits: quarantined rows, field profiles, date shapes,
out-of-range positions, repeated rows, conflicting ids and unknown networks.

Profiles unpivot the table into (column, value) pairs and count each distinct
value once per task before the shuffle, so exact distinct counts for all
columns take a single pass, and a value that fills most of a column (NULL in
the sparse error columns) is combined early instead of piling on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.parse import (
    day_first_year,
    is_bad_number,
    is_blank,
    normalise_code,
    text_shape,
    to_instant,
    to_number,
)
from quakelake.operators.cleaning import failed_columns, incomplete_condition
from quakelake.plans import sqlrules as R
from quakelake.plans.catalog import raw_catalog, typed_history
from quakelake.plans.feed import FEED_COLUMNS, raw_feed
from quakelake.sources.tables import NETWORKS, publish, read_table
from quakelake.sources.workspace import fresh_dir

# Catalogue columns that hold numbers.
HISTORY_NUMERIC = (
    "latitude",
    "longitude",
    "depth",
    "depth_error",
    "depth_seismic_stations",
    "magnitude",
    "magnitude_error",
    "magnitude_seismic_stations",
    "azimuthal_gap",
    "horizontal_distance",
    "horizontal_error",
    "root_mean_square",
)
# Feed columns that hold numbers, and those that hold instants.
FEED_NUMERIC = (
    "latitude",
    "longitude",
    "depth",
    "mag",
    "nst",
    "gap",
    "dmin",
    "rms",
    "horizontal_error",
    "depth_error",
    "mag_error",
    "mag_nst",
)
FEED_INSTANTS = ("time", "updated")
# Columns that name contributing networks, per table.
NETWORK_CODE_COLUMNS = {
    "quake_catalog": ("source", "location_source", "magnitude_source"),
    "quake_feed": ("net", "location_source", "mag_source"),
}
FEED_CLEAN_FIELDS = (("date", "time"), ("latitude", "latitude"), ("longitude", "longitude"),
                     ("depth", "depth"), ("magnitude", "mag"))


def rejected_history_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Typed catalogue rows that cleaning removes, naming the failed columns;
    written to a quarantine table."""
    typed = typed_history(spark, data_dir)
    rejected = typed.where(incomplete_condition(typed)).withColumn(
        "failed_columns", failed_columns(typed)
    )
    return publish(rejected, target or fresh_dir(spark, "quarantine_history"))


def feed_rejections(raw: DataFrame) -> DataFrame:
    """Raw feed rows that feed cleaning removes, with the failed fields."""
    flags = []
    for name, src in FEED_CLEAN_FIELDS:
        if name == "date":
            bad = F.col(src).isNull()
        else:
            v = to_number(src)
            bad = v.isNull() | F.isnan(v)
        flags.append(F.when(bad, F.lit(name)))
    failed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        raw.withColumn("failed_columns", failed)
        .where(F.size("failed_columns") > 0)
        .select(*raw.columns, "failed_columns")
    )


def rejected_feed_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Feed rows that cleaning removes, raw text kept; written to a quarantine table."""
    rejected = feed_rejections(raw_feed(spark, data_dir))
    return publish(rejected, target or fresh_dir(spark, "quarantine_feed"))


def _value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n): every distinct value of every column, counted."""
    long = df.unpivot([], df.columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _sum_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))


def _profile(df: DataFrame, extra: dict[str, tuple[tuple[str, ...], Column]]) -> DataFrame:
    v = F.col("value")
    aggs = [
        F.sum("n").alias("rows"),
        _sum_where(v.isNull()).alias("null_values"),
        _sum_where(is_blank(v)).alias("blank_values"),
    ]
    for name, (cols, cond) in extra.items():
        applies = F.col("column_name").isin(*cols)
        aggs.append(F.when(F.max(applies), _sum_where(cond)).alias(name))
    aggs.append(F.count(v).alias("distinct_values"))
    return _value_counts(df).groupBy("column_name").agg(*aggs)


def history_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue column: missing, blank, unreadable and NaN values, and
    distinct texts."""
    v = F.col("value")
    number = to_number(v)
    bad = is_bad_number(v)
    return _profile(
        raw_catalog(spark, data_dir),
        {
            "bad_numbers": (HISTORY_NUMERIC, bad),
            "nan_values": (HISTORY_NUMERIC, number.isNotNull() & F.isnan(number)),
        },
    ).select(
        "column_name", "rows", "null_values", "blank_values", "bad_numbers", "nan_values",
        "distinct_values",
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: missing, blank, unreadable values and distinct texts."""
    v = F.col("value")
    present = v.isNotNull() & ~is_blank(v)
    is_number_col = F.col("column_name").isin(*FEED_NUMERIC)
    bad = F.when(is_number_col, is_bad_number(v)).otherwise(present & to_instant(v).isNull())
    return _profile(
        raw_feed(spark, data_dir), {"bad_values": (FEED_NUMERIC + FEED_INSTANTS, bad)}
    ).select("column_name", "rows", "null_values", "blank_values", "bad_values", "distinct_values")


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue dates grouped by shape (digits as 9, letters as a)."""
    raw = raw_catalog(spark, data_dir)
    return raw.groupBy(text_shape("date").alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(day_first_year("date")).alias("parsed_rows"),
        F.min("date").alias("example"),
    )


def out_of_range_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows whose latitude or longitude is a finite number out of range."""
    typed = typed_history(spark, data_dir)
    lat, lon = F.col("latitude"), F.col("longitude")

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    bad_lat = finite(lat) & (F.abs(lat) > F.lit(90.0))
    bad_lon = finite(lon) & (F.abs(lon) > F.lit(180.0))
    problem = (
        F.when(bad_lat & bad_lon, F.lit("both"))
        .when(bad_lat, F.lit("latitude"))
        .when(bad_lon, F.lit("longitude"))
    )
    return typed.where(bad_lat | bad_lon).select(
        "id", "date", "latitude", "longitude", problem.alias("problem")
    )


def sharing(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` may equal those of another row, and all that do.

    They are found by a hash, so most rows, which are alone, are never held in
    memory as a whole.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*columns))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    return hashed.join(shared, "_hash", "left_semi").drop("_hash")


def _row_copies(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def history_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows delivered more than once, with their number of copies."""
    raw = raw_catalog(spark, data_dir)
    return _row_copies(sharing(raw, raw.columns)).where(F.col("copies") >= 2)


def history_conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carrying more than one distinct catalogue row."""
    raw = raw_catalog(spark, data_dir).where(F.col("id").isNotNull())
    return (
        _row_copies(sharing(raw, ["id"]))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("magnitude")).alias("magnitudes"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("versions") >= 2)
    )


def orphan_network_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network codes in the catalogue or the feed that match no known network."""
    parts = []
    for table_name, cols in NETWORK_CODE_COLUMNS.items():
        df = read_table(spark, data_dir, table_name, cols).select(*cols)
        long = df.unpivot([], list(cols), "column_name", "raw_code").select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            normalise_code("raw_code").alias("code"),
        )
        parts.append(long)
    codes = parts[0].unionByName(parts[1])
    counted = (
        codes.where(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
        .groupBy("table_name", "column_name", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = read_table(spark, data_dir, NETWORKS).select(F.upper("code").alias("code"))
    return counted.join(known, "code", "left_anti").select("table_name", "column_name", "code", "rows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_HIST_COLS = (
    "date time latitude longitude type depth depth_error depth_seismic_stations magnitude "
    "magnitude_type magnitude_error magnitude_seismic_stations azimuthal_gap horizontal_distance "
    "horizontal_error root_mean_square id source location_source magnitude_source status"
).split()

REJECTED_HISTORY_ROWS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END,
    CASE WHEN type IS NULL THEN 'type' END,
    CASE WHEN depth IS NULL OR isnan(depth) THEN 'depth' END,
    CASE WHEN magnitude IS NULL OR isnan(magnitude) THEN 'magnitude' END,
    CASE WHEN magnitude_type IS NULL THEN 'magnitude_type' END,
    CASE WHEN horizontal_distance IS NULL THEN 'horizontal_distance' END,
    CASE WHEN horizontal_error IS NULL THEN 'horizontal_error' END,
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN Year IS NULL THEN 'Year' END], lambda x: x IS NOT NULL) AS failed_columns
FROM ({R.TYPED_HISTORY}) t
WHERE date IS NULL OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL
   OR isnan(longitude) OR type IS NULL OR depth IS NULL OR isnan(depth) OR magnitude IS NULL
   OR isnan(magnitude) OR magnitude_type IS NULL OR horizontal_distance IS NULL
   OR horizontal_error IS NULL OR id IS NULL OR Year IS NULL
"""

REJECTED_FEED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN time IS NULL THEN 'date' END,
      CASE WHEN {R.num('latitude')} IS NULL OR isnan({R.num('latitude')}) THEN 'latitude' END,
      CASE WHEN {R.num('longitude')} IS NULL OR isnan({R.num('longitude')}) THEN 'longitude' END,
      CASE WHEN {R.num('depth')} IS NULL OR isnan({R.num('depth')}) THEN 'depth' END,
      CASE WHEN {R.num('mag')} IS NULL OR isnan({R.num('mag')}) THEN 'magnitude' END],
      lambda x: x IS NOT NULL) AS failed_columns
  FROM quake_feed) t
WHERE len(failed_columns) > 0
"""


def _profile_sql(table: str, cols: list[str], extra) -> str:
    parts = []
    for c in cols:
        extras = ", ".join(e(c) for e in extra)
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS \"rows\", count(*) - count({c}) AS null_values, "
            f"count(*) FILTER (WHERE {R.blank(c)}) AS blank_values, {extras}, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _hist_bad(c: str) -> str:
    if c in HISTORY_NUMERIC:
        return (
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {R.blank(c)} "
            f"AND {R.num(c)} IS NULL) AS bad_numbers"
        )
    return "CAST(NULL AS BIGINT) AS bad_numbers"


def _hist_nan(c: str) -> str:
    if c in HISTORY_NUMERIC:
        return f"count(*) FILTER (WHERE isnan({R.num(c)})) AS nan_values"
    return "CAST(NULL AS BIGINT) AS nan_values"


def _feed_bad(c: str) -> str:
    if c in FEED_NUMERIC:
        cond = f"{R.num(c)} IS NULL"
    elif c in FEED_INSTANTS:
        cond = f"{R.instant(c)} IS NULL"
    else:
        return "CAST(NULL AS BIGINT) AS bad_values"
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {R.blank(c)} AND {cond}) AS bad_values"


HISTORY_FIELD_PROFILE_SQL = _profile_sql("quake_catalog", _HIST_COLS, [_hist_bad, _hist_nan])
FEED_FIELD_PROFILE_SQL = _profile_sql("quake_feed", list(FEED_COLUMNS), [_feed_bad])

DATE_SHAPE_PROFILE_SQL = f"""
SELECT regexp_replace(regexp_replace(date, '\\p{{Nd}}', '9', 'g'), '\\p{{L}}', 'a', 'g') AS shape,
       count(*) AS "rows", count({R.year_of('date')}) AS parsed_rows, min(date) AS example
FROM quake_catalog GROUP BY 1
"""

OUT_OF_RANGE_LOCATIONS_SQL = f"""
SELECT id, date, latitude, longitude,
       CASE WHEN bl AND bo THEN 'both' WHEN bl THEN 'latitude' ELSE 'longitude' END AS problem
FROM (SELECT *, coalesce(isfinite(latitude) AND abs(latitude) > 90, false) AS bl,
             coalesce(isfinite(longitude) AND abs(longitude) > 180, false) AS bo
      FROM ({R.TYPED_HISTORY}) t) x
WHERE bl OR bo
"""

HISTORY_REPEATED_ROWS_SQL = f"""
SELECT {', '.join(_HIST_COLS)}, count(*) AS copies FROM quake_catalog
GROUP BY ALL HAVING count(*) >= 2
"""

HISTORY_CONFLICTING_IDS_SQL = f"""
SELECT id, sum(copies) AS "rows", count(*) AS versions,
       coalesce(list_sort(list_distinct(list(magnitude) FILTER (WHERE magnitude IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS magnitudes,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses
FROM ({HISTORY_REPEATED_ROWS_SQL.replace('HAVING count(*) >= 2', '')}) d
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

ORPHAN_NETWORK_CODES_SQL = f"""
WITH codes AS (
  SELECT 'quake_catalog' AS table_name, 'source' AS column_name, {R.code('source')} AS code FROM quake_catalog
  UNION ALL SELECT 'quake_catalog', 'location_source', {R.code('location_source')} FROM quake_catalog
  UNION ALL SELECT 'quake_catalog', 'magnitude_source', {R.code('magnitude_source')} FROM quake_catalog
  UNION ALL SELECT 'quake_feed', 'net', {R.code('net')} FROM quake_feed
  UNION ALL SELECT 'quake_feed', 'location_source', {R.code('location_source')} FROM quake_feed
  UNION ALL SELECT 'quake_feed', 'mag_source', {R.code('mag_source')} FROM quake_feed)
SELECT table_name, column_name, code, count(*) AS "rows" FROM codes
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT upper(code) FROM seismic_networks)
GROUP BY ALL
"""
