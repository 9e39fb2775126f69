"""The text-reading rules written as DuckDB SQL expressions.

The reference SQL that tests compare each job with is written for DuckDB over
the raw tables.  These builders spell the same rules as
``quakelake.functions.parse`` so that every query's SQL reads its input the
same way.  They only format text; nothing here runs a query.
"""

from __future__ import annotations

WS_CHARS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"
NUMBER_RE = (
    r"[ \t\n\x0B\f\r]*[+-]?"
    r"(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
    r"[ \t\n\x0B\f\r]*"
)
INSTANT_RE = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+]00:00)"
)


def trim_ws(x: str) -> str:
    return f"trim({x}, {WS_CHARS})"


def num(x: str) -> str:
    """Text to DOUBLE under the number rule; NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') "
        f"THEN TRY_CAST({trim_ws(x)} AS DOUBLE) END)"
    )


def finite(x: str) -> str:
    """The DOUBLE when finite, else NULL."""
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def not_nan(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def day_first(x: str) -> str:
    """Date of exact dd/MM/yyyy text naming a real day."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def year_of(x: str) -> str:
    return f"CAST(year({day_first(x)}) AS INTEGER)"


def month_of(x: str) -> str:
    return f"CAST(month({day_first(x)}) AS INTEGER)"


def instant(x: str) -> str:
    """Instant of ISO 8601 UTC text, as a naive UTC TIMESTAMP."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{INSTANT_RE}') "
        f"THEN CAST(timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)) AS TIMESTAMP) END)"
    )


def code(x: str) -> str:
    return f"upper({trim_ws(x)})"


def label(x: str) -> str:
    return f"lower({trim_ws(x)})"


def blank(x: str) -> str:
    return f"({x} IS NOT NULL AND {trim_ws(x)} = '')"


TYPED_HISTORY = f"""
SELECT date, {num('latitude')} AS latitude, {num('longitude')} AS longitude, type,
       {num('depth')} AS depth, {num('magnitude')} AS magnitude, magnitude_type,
       horizontal_distance, horizontal_error, id, {year_of('date')} AS Year
FROM quake_catalog
"""

CLEAN_HISTORY = f"""
SELECT * FROM ({TYPED_HISTORY}) t
WHERE date IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND type IS NOT NULL
  AND depth IS NOT NULL AND NOT isnan(depth) AND magnitude IS NOT NULL
  AND NOT isnan(magnitude) AND magnitude_type IS NOT NULL
  AND horizontal_distance IS NOT NULL AND horizontal_error IS NOT NULL
  AND id IS NOT NULL AND Year IS NOT NULL
"""

CLEAN_FEED = f"""
SELECT * FROM (
  SELECT time AS date, {num('latitude')} AS latitude, {num('longitude')} AS longitude,
         {num('depth')} AS depth, {num('mag')} AS magnitude
  FROM quake_feed) f
WHERE date IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND depth IS NOT NULL
  AND NOT isnan(depth) AND magnitude IS NOT NULL AND NOT isnan(magnitude)
"""

FEED_COLUMNS = (
    "time latitude longitude depth mag mag_type nst gap dmin rms net id updated place "
    "type horizontal_error depth_error mag_error mag_nst status location_source mag_source"
).split()

# Latest version per id: latest readable updated instant (unreadable counts
# as oldest), then the greatest row by its columns as text, NULL lowest.
LATEST_FEED = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY {instant('updated')} DESC NULLS LAST,
               {', '.join(f'{c} DESC NULLS LAST' for c in FEED_COLUMNS)}) AS rn,
      count(DISTINCT updated) OVER (PARTITION BY id) AS versions,
      count(*) OVER (PARTITION BY id) AS "rows"
  FROM quake_feed WHERE id IS NOT NULL) t
WHERE rn = 1
"""
