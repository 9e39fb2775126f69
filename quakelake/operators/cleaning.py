"""Typing and cleaning of raw catalogue and feed rows.

All steps are narrow: one projection and at most one filter per table, fused
by Catalyst into a single generated stage right after the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quakelake.functions.parse import (
    DAY_FIRST_FORMAT,
    DAY_FIRST_PATTERN,
    extract_year,
    parse_date,
    to_number,
)
from quakelake.sources.tables import require_columns

# Catalogue columns the cleaned table does not carry: timing, error and
# station details, network codes and review status.
HISTORY_DROPPED = (
    "time",
    "depth_error",
    "depth_seismic_stations",
    "magnitude_error",
    "magnitude_seismic_stations",
    "azimuthal_gap",
    "root_mean_square",
    "source",
    "location_source",
    "magnitude_source",
    "status",
)
# Catalogue columns every job needs.
HISTORY_REQUIRED = ("date", "latitude", "longitude", "depth", "magnitude")
# The four measures read as numbers.
MEASURES = ("latitude", "longitude", "depth", "magnitude")
# Feed columns every job needs, and their catalogue names.
FEED_RENAMES = {
    "time": "date",
    "latitude": "latitude",
    "longitude": "longitude",
    "depth": "depth",
    "mag": "magnitude",
}


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep only the named columns, in that order; a missing name is an error."""
    names = list(names)
    require_columns(df, names)
    return df.select(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping of old to new names."""
    return df.withColumnsRenamed(dict(mapping))


def cast_doubles(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read text columns as doubles in place; malformed text becomes NULL."""
    return df.withColumns({c: to_number(c) for c in cols})


def constant_columns(df: DataFrame, values: Mapping[str, Column | object]) -> DataFrame:
    """Stamp the same value on every row."""
    return df.withColumns(
        {k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()}
    )


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def incomplete_condition(df: DataFrame, subset: Iterable[str] | None = None) -> Column:
    """True for rows with a NULL in any column, or NaN in a floating column."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(False)
    for c in cols:
        bad = F.col(c).isNull()
        if _is_floating(df, c):
            bad = bad | F.isnan(F.col(c))
        cond = cond | bad
    return cond


def failed_columns(df: DataFrame, subset: Iterable[str] | None = None) -> Column:
    """Names of the columns that are NULL (or NaN when floating), in column order."""
    cols = list(subset) if subset is not None else df.columns
    flags = []
    for c in cols:
        bad = F.col(c).isNull()
        if _is_floating(df, c):
            bad = bad | F.isnan(F.col(c))
        flags.append(F.when(bad, F.lit(c)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with NULL in any column or NaN in any floating column."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def type_history_rows(
    raw: DataFrame,
    date_format: str = DAY_FIRST_FORMAT,
    date_pattern: str | None = DAY_FIRST_PATTERN,
) -> DataFrame:
    """Typed catalogue rows: unused columns dropped, measures read as numbers,
    and ``Year`` taken from the date (strictly day-first unless another
    format and whole-text pattern are given).

    Columns the job does not know pass through as text, so the schema stays
    open to extra catalogue fields.
    """
    require_columns(raw, HISTORY_REQUIRED, "catalogue")
    kept = drop_columns(raw, HISTORY_DROPPED)
    year = extract_year(parse_date("date", date_format, date_pattern))
    return cast_doubles(kept, MEASURES).withColumn("Year", year)


def clean_history_rows(typed: DataFrame) -> DataFrame:
    """The quakes table: typed rows complete in every column."""
    return drop_incomplete(typed)


def typed_feed_rows(raw: DataFrame) -> DataFrame:
    """The feed under catalogue names, measures read as numbers, before cleaning."""
    require_columns(raw, FEED_RENAMES, "feed")
    return raw.select(
        F.col("time").alias("date"),
        *[to_number(src).alias(dst) for src, dst in FEED_RENAMES.items() if src != "time"],
    )


def clean_feed_rows(raw: DataFrame) -> DataFrame:
    """Feed rows aligned with the catalogue and complete in all five columns."""
    return drop_incomplete(typed_feed_rows(raw))
