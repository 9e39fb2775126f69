"""Reading the raw event tables and reading or writing published tables.

Raw tables are read as text, exactly as delivered.  Each reader checks that
the columns a job needs are present and fails early with a clear message,
before any data is scanned.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CATALOG = "quake_catalog"
FEED = "quake_feed"
NETWORKS = "seismic_networks"


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise when any of ``names`` is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read one Parquet table of ``data_dir`` and check its required columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return require_columns(df, required, name)


def csv_scan(spark: SparkSession, path: str, required: Iterable[str] = (), escape: str = '"') -> DataFrame:
    """Read a header CSV export with every column as nullable text.

    No schema inference: the jobs type the text themselves, so a malformed
    value never fails the read and the file is scanned only once.  Quotes
    inside quoted fields follow ``escape``.  An empty field is NULL, quoted or
    not; other text stays as it is, white space at its ends included.
    """
    df = spark.read.options(header=True, inferSchema=False, escape=escape).csv(path)
    require_columns(df, required, path)
    return df.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


@dataclass(frozen=True)
class Sink:
    """Where and how one table is stored.

    ``target`` is a path, or None for a connector that takes its target, such
    as a database and a collection, from ``options``.
    """

    target: str | None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def table_overwrite(
    df: DataFrame, target: str | None, fmt: str = "parquet", options: dict | None = None
) -> None:
    """Replace a whole stored table with the rows of ``df``.

    ``fmt`` is any Spark data source ("parquet", "json" for JSON Lines, or a
    document-store connector, which takes its target from ``options``).
    """
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if target is None:
        writer.save()
    else:
        writer.save(target)


def table_scan(
    spark: SparkSession,
    target: str | None,
    fmt: str = "parquet",
    options: dict | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a whole stored table; drops the ``_id`` field a document store adds."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load() if target is None else reader.load(target)
    return df.drop("_id")


def publish(
    df: DataFrame, target: str | None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Replace the table at ``target`` with ``df`` and return it read back.

    Reading the written table back cuts the lineage: later steps reuse the
    stored rows instead of recomputing the plan that produced them.
    """
    table_overwrite(df, target, fmt, options)
    return table_scan(df.sparkSession, target, fmt, options, schema=df.schema)
