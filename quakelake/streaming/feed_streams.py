"""Streaming jobs over the event feed.

The feed arrives as files; each job below runs as a Structured Streaming
query with its checkpoint under the job's output folder, so stopping and
starting it again neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quakelake.functions.parse import finite_or_null, instant_utc_day, to_instant, to_number
from quakelake.operators.cleaning import clean_feed_rows
from quakelake.operators.forest import DEFAULT_SEED, TRAINING_PARTITIONS, score, train_forest
from quakelake.plans import sqlrules as R
from quakelake.plans.audit import feed_rejections
from quakelake.plans.catalog import clean_history_frame
from quakelake.plans.feed import FEED_COLUMNS, latest_versions
from quakelake.plans.model import PREDICTION_YEAR
from quakelake.sources.tables import FEED
from quakelake.sources.workspace import fresh_dir, numbered_folders, remove_own
from quakelake.streaming.common import read_batches, run_available, stream_table, write_batch

CLEAN_FEED_SCHEMA = "date string, latitude double, longitude double, depth double, magnitude double"


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean the feed as it arrives: append kept rows to ``out/clean`` and
    rejected rows, with their failed fields, to ``out/quarantine``.

    Returns the clean table as accumulated so far.
    """
    out = out or fresh_dir(spark, "stream_clean_feed")
    clean_table = os.path.join(out, "clean")
    quarantine_table = os.path.join(out, "quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clean_feed_rows(batch), clean_table, batch_id)
        write_batch(feed_rejections(batch), quarantine_table, batch_id)
        batch.unpersist()

    raw = stream_table(spark, data_dir, FEED, max_files_per_trigger)
    run_available(raw.writeStream.foreachBatch(each), out)
    return read_batches(spark, clean_table, CLEAN_FEED_SCHEMA)


def quarantined_feed_rows(spark: SparkSession, out: str, raw_schema: StructType) -> DataFrame:
    """Rejected rows written by ``stream_clean_feed`` under ``out``."""
    schema = StructType(raw_schema.fields).add("failed_columns", ArrayType(StringType()))
    return read_batches(spark, os.path.join(out, "quarantine"), schema)


def fold_changes(spark: SparkSession, out: str) -> None:
    """Merge stored micro-batches under ``out/changes`` into a new snapshot of the events.

    A snapshot is numbered by the last batch in it and counts once it is
    complete, so a stopped run leaves the one before in force and the next run
    folds the same changes again.  Merging a row twice changes nothing.
    """
    done = numbered_folders(spark, os.path.join(out, "events"), "snapshot")
    batches = numbered_folders(spark, os.path.join(out, "changes"), "batch")
    new = [n for n in batches if not done or n > done[-1]]
    if not new:
        return
    rows = spark.read.parquet(*[os.path.join(out, "changes", f"batch={n}") for n in new])
    if done:
        current = spark.read.parquet(os.path.join(out, "events", f"snapshot={done[-1]}"))
        rows = current.unionByName(rows)
    folded = latest_versions(rows).select(*FEED_COLUMNS)
    folded.write.mode("overwrite").parquet(os.path.join(out, "events", f"snapshot={new[-1]}"))


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a table of the latest version of every feed event.

    Each micro-batch writes only the latest versions among its own rows; at
    the end of a run they are folded into a new snapshot (see
    ``fold_changes``) and this run's batches are deleted.  A restart neither
    loses nor repeats input, and an old version arriving after a newer one
    never replaces it.
    """
    out = out or fresh_dir(spark, "stream_feed_upsert")
    changes, written = os.path.join(out, "changes"), []

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch).select(*FEED_COLUMNS), changes, batch_id)
        written.append(batch_id)

    raw = stream_table(spark, data_dir, FEED, max_files_per_trigger)
    run_available(raw.writeStream.foreachBatch(each), out)
    fold_changes(spark, out)
    for batch_id in written:
        remove_own(spark, os.path.join(changes, f"batch={batch_id}"))
    done = numbered_folders(spark, os.path.join(out, "events"), "snapshot")
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(out, "events", f"snapshot={done[-1]}"))


def stream_feed_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct events per UTC event day, counting rows however late they come.

    Each (day, id) pair is kept once in the deduplication state, with no
    watermark, so a version published months later still counts on its day
    and never twice.
    """
    out = out or fresh_dir(spark, "stream_feed_daily_counts")
    table = os.path.join(out, "daily_counts")
    raw = stream_table(spark, data_dir, FEED, max_files_per_trigger)
    counts = (
        raw.where(F.col("id").isNotNull())
        .select(instant_utc_day("time").alias("day"), "id")
        .where(F.col("day").isNotNull())
        .dropDuplicates(["day", "id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(each), out)
    return read_batches(spark, table, "day date, events bigint")


def stream_feed_hourly_counts_watermark(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed events per UTC hour of origin time, each hour written once it closes;
    ``max_mag`` is the largest finite magnitude of the hour.  An event counts
    once in an hour, however many of its versions arrive.

    The watermark trails the latest origin time seen by ``lateness``; rows
    older than that are dropped and the hour's count is final when emitted.
    """
    out = out or fresh_dir(spark, "stream_feed_hourly_counts")
    table = os.path.join(out, "hourly_counts")
    raw = stream_table(spark, data_dir, FEED, max_files_per_trigger)
    hourly = (
        raw.select("id", to_instant("time").alias("event_time"), finite_or_null(to_number("mag")).alias("mag"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "id")
        .agg(F.max("mag").alias("mag"))
        .groupBy(F.window(F.window_time("window"), "1 hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "events",
            "max_mag",
        )
    )
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", table)
    run_available(writer, out)
    return spark.read.schema(
        "hour_start timestamp, hour_end timestamp, events bigint, max_mag double"
    ).parquet(table)


def _fixed_model(spark: SparkSession, data_dir: str, model_path: str, seed: int, partitions: int) -> PipelineModel:
    """The forest stored at ``model_path``; trained and stored on the first run."""
    try:
        return PipelineModel.load(model_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        model = train_forest(clean_history_frame(spark, data_dir), seed=seed, partitions=partitions)
        model.write().overwrite().save(model_path)
        return PipelineModel.load(model_path)


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
    max_files_per_trigger: int | None = None,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Score clean feed rows as they arrive with a forest trained once.

    The model is saved beside the checkpoint before the stream starts and
    reloaded on restart, so every row is scored by the same model; the file
    sink's commit log makes each scored row appear exactly once.
    """
    out = out or fresh_dir(spark, "stream_score_feed")
    model = _fixed_model(spark, data_dir, os.path.join(out, "model"), seed, partitions)
    table = os.path.join(out, "scored")
    raw = stream_table(spark, data_dir, FEED, max_files_per_trigger)
    scored = score(model, clean_feed_rows(raw)).select(
        "date",
        "latitude",
        "longitude",
        "depth",
        "magnitude",
        "prediction",
        F.lit(PREDICTION_YEAR).cast("int").alias("Year"),
    )
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", table)
    run_available(writer, out)
    return spark.read.schema(
        "date string, latitude double, longitude double, depth double, magnitude double, "
        "prediction double, Year int"
    ).parquet(table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STREAM_FEED_UPSERT_SQL = f"SELECT {', '.join(FEED_COLUMNS)} FROM ({R.LATEST_FEED}) l"

STREAM_FEED_DAILY_COUNTS_SQL = f"""
SELECT CAST(substr(time, 1, 10) AS DATE) AS day, count(DISTINCT id) AS events
FROM quake_feed WHERE id IS NOT NULL AND {R.instant('time')} IS NOT NULL GROUP BY 1
"""
