"""Streaming jobs: final results equal the batch definitions, and a job
stopped part-way and started again with new input neither loses nor repeats
rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quakelake.plans import audit as A
from quakelake.plans import catalog as C
from quakelake.plans import feed as FD
from quakelake.streaming import feed_streams as FS
from tests.conftest import assert_same_rows, data_dir, duck_rows

SOURCE = "sf0.01"


def _write_in_two_deliveries(spark, src: str, dst: str, name: str, order_col: str, parts: int = 3):
    """Copy table ``name`` to ``dst`` as two deliveries of several files each;
    the second delivery holds the rows that sort first by ``order_col``, so
    older versions arrive after newer ones."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    target = os.path.join(dst, f"{name}.parquet")
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0] if order_col != "updated" else None
    if order_col == "updated":
        late = F.col("updated") < F.lit("2024-07-01")
    else:
        late = F.col(order_col) < F.lit(cut)
    first = df.where(~late | F.col(order_col).isNull())
    second = df.where(late & F.col(order_col).isNotNull())
    return target, first.repartition(parts), second.repartition(parts)


@pytest.fixture()
def staged(spark, tmp_path):
    src = data_dir(SOURCE)
    dst = str(tmp_path / "data")
    feed_target, feed_a, feed_b = _write_in_two_deliveries(spark, src, dst, "quake_feed", "updated")
    cat = spark.read.parquet(os.path.join(src, "quake_catalog.parquet"))
    cat_target = os.path.join(dst, "quake_catalog.parquet")
    cat_a = cat.where(F.col("date") >= "15").repartition(3)
    cat_b = cat.where(~(F.col("date") >= "15") | F.col("date").isNull()).repartition(3)
    spark.read.parquet(os.path.join(src, "seismic_networks.parquet")).write.parquet(
        os.path.join(dst, "seismic_networks.parquet")
    )

    def deliver(n: int):
        if n == 1:
            feed_a.write.mode("append").parquet(feed_target)
            cat_a.write.mode("append").parquet(cat_target)
        else:
            feed_b.write.mode("append").parquet(feed_target)
            cat_b.write.mode("append").parquet(cat_target)

    return dst, deliver


def _run_twice(job, spark, staged, tmp_path, **kw):
    dst, deliver = staged
    out = str(tmp_path / "out")
    deliver(1)
    job(spark, dst, out=out, max_files_per_trigger=2, **kw)
    deliver(2)
    return job(spark, dst, out=out, max_files_per_trigger=2, **kw), out


def test_stream_clean_feed(spark, staged, tmp_path):
    result, out = _run_twice(FS.stream_clean_feed, spark, staged, tmp_path)
    src = data_dir(SOURCE)
    assert_same_rows(result, src, FD.CLEAN_FEED_SQL)
    raw_schema = FD.raw_feed(spark, src).schema
    assert_same_rows(FS.quarantined_feed_rows(spark, out, raw_schema), src, A.REJECTED_FEED_ROWS_SQL)


def test_stream_feed_upsert(spark, staged, tmp_path):
    result, _ = _run_twice(FS.stream_feed_upsert, spark, staged, tmp_path)
    assert_same_rows(result, data_dir(SOURCE), FS.STREAM_FEED_UPSERT_SQL)


def test_stream_feed_daily_counts(spark, staged, tmp_path):
    result, _ = _run_twice(FS.stream_feed_daily_counts, spark, staged, tmp_path)
    assert_same_rows(result, data_dir(SOURCE), FS.STREAM_FEED_DAILY_COUNTS_SQL)


def test_stream_score_feed(spark, staged, tmp_path):
    result, out = _run_twice(FS.stream_score_feed, spark, staged, tmp_path, seed=9)
    src = data_dir(SOURCE)
    rows = result.collect()
    _, feed = duck_rows(src, FD.CLEAN_FEED_SQL)
    assert sorted(tuple(r)[:5] for r in rows) == sorted(feed)
    _, ((lo, hi),) = duck_rows(src, f"SELECT min(magnitude), max(magnitude) FROM ({C.CLEAN_HISTORY_SQL}) c")
    assert all(lo <= r["prediction"] <= hi for r in rows)
    assert {r["Year"] for r in rows} == {2024}


def test_stream_hourly_counts(spark):
    d = data_dir("sf0.001")
    result = FS.stream_feed_hourly_counts_watermark(spark, d)
    rows = result.collect()
    starts = [r["hour_start"] for r in rows]
    assert len(starts) == len(set(starts))
    readable = FD.raw_feed(spark, d).where(F.col("time").rlike("T")).count()
    assert 0 < sum(r["events"] for r in rows) <= readable


def test_upsert_survives_a_stop_before_its_changes_are_folded(spark, tmp_path, monkeypatch):
    d, out = data_dir("sf0.001"), str(tmp_path / "out")

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(FS, "fold_changes", stopped)
        with pytest.raises(KeyboardInterrupt):
            FS.stream_feed_upsert(spark, d, out=out)
    assert_same_rows(FS.stream_feed_upsert(spark, d, out=out), d, FS.STREAM_FEED_UPSERT_SQL)
    # Nothing new arrived: another run changes nothing.
    assert_same_rows(FS.stream_feed_upsert(spark, d, out=out), d, FS.STREAM_FEED_UPSERT_SQL)


def test_upsert_deletes_its_own_batches(spark, tmp_path):
    out = tmp_path / "out"
    FS.stream_feed_upsert(spark, data_dir("sf0.001"), out=str(out))
    assert not list((out / "changes").glob("batch=*"))


def test_hourly_counts_drop_rows_beyond_the_lateness_allowance(spark, tmp_path):
    src = data_dir("sf0.001")
    feed = FD.raw_feed(spark, src)
    template = feed.where(F.col("time").isNotNull()).limit(1).collect()[0].asDict()

    def version(time, ident):
        # made-up feed version: only the origin time and id differ
        row = dict(template)
        row.update(time=time, id=ident, updated=time, mag="3.0")
        return tuple(row[c] for c in feed.columns)

    schema = ", ".join(f"{c} string" for c in feed.columns)
    data = str(tmp_path / "data")
    target = os.path.join(data, "quake_feed.parquet")
    first = [version(f"2024-06-10T{h:02d}:15:00Z", f"a{h}") for h in range(0, 12)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(target)
    out = str(tmp_path / "out")
    FS.stream_feed_hourly_counts_watermark(spark, data, out=out, lateness="2 hours")
    # An hour is written once the watermark (latest origin time minus the
    # allowance) passes its end; the 15:00 row moves it to 13:00.
    late = [
        version("2024-06-01T05:00:00Z", "too_late"),
        version("2024-06-10T10:40:00Z", "in_time"),
        version("2024-06-10T10:50:00Z", "in_time"),  # a second version in the same hour
        version("2024-06-10T15:00:00Z", "advances"),
    ]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(target)
    result = FS.stream_feed_hourly_counts_watermark(spark, data, out=out, lateness="2 hours")
    counts = {r["hour_start"].strftime("%m-%d %H"): r["events"] for r in result.collect()}
    assert "06-01 05" not in counts
    assert counts["06-10 10"] == 2 and counts["06-10 11"] == 1
    assert "06-10 15" not in counts
    assert sum(counts.values()) == 13
