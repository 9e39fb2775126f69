"""Catalogue jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quakelake.plans import catalog as C
from tests.conftest import assert_same_rows, data_dir, duck_rows

EXACT = [
    (C.catalog_summary_cube, C.CATALOG_SUMMARY_CUBE_SQL),
    (C.type_history, C.TYPE_HISTORY_SQL),
    (C.clean_history, C.CLEAN_HISTORY_SQL),
    (C.yearly_summary, C.YEARLY_SUMMARY_SQL),
    (C.yearly_summary_clean_only, C.YEARLY_SUMMARY_CLEAN_ONLY_SQL),
    (C.yearly_summary_by_type, C.YEARLY_SUMMARY_BY_TYPE_SQL),
    (C.yearly_summary_by_magnitude_type, C.YEARLY_SUMMARY_BY_MAGNITUDE_TYPE_SQL),
    (C.network_summary, C.NETWORK_SUMMARY_SQL),
    (C.monthly_event_counts, C.MONTHLY_EVENT_COUNTS_SQL),
    (C.depth_class_summary, C.DEPTH_CLASS_SUMMARY_SQL),
    (C.top_events_per_year, C.TOP_EVENTS_PER_YEAR_SQL),
    (C.magnitude_frequency, C.MAGNITUDE_FREQUENCY_SQL),
    (C.review_status_by_year, C.REVIEW_STATUS_BY_YEAR_SQL),
    (C.network_quality_summary, C.NETWORK_QUALITY_SUMMARY_SQL),
    (C.yearly_cleaning_loss, C.YEARLY_CLEANING_LOSS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_type_history_schema(spark):
    df = C.type_history(spark, data_dir("sf0.001"))
    assert df.schema.simpleString() == (
        "struct<date:string,latitude:double,longitude:double,type:string,depth:double,"
        "magnitude:double,magnitude_type:string,horizontal_distance:string,"
        "horizontal_error:string,id:string,Year:int>"
    )


def test_type_history_requires_columns(spark, tmp_path):
    raw = spark.read.parquet(data_dir("sf0.001") + "/quake_catalog.parquet").drop("depth")
    raw.write.parquet(str(tmp_path / "quake_catalog.parquet"))
    with pytest.raises(ValueError, match="depth"):
        C.type_history(spark, str(tmp_path))


def test_summary_counts_exceed_clean_rows(spark):
    d = data_dir("sf0.01")
    summary = C.yearly_summary(spark, d)
    clean = C.clean_history(spark, d)
    assert summary.agg(F.sum("Count")).first()[0] > clean.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_depth_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    _, rows = duck_rows(d, f"SELECT depth FROM ({C.CLEAN_HISTORY_SQL}) c WHERE isfinite(depth)")
    depths = sorted(r[0] for r in rows)
    n = len(depths)
    got = {r["p"]: r["depth"] for r in C.approx_depth_quantiles(spark, d).collect()}
    assert sorted(got) == sorted(C.DEPTH_QUANTILE_PROBABILITIES)
    for p, v in got.items():
        positions = [i + 1 for i, x in enumerate(depths) if x == v]
        assert positions and min(abs(r - p * n) for r in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, folder):
    d = data_dir(folder)
    _, rows = duck_rows(
        d,
        f"SELECT Year, count(*), count(DISTINCT id) FROM ({C.TYPE_HISTORY_SQL}) t "
        "WHERE Year IS NOT NULL AND id IS NOT NULL GROUP BY Year",
    )
    want = {y: (n, k) for y, n, k in rows}
    got = {r["Year"]: (r["rows"], r["distinct_ids"]) for r in C.approx_distinct_ids_per_year(spark, d).collect()}
    assert set(got) == set(want)
    for y, (n, k) in want.items():
        assert got[y][0] == n
        assert abs(got[y][1] - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_error(spark, folder):
    d = data_dir(folder)
    _, rows = duck_rows(
        d,
        f"SELECT Year, magnitude FROM ({C.TYPE_HISTORY_SQL}) t "
        "WHERE Year IS NOT NULL AND magnitude IS NOT NULL AND NOT isnan(magnitude)",
    )
    by_year: dict = {}
    for y, m in rows:
        by_year.setdefault(y, []).append(m)
    got = C.approx_magnitude_median_by_year(spark, d).collect()
    assert {r["Year"] for r in got} == set(by_year)
    for r in got:
        vals = sorted(by_year[r["Year"]])
        n = len(vals)
        assert r["values"] == n
        pos = [i + 1 for i, x in enumerate(vals) if x == r["median_magnitude"]]
        assert pos and min(abs(p - 0.5 * n) for p in pos) <= 0.01 * n + 1


def test_one_pass_summary_equals_joined_separate_aggregates(spark):
    from quakelake.operators.aggregates import join_on_key, yearly_avg, yearly_count, yearly_max

    typed = C.typed_history(spark, data_dir("sf0.01"))
    one_pass = C.summarise_years(typed)
    joined = join_on_key([yearly_count(typed), yearly_avg(typed), yearly_max(typed)]).dropna()
    assert joined.exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(joined).count() == 0


def test_one_pass_summary_plan_has_one_scan_and_no_join(spark):
    plan = C.summarise_years(C.typed_history(spark, data_dir("sf0.01")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert "Python" not in plan


def test_parse_rules(spark):
    from quakelake.functions.parse import day_first_year, to_number

    # made-up cell values exercising each accepted and rejected form
    texts = [" 1.5 ", "NaN", "-Infinity", "inf", "6.5d", "1e3", "12,5", "10 km", "M6.1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(to_number("s")).collect()]
    assert got[0] == 1.5 and got[1] != got[1] and got[2] == float("-inf")
    assert got[3:5] == [None, None] and got[5] == 1000.0 and got[6:] == [None] * 5
    dates = ["25/12/2001", "12/25/2001", "31/02/2001", "3/4/2001", " 01/01/2001", "2001-01-01T00:00:00Z", None]
    df = spark.createDataFrame([(t,) for t in dates], "d string")
    assert [r[0] for r in df.select(day_first_year("d")).collect()] == [2001, None, None, None, None, None, None]


def test_parse_timestamp_with_other_formats(spark):
    import datetime

    from quakelake.functions.parse import extract_year, parse_timestamp

    df = spark.createDataFrame([("2001-12-25 10:11:12",), ("2001-02-30 00:00:00",), ("junk",)], "t string")
    got = df.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss", None).alias("ts")).collect()
    assert got[0]["ts"] == datetime.datetime(2001, 12, 25, 10, 11, 12)
    assert got[1]["ts"] is None and got[2]["ts"] is None
    years = df.select(extract_year(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss", None))).collect()
    assert [r[0] for r in years] == [2001, None, None]


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_typing_does_not_depend_on_ansi_mode(spark, ansi):
    from quakelake.plans import audit as A
    from quakelake.plans import feed as FD

    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        d = data_dir("odd")
        assert_same_rows(C.type_history(spark, d), d, C.TYPE_HISTORY_SQL)
        assert_same_rows(FD.clean_feed(spark, d), d, FD.CLEAN_FEED_SQL)
        assert_same_rows(A.feed_field_profile(spark, d), d, A.FEED_FIELD_PROFILE_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
