"""Past feed states, unified magnitudes, reporting periods and the yearly forecast."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.plans import feed, forecast, magnitude_scales, rates
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_feed_states_match_sql(spark, folder):
    assert_same_rows(feed.feed_state_at(spark, data_dir(folder)), data_dir(folder), feed.FEED_STATE_AT_SQL)


def test_feed_states_at_chosen_instants(spark):
    # made-up versions of one event; the second is published less than a microsecond after the instant
    rows = [("2024-01-01T00:00:00.000001Z", "1"), ("2024-01-02T00:00:00.0000004Z", "2"), ("soon", "9"), ("soon", "9")]
    raw = spark.createDataFrame(rows, "updated string, mag string").withColumns({c: F.lit("x") for c in feed.FEED_COLUMNS if c not in ("updated", "mag")})
    at = [datetime(2024, 1, day) for day in (1, 2, 3)]
    got = feed.states_at(raw, [*at, at[0], at[2].replace(tzinfo=timezone.utc)]).orderBy("as_of").collect()
    assert [(r["as_of"], r["mag"]) for r in got] == list(zip(at, ("9", "1", "2"), strict=True))
    assert feed.states_at(raw, []).isEmpty() and feed.states_at(raw.limit(0), at).isEmpty()


def test_a_late_instant_shows_the_latest_versions(spark):
    raw = spark.read.parquet(data_dir("odd") + "/quake_feed.parquet")
    now = feed.states_at(raw, [datetime(2100, 1, 1)]).drop("as_of").select(*feed.FEED_COLUMNS)
    latest = feed.latest_versions(raw).select(*feed.FEED_COLUMNS)
    assert now.exceptAll(latest).isEmpty() and latest.exceptAll(now).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_unified_magnitudes_match_sql(spark, folder):
    assert_same_rows(magnitude_scales.unify_magnitudes(spark, data_dir(folder)), data_dir(folder), magnitude_scales.UNIFY_MAGNITUDES_SQL)


def test_conversion_lines_of_made_up_scales(spark):
    rows = [(f"e{i}", "u", kind, str(value)) for i in range(12) for kind, value in ((" MwW", 4 + i / 10), ("mb", 2 * (4 + i / 10)), ("ms", 5), ("", 1))]
    rows += [(f"e{i}", "u", "ml", str(i)) for i in range(9)] + rows[:7]
    lines = magnitude_scales.conversion_lines(spark.createDataFrame(rows, "id string, updated string, mag_type string, mag string")).collect()
    assert [line["scale"] for line in lines] == ["mb"]
    assert lines[0]["a"] == pytest.approx(0, abs=1e-9) and lines[0]["b"] == pytest.approx(0.5)


def best_cut(counts, penalty):
    """The first best of all ways to cut a short series."""
    total = np.r_[0, np.cumsum(counts)]
    found = []
    for k in range(len(counts)):
        for changes in combinations(range(1, len(counts)), k):
            cuts = [0, *changes, len(counts)]
            held = [(total[b] - total[a], b - a) for a, b in zip(cuts, cuts[1:])]
            found.append((-round(sum(n * math.log(n / m) if n else 0 for n, m in held) - penalty * k, 9), k, list(changes)))
    return [0, *min(found)[2]]


def test_steady_periods_equal_the_best_of_all_cuts():
    rng = random.Random(3)
    for _ in range(120):
        counts = [rng.choice((0, 1, 2, 30)) if rng.random() < 0.3 else 5 * (i > 4) for i in range(rng.randint(1, 11))]
        penalty = rng.choice((0.0, 0.5, 3.0))
        assert rates.steady_periods(np.array(counts), penalty) == best_cut(counts, penalty), (counts, penalty)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reporting_periods_cover_all_months_and_rows(spark, folder):
    _, codes = duck_rows(data_dir(folder), """
        SELECT upper(trim(source, E' \\t\\n\\x0b\\f\\r')) AS code, count(*), min(m), max(m)
        FROM (SELECT source, CAST(date_trunc('month', try_strptime(date, '%d/%m/%Y')) AS DATE) AS m FROM quake_catalog
              WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')) c
        WHERE source IS NOT NULL AND m IS NOT NULL GROUP BY 1""")
    found: dict = {}
    for r in rates.catalog_rate_changes(spark, data_dir(folder)).orderBy("code", "first_month").collect():
        found.setdefault(r["code"], []).append(r)
        months = (r["last_month"].year - r["first_month"].year) * 12 + r["last_month"].month - r["first_month"].month + 1
        assert r["monthly_rate"] == r["events"] / months
    assert {c: (sum(p["events"] for p in own), own[0]["first_month"], own[-1]["last_month"]) for c, own in found.items()} == {c: tuple(x) for c, *x in codes}
    for own in found.values():
        for a, b in zip(own, own[1:]):
            assert (b["first_month"].year * 12 + b["first_month"].month) - (a["last_month"].year * 12 + a["last_month"].month) == 1
