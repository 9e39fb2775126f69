"""Audit and profile jobs against their reference SQL."""

from __future__ import annotations

import pytest

from quakelake.plans import audit as A
from quakelake.plans import catalog as C
from quakelake.plans import feed as FD
from tests.conftest import assert_same_rows, data_dir, duck_rows

EXACT = [
    (A.rejected_history_rows, A.REJECTED_HISTORY_ROWS_SQL),
    (A.rejected_feed_rows, A.REJECTED_FEED_ROWS_SQL),
    (A.history_field_profile, A.HISTORY_FIELD_PROFILE_SQL),
    (A.feed_field_profile, A.FEED_FIELD_PROFILE_SQL),
    (A.date_shape_profile, A.DATE_SHAPE_PROFILE_SQL),
    (A.out_of_range_locations, A.OUT_OF_RANGE_LOCATIONS_SQL),
    (A.history_repeated_rows, A.HISTORY_REPEATED_ROWS_SQL),
    (A.history_conflicting_ids, A.HISTORY_CONFLICTING_IDS_SQL),
    (A.orphan_network_codes, A.ORPHAN_NETWORK_CODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_clean_partition_the_input(spark, folder):
    d = data_dir(folder)
    typed = C.type_history(spark, d).count()
    assert C.clean_history(spark, d).count() + A.rejected_history_rows(spark, d).count() == typed
    raw = FD.raw_feed(spark, d).count()
    assert FD.clean_feed(spark, d).count() + A.rejected_feed_rows(spark, d).count() == raw


def test_repeated_rows_law(spark):
    d = data_dir("odd")
    rep = A.history_repeated_rows(spark, d).collect()
    _, (row,) = duck_rows(d, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM quake_catalog)) FROM quake_catalog")
    total, distinct = row
    assert sum(r["copies"] for r in rep) - len(rep) == total - distinct


def test_only_rows_that_share_values_are_compared_as_a_whole(spark):
    # made-up rows: copies, with NULL equal to NULL, and many that are alone
    rows = [("a", None)] * 3 + [("b", "1"), ("b", "2"), (None, "x"), (None, "x")] + [(f"lone{i}", "1") for i in range(200)]
    raw = spark.createDataFrame(rows, "id string, magnitude string")
    assert sorted(map(str, A.sharing(raw, raw.columns).collect())) == sorted(map(str, raw.where("magnitude IS NULL OR id IS NULL").collect()))
    assert {r["id"] for r in A.sharing(raw.where("id IS NOT NULL"), ["id"]).collect()} == {"a", "b"}
