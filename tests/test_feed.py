"""Feed jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from quakelake.plans import feed as FD
from tests.conftest import assert_same_rows, data_dir

EXACT = [
    (FD.clean_feed, FD.CLEAN_FEED_SQL),
    (FD.feed_latest_versions, FD.FEED_LATEST_VERSIONS_SQL),
    (FD.feed_revision_history, FD.FEED_REVISION_HISTORY_SQL),
    (FD.feed_update_lag_profile, FD.FEED_UPDATE_LAG_PROFILE_SQL),
    (FD.feed_daily_counts, FD.FEED_DAILY_COUNTS_SQL),
    (FD.feed_region_counts, FD.FEED_REGION_COUNTS_SQL),
    (FD.feed_network_summary, FD.FEED_NETWORK_SUMMARY_SQL),
    (FD.feed_catalog_revisions, FD.FEED_CATALOG_REVISIONS_SQL),
    (FD.feed_magnitude_type_mix, FD.FEED_MAGNITUDE_TYPE_MIX_SQL),
    (FD.network_magnitude_bias, FD.NETWORK_MAGNITUDE_BIAS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_place_region_rules(spark):
    from pyspark.sql import functions as F

    # made-up place texts covering each parsing rule
    rows = [
        ("  37 km  SW of Town,   Big   Region ",),
        ("off the coast of Somewhere",),
        ("OFF the   coast of  Élan",),
        ("Plain Place",),
        ("   ",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "place string")
    got = [r[0] for r in df.select(FD.place_region(F.col("place"))).collect()]
    assert got == ["big region", "somewhere", "élan", "plain place", None, None]
