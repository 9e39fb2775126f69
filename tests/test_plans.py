"""Plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import re

import pytest

from quakelake.plans import audit as A
from quakelake.plans import catalog as C
from quakelake.plans import feed as FD
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they look on large inputs: no size-based broadcasts, no
    adaptive re-planning."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_summary_scan_reads_only_date_and_magnitude(spark):
    plan = _plan(C.summarise_years(C.typed_history(spark, data_dir("sf0.01"))))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 1
    assert sorted(c.split("#")[0] for c in scans[0].split(",")) == ["date", "magnitude"]


def test_revisions_join_reuses_the_id_partitioning(spark, no_broadcast):
    plan = _plan(FD.feed_catalog_revisions(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" in plan
    # one shuffle by id on either side, which the join reuses
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_network_list_meets_only_aggregated_rows(spark, no_broadcast):
    plan = _plan(C.network_summary(spark, data_dir("sf0.01")))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


@pytest.mark.parametrize(
    "job",
    [C.yearly_summary_by_type, C.top_events_per_year, FD.feed_latest_versions,
     FD.feed_region_counts, A.history_field_profile, A.orphan_network_codes],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
