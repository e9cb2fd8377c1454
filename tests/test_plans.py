"""Physical plan checks: Python only where pages are parsed, filters at the scan, parsing
done once, ordered analysis partitioned by key and time bucket, partial aggregation."""

import os

import pytest

from pageflow.plans import observations as OBS
from pageflow.plans import pages as P


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_is_native_and_parses_once(spark, d):
    p = plan(OBS.clean_observations(spark, d))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert p.count("regexp_extract(date") == 1
    assert "Generate inline" in p


def test_page_extraction_has_one_python_stage_and_pushed_status_filter(spark, d):
    p = plan(P.current_conditions(spark, d))
    assert p.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in p
    exchanges = [line for line in p.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)


def test_gaps_window_is_split_by_time_bucket(spark, d):
    p = plan(OBS.observation_gaps(spark, d))
    assert "hashpartitioning(station_id" in p and "_b" in p


def test_latest_reading_combines_before_the_shuffle(spark, d):
    p = plan(OBS.latest_reading_per_station(spark, d))
    assert "partial_max" in p


def test_station_join_is_broadcast(spark, d):
    assert "BroadcastHashJoin" in plan(OBS.observations_with_station(spark, d))


def test_listing_and_summary_have_one_python_stage_and_no_key_shuffle(spark, d):
    for df in (P.product_catalog_rows(spark, d), P.page_summary(spark, d)):
        p = plan(df)
        assert p.count("ArrowEvalPython") == 1
        assert all("RoundRobinPartitioning" in line for line in p.splitlines() if "Exchange" in line)


def test_late_lines_parse_the_date_once(spark, d):
    p = plan(OBS.late_observations(spark, d))
    assert p.count("regexp_extract(date") == 1
