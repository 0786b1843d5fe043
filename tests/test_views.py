"""Tests that each view over a loaded lake matches the same query run on the source extract."""

import pytest

from farehouse.analytics import queries as analytics
from farehouse.analytics.estimates import refresh_sketches
from farehouse.analytics.segments import publish_segments
from farehouse.audits import queries as audits
from farehouse.operators import lookups
from farehouse.plans import gold, monthly
from farehouse.plans import queries as plans
from farehouse.plans.trials import create_lake_with_raw_files
from farehouse.reports import queries as reports
from farehouse.sources.extract import Extract
from farehouse.sources.schemas import LOOKUPS
from farehouse.specs import load_spec_sql
from farehouse.views import VIEWS, Reading
from tests.compare import assert_same_rows, run_sql

QUERIES = {**vars(plans), **vars(reports), **vars(audits), **vars(analytics)}

# Approximate results depend on row processing order; their accuracy is covered by the analytics tests.
APPROXIMATE_COLUMNS = (
    "approx_trips",
    "approx_routes",
    "approx_value",
    "anomaly_score",
    "main_signal",
    "is_anomaly",
)


def create_loaded_lake(extract):
    lake = create_lake_with_raw_files(extract, *LOOKUPS)
    monthly.load_history(lake, extract.bronze_rows(), extract.zones())
    gold.build_dimensions(lake)
    return lake


@pytest.fixture(scope="module")
def lake(spark, odd_extract):
    extract = Extract(spark, odd_extract)
    lake = create_loaded_lake(extract)
    refresh_sketches(lake)
    publish_segments(lake)
    lake.run_log.append(extract.table("run_history"))
    return lake


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(monkeypatch, without_automatic_broadcasts):
    """Disable broadcast joins so these tests also cover the shuffle joins used for large data."""
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)


def assert_view_equals_query(name, lake, data_dir):
    query = QUERIES[name]
    view_df = VIEWS[name](Reading(lake))
    if sql := load_spec_sql(query):
        assert_same_rows(view_df, run_sql(sql, data_dir))
    else:
        assert_same_rows(
            view_df.drop(*APPROXIMATE_COLUMNS),
            query(lake.spark, data_dir).drop(*APPROXIMATE_COLUMNS),
        )


@pytest.mark.parametrize(
    "name", sorted(VIEWS.keys() - {"month_reconciliation", "daily_volume_check"})
)
def test_views_match_queries_after_initial_load(odd_extract, lake, name):
    assert_view_equals_query(name, lake, odd_extract)


def test_views_match_queries_during_and_after_loading_reissued_trips(
    spark, odd_extract
):
    extract = Extract(spark, odd_extract)
    lake = create_loaded_lake(extract)
    reissued_df = extract.bronze_rows("reissued_trips")
    lake.bronze.put_months(reissued_df)
    assert_view_equals_query("month_reconciliation", lake, odd_extract)
    monthly.load_history(lake, reissued_df, extract.zones())
    assert_view_equals_query("daily_volume_check", lake, odd_extract)
