"""Test the physical plans of queries that must scale to large datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest

from farehouse.analytics.sampling import sample_by_borough
from farehouse.operators import cleaning, modeling
from farehouse.plans import gold, monthly, quality
from farehouse.plans.silver import read_zone_lookup
from farehouse.reports import dashboard, flows, queries, trends
from farehouse.reports.star import Between, Star
from tests.builders import (
    FEBRUARY,
    JANUARY,
    create_empty_lake,
    create_trips_df,
    make_trip,
)

pytestmark = pytest.mark.usefixtures("without_automatic_broadcasts")


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def operators(df):
    """Return the physical operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_fact_scan(df):
    (scan,) = (
        section
        for section in get_query_plan(df).split("\n\n")
        if "fact_trips" in section
    )
    return scan


@pytest.fixture(scope="module")
def lake(spark, zones, tmp_path_factory):
    lake = create_empty_lake(spark, tmp_path_factory.mktemp("lake"))
    monthly.load_history(
        lake,
        create_trips_df(
            spark,
            [make_trip(JANUARY), make_trip(FEBRUARY), make_trip(FEBRUARY, minutes=0)],
        ),
        zones,
    )
    gold.build_dimensions(lake)
    return lake


@pytest.mark.parametrize("side", [cleaning.silver_rows, cleaning.quarantine_rows])
def test_cleaning_shuffles_once_after_map_side_deduplication(lake, side):
    plan_nodes = operators(side(lake.bronze.read([JANUARY]), read_zone_lookup(lake)))
    assert (
        plan_nodes.count("Exchange") == 1 and plan_nodes.count("BroadcastHashJoin") == 2
    )
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_monthly_fact_build_reads_one_partition_without_shuffle(lake):
    fact_df = modeling.fact_rows(modeling.to_staging(lake.silver.read([JANUARY])))
    assert "Exchange" not in operators(fact_df)
    assert {file.split("/")[-2] for file in fact_df.inputFiles()} == {"month=1"}


def test_count_layer_rows_reads_no_columns(lake):
    assert (
        re.findall(
            r"ReadSchema: (.*)",
            get_query_plan(quality.count_layer_rows(lake, [FEBRUARY])),
        )
        == ["struct<>"] * 4
    )


def test_stratified_sample_applies_group_limit_before_shuffle(lake):
    plan_nodes = operators(sample_by_borough(Star.from_lake(lake)))
    assert plan_nodes[plan_nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_report_prunes_unused_columns(lake):
    scan = get_fact_scan(Star.from_lake(lake).report(["total_revenue"], ["borough"]))
    assert "ReadSchema: struct<pickup_location_id:bigint,total_amount:double>" in scan


@pytest.mark.parametrize(
    ("selections", "pruning"),
    [
        ({"year_month": Between(202602, 202603)}, "202602"),
        ({"year_month_label": ["February 2026"]}, "= 2026"),
        ({"month_name": ["February"]}, "dynamicpruning"),
    ],
)
def test_month_filter_prunes_fact_partitions(lake, selections, pruning):
    scan = get_fact_scan(Star.from_lake(lake).report(["trip_count"], where=selections))
    assert pruning in re.search(r"PartitionFilters: (.*)", scan)[1]


@pytest.mark.parametrize(
    ("query", "months"),
    [
        (queries.month_slicer_cards, "In(source_month, [1,2,3,4,5])"),
        (queries.revenue_by_month, "LessThanOrEqual(source_month,5)"),
    ],
)
def test_month_filter_is_pushed_down_to_extract_scan(
    spark, small_extract, query, months
):
    (scan,) = (
        section
        for section in get_query_plan(query(spark, small_extract)).split("\n\n")
        if "raw_trips" in section
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", scan)[1]
    assert "EqualTo(source_year,2026)" in pushed_filters and months in pushed_filters


@pytest.mark.parametrize(
    "report",
    [
        dashboard.kpi_cards,
        dashboard.trips_by_borough,
        dashboard.trips_by_payment_type,
        dashboard.revenue_by_month,
        dashboard.month_slicer_cards,
        dashboard.summary_cube,
        flows.borough_flow_matrix,
        flows.top_routes_by_month,
        flows.zone_hourly_net_flow,
        flows.peak_concurrent_trips,
        trends.daily_revenue_trend,
        trends.borough_month_growth,
        trends.day_type_hourly_demand,
    ],
)
def test_report_scans_fact_once_and_aggregates_before_shuffle(lake, report):
    report_df = report(Star.from_lake(lake))
    plan_nodes = operators(report_df)
    first_shuffle = plan_nodes.index(
        "Exchange", int(re.search(r"\((\d+)\) Scan", get_fact_scan(report_df))[1])
    )
    assert plan_nodes[first_shuffle - 1].endswith("Aggregate")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan_nodes)
