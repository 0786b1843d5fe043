"""Test that each query with an SQL specification matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import pytest

from farehouse.analytics import queries as analytics
from farehouse.audits import queries as audits
from farehouse.plans import queries as plans
from farehouse.reports import queries as reports
from farehouse.specs import load_spec_sql
from tests.compare import assert_matches_specification


def get_queries_with_specs(*modules: ModuleType) -> list[Callable]:
    functions = (
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
    )
    return [query for query in functions if load_spec_sql(query)]


@pytest.mark.parametrize("module", [plans, reports, audits, analytics])
def test_every_spec_has_matching_query(module):
    spec_names = {
        path.stem for path in Path(module.__file__).with_name("sql").iterdir()
    }
    assert spec_names == {query.__name__ for query in get_queries_with_specs(module)}


@pytest.mark.parametrize(
    "query", get_queries_with_specs(plans, reports, audits, analytics)
)
def test_query_matches_spec_on_edge_cases(spark, odd_extract, query):
    assert_matches_specification(spark, query, odd_extract)


@pytest.mark.parametrize(
    "query",
    [
        plans.monthly_run,
        plans.fact_upsert_by_trip_id,
        *get_queries_with_specs(reports, audits, analytics),
    ],
)
def test_query_matches_spec_without_valid_trips(spark, rejected_extract, query):
    assert_matches_specification(spark, query, rejected_extract)
