"""Test how each type of dataset test counts failures."""

import pytest

from farehouse.operators.dataset_tests import (
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
    failing_values,
    run_tests,
)
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import INT, columns
from tests.compare import assert_same_rows

TESTS = [
    Unique("child", "code"),
    NotNull("child", "code"),
    Relationship("child", "code", "parent", "id"),
    ExpressionIsTrue("child", "code", "code > 1"),
    ExpressionIsTrue("parent", "id", "id > 0"),
]


@pytest.fixture
def models(spark):
    return {
        "child": create_literal_df(
            spark,
            ([code] for code in (1, 2, 2, 7, 7, 7, None, None)),
            columns(code=INT),
        ),
        "parent": create_literal_df(
            spark, ([key] for key in (1, 2, 2, None)), columns(id=INT)
        ),
    }


def test_reports_every_test_and_nulls_fail_only_not_null(models):
    assert_same_rows(
        run_tests(models, TESTS),
        [
            ("child", "code", "unique", 2, False),
            ("child", "code", "not_null", 2, False),
            ("child", "code", "relationships", 3, False),
            ("child", "code", "expression_is_true", 1, False),
            ("parent", "id", "expression_is_true", 0, True),
        ],
    )


def test_reports_failing_values_with_failure_counts(models):
    assert_same_rows(
        failing_values(models, TESTS).select("test_name", "failing_value", "failures"),
        [
            ("unique", "2", 1),
            ("unique", "7", 1),
            ("not_null", None, 2),
            ("relationships", "7", 3),
            ("expression_is_true", "1", 1),
        ],
    )
