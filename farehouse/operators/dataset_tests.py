"""Table-level data quality tests: not-null, uniqueness, referential integrity and row conditions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.operators.lookups import broadcast_if_small
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import STRING, columns

Models = Mapping[str, DataFrame]

TEST_LABEL_SCHEMA = columns(model_name=STRING, column_name=STRING, test_name=STRING)


@dataclass(frozen=True)
class DatasetTest(ABC):
    model: str
    column: str
    name: ClassVar[str]

    @property
    def label(self) -> tuple[str, str, str]:
        return self.model, self.column, self.name

    @abstractmethod
    def failures(self, models: Models) -> DataFrame:
        """Return one row per failure, including at least the tested column."""

    def evidence(self, rows: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Return the partition columns `parts` and a `value` for `summarize` to count, without reading other models."""
        return self.failures({self.model: rows}).selectExpr(
            *parts, "string(NULL) AS value"
        )

    def failing_part(self, summary: DataFrame, models: Models) -> DataFrame:
        """Return the summary rows whose counts represent failures."""
        return summary


@dataclass(frozen=True)
class NotNull(DatasetTest):
    """Fails once per row where the column is null."""

    name = "not_null"

    def failures(self, models: Models) -> DataFrame:
        return models[self.model].where(f"{self.column} IS NULL")


@dataclass(frozen=True)
class Unique(DatasetTest):
    """Fails once per duplicated value. Nulls are ignored; use `NotNull` to check for them."""

    name = "unique"

    def failures(self, models: Models) -> DataFrame:
        non_null_df = models[self.model].where(f"{self.column} IS NOT NULL")
        return non_null_df.groupBy(self.column).count().where("count > 1")

    def evidence(self, rows: DataFrame, parts: Sequence[str]) -> DataFrame:
        value_counts = (
            rows.where(f"{self.column} IS NOT NULL")
            .groupBy(*parts, self.column)
            .count()
        )
        return value_counts.where("count > 1").selectExpr(
            *parts, "string(NULL) AS value"
        )


@dataclass(frozen=True)
class Relationship(DatasetTest):
    """Fails once per row whose foreign key is missing from the parent table. Null keys pass."""

    parent: str
    parent_column: str
    name = "relationships"

    def failures(self, models: Models) -> DataFrame:
        parent_keys = broadcast_if_small(models[self.parent]).selectExpr(
            f"{self.parent_column} AS {self.column}"
        )
        return (
            models[self.model]
            .where(f"{self.column} IS NOT NULL")
            .join(parent_keys, self.column, "left_anti")
        )

    def evidence(self, rows: DataFrame, parts: Sequence[str]) -> DataFrame:
        return rows.where(f"{self.column} IS NOT NULL").selectExpr(
            *parts, f"string({self.column}) AS value"
        )

    def failing_part(self, summary: DataFrame, models: Models) -> DataFrame:
        parent_keys = broadcast_if_small(models[self.parent]).selectExpr(
            f"string({self.parent_column}) AS value"
        )
        return summary.join(parent_keys, "value", "left_anti")


@dataclass(frozen=True)
class ExpressionIsTrue(DatasetTest):
    """Fails once per row for which the SQL expression is false. As in a CHECK constraint, null passes."""

    expression: str
    name = "expression_is_true"

    def failures(self, models: Models) -> DataFrame:
        return models[self.model].where(f"NOT ({self.expression})")


def summarize(
    rows: DataFrame, tests: Sequence[DatasetTest], parts: Sequence[str]
) -> DataFrame:
    """Compute per-partition counts that tests can read instead of the model. Equal keys must share a partition."""
    labelled_dfs = (
        test.evidence(rows, parts).withColumns(
            {"column_name": F.lit(test.column), "test_name": F.lit(test.name)}
        )
        for test in tests
    )
    combined_df = reduce(DataFrame.union, labelled_dfs)
    return combined_df.groupBy(*combined_df.columns).agg(
        *aliased_exprs(amount="count(*)")
    )


def run_tests(
    models: Models, tests: Sequence[DatasetTest], summaries: Models | None = None
) -> DataFrame:
    """Return one row per test with its `failures` count and `passed` flag.

    All tests run in a single plan. Each reads only its own column, and a failing test does not stop the others.
    A model in `summaries` is tested without being scanned, so its summary must cover every partition.
    """

    def get_failure_counts(test: DatasetTest) -> DataFrame:
        if test.model not in (summaries or {}):
            return test.failures(models).select(*map(F.lit, test.label), F.lit(1))
        summary = summaries[test.model].where(
            (F.col("column_name") == test.column) & (F.col("test_name") == test.name)
        )
        return test.failing_part(summary, models).select(
            *map(F.lit, test.label), "amount"
        )

    failures = reduce(DataFrame.union, map(get_failure_counts, tests)).toDF(
        *TEST_LABEL_SCHEMA.names, "failures"
    )
    all_tests = create_literal_df(
        failures.sparkSession, (test.label for test in tests), TEST_LABEL_SCHEMA
    ).coalesce(1)
    return (
        failures.union(all_tests.selectExpr("*", "0"))
        .groupBy(*TEST_LABEL_SCHEMA.names)
        .agg(*aliased_exprs(failures="sum(failures)", passed="sum(failures) = 0"))
    )


def failing_values(models: Models, tests: Sequence[DatasetTest]) -> DataFrame:
    """Break down the `failures` counts from `run_tests` into one row per test and failing value."""
    labelled_dfs = (
        test.failures(models).select(
            *map(F.lit, test.label), F.col(test.column).cast("string")
        )
        for test in tests
    )
    failures = reduce(DataFrame.union, labelled_dfs).toDF(
        *TEST_LABEL_SCHEMA.names, "failing_value"
    )
    return failures.groupBy(*failures.columns).agg(*aliased_exprs(failures="count(*)"))
