"""Aggregate measures from multiple tables into one row per month."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame

from farehouse.functions.columns import aliased_exprs
from farehouse.months import MONTH_COLUMNS, Month
from farehouse.sources import schemas
from farehouse.sources.literals import create_literal_df


def select_monthly_measures(rows: DataFrame, **measures: str) -> DataFrame:
    """Select the month columns and the measures to sum, given as SQL expressions. Use `"1"` to count rows."""
    return rows.selectExpr(
        *MONTH_COLUMNS, *(f"{sql} AS {name}" for name, sql in measures.items())
    )


def totals_by_month(
    *measure_dfs: DataFrame, months: Collection[Month] = ()
) -> DataFrame:
    """Sum every measure column by month, defaulting to 0 where there are no values.

    Each of `months` gets a row even if no input contains it. Inputs are unioned rather than joined, so
    they are all aggregated in one stage, and a plain row count reads no data columns from storage.
    """
    month_spine_df = create_literal_df(
        measure_dfs[0].sparkSession, months, schemas.MONTH
    ).coalesce(1)
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        measure_dfs,
        month_spine_df,
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in unioned_df.columns
        if name not in MONTH_COLUMNS
    }
    return unioned_df.groupBy(*MONTH_COLUMNS).agg(*aliased_exprs(**sum_exprs))
