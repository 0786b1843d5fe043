"""Helpers for building, aliasing and reordering columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Columns added by schema evolution can have arbitrary names."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword argument name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def reorder_columns(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move `leading_columns` to the front and keep the rest, so new source columns propagate downstream."""
    other_columns = [name for name in df.columns if name not in leading_columns]
    return df.selectExpr(*map(quoted, [*leading_columns, *other_columns]))
