"""Numeric expressions that safely handle nulls, NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(*columns: str) -> Column:
    """Return true where no column is null, infinite or NaN (which Spark orders above infinity)."""
    return F.expr(" AND ".join(f"abs({name}) < double('inf')" for name in columns))


def whole_cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding its decimal value half away from zero. Return null if not finite.

    The double nearest to 1.005 is slightly below it. `round` handles this correctly through a decimal string, but
    is slow, so it is only used for amounts close to half a cent.
    """
    is_near_half = f"abs({amount} * 100 - rint({amount} * 100)) > 0.49"
    cents = F.expr(
        f"try_cast(rint(100 * if({is_near_half}, round({amount}, 2), {amount})) AS BIGINT)"
    )
    return F.when(all_finite(amount), cents)


def bin_start(value: str, width: int) -> Column:
    """Round a value down to a multiple of `width`. Negative values round toward negative infinity."""
    return F.expr(f"floor({value} / {width:d}) * {width:d}")
