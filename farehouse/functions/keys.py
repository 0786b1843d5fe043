"""Hash keys for trips. The source has no trip id, so ten columns form a trip's natural key.

Both persisted keys hash the columns cast to strings. Their formats are fixed: changing one would invalidate
every key that is already stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns that identify a trip, in the order in which they are hashed.
NATURAL_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "tip_amount",
)

# Separators for the two keys, and the null placeholder used in trip ids.
TRIP_KEY_SEPARATOR = "|"
TRIP_ID_SEPARATOR = "-"
TRIP_ID_NULL_TEXT = "_dbt_utils_surrogate_key_null_"


def trip_key(key_columns: Sequence[str] = NATURAL_KEY) -> Column:
    """Return the silver surrogate key: SHA-256 of the key columns, skipping nulls."""
    parts = ", ".join(f"string({name})" for name in key_columns)
    return F.expr(f"sha2(concat_ws('{TRIP_KEY_SEPARATOR}', {parts}), 256)")


def trip_id(key_columns: Sequence[str] = NATURAL_KEY) -> Column:
    """Return the fact surrogate key: MD5 of the key columns, with a placeholder to preserve null positions."""
    parts = ", ".join(
        f"coalesce(string({name}), '{TRIP_ID_NULL_TEXT}')" for name in key_columns
    )
    return F.expr(f"md5(concat_ws('{TRIP_ID_SEPARATOR}', {parts}))")


def fingerprint(expressions: Iterable[str]) -> Column:
    """Return a 64-bit hash of SQL expressions. It avoids string casts, so it is much cheaper than a surrogate key.

    Collisions are possible, so use it for sketches and pre-filters, never as a substitute for the values.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{expr}, {expr} IS NULL' for expr in expressions)})"
    )


def sample_sort_key(key: str, seed: int) -> Column:
    """Return a uniform pseudo-random sort key that depends only on the seed and the row's key."""
    return F.md5(F.concat(F.lit(f"{seed}|"), key))
