"""Broadcast lookup tables only after checking that they are small enough."""

from __future__ import annotations

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.sources import files

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def is_small(lookup: DataFrame, limit: int | None = None) -> bool:
    """Return whether `lookup` has input files totalling at most `limit` bytes (default: the broadcast limit)."""
    paths = lookup.inputFiles()
    cumulative_bytes = accumulate(
        files.size(lookup.sparkSession, unquote(path)) for path in paths
    )
    return bool(paths) and all(
        total <= (limit or BROADCAST_LIMIT_BYTES) for total in cumulative_bytes
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a projection of a stored table if its input files are small.

    Larger lookups, and those with no input files to measure, fall back to a regular shuffle join, where
    adaptive query execution handles skewed keys.
    """
    return F.broadcast(lookup) if is_small(lookup) else lookup
