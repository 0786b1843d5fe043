"""Bronze layer: all raw rows, unmodified, with source and ingestion time metadata."""

from __future__ import annotations

import logging

from farehouse.months import DEFAULT_MONTH, DEFAULT_YEAR, Month
from farehouse.plans.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def land_month(
    lake: Lakehouse, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> int:
    """Overwrite the month's bronze partition from its raw files, in one pass without a shuffle.

    Reruns are idempotent, and files with no rows leave the partition empty. If the month has no files,
    raises `MissingDelivery` and changes nothing. Returns the number of rows written.
    """
    source_month = Month(year, month)
    rows_written = lake.bronze.replace_months(
        lake.landing.read_month(source_month), [source_month]
    )
    log.info("Landed %d rows of %s in bronze.", rows_written, source_month)
    return rows_written
