"""Date and time arithmetic on wall-clock timestamps.

Trip times are `timestamp_ntz`. Functions such as `date_trunc` convert them through the session time
zone and give wrong results around daylight-saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional minutes from `start` to `end`, after truncating both to whole seconds."""
    return F.expr(f"(unix_timestamp({end}) - unix_timestamp({start})) / 60")


def date_of(timestamp: str) -> str:
    """Return SQL for a timestamp's date. From 1970 on it uses division, because a cast allocates calendar objects."""
    fast_path = f"date_from_unix_date(int(unix_timestamp({timestamp}) div 86400))"
    return (
        f"if({timestamp} >= TIMESTAMP_NTZ '1970-01-01', {fast_path}, date({timestamp}))"
    )


def year_month(timestamp: str) -> Column:
    """Return the month as a sortable YYYYMM integer, such as 202601."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def source_year_month() -> Column:
    """Return the month of the row's source delivery as a YYYYMM integer."""
    return F.expr("year * 100 + month")


def hour_start(day: str, hour: str) -> Column:
    """Return the timestamp at the start of the given hour (0-23) on the given date."""
    return F.expr(f"timestampadd(HOUR, {hour}, CAST({day} AS TIMESTAMP_NTZ))")


def explode_hours() -> Column:
    """Generate one row for each hour of the day (0-23)."""
    return F.expr("explode(sequence(0, 23))")


def explode_days_of_month() -> Column:
    """Generate one row for each date in the month given by the `year` and `month` columns."""
    return F.expr(
        "explode(sequence(make_date(year, month, 1), last_day(make_date(year, month, 1))))"
    )
