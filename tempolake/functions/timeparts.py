"""Epoch-millisecond instants and their UTC calendar parts, as native columns.

All conversions go through ``TIMESTAMP_NTZ`` (a wall time without zone), so
no result depends on ``spark.sql.session.timeZone``: an instant whose local
wall time falls into a daylight-saving gap still converts exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_time(ms: Column | str) -> Column:
    """Epoch milliseconds -> UTC wall time (``timestamp_ntz``), millisecond exact."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def epoch_ms(wall: Column | str) -> Column:
    """UTC wall time -> epoch milliseconds, truncating toward negative infinity."""
    seconds = (_col(wall) - F.expr(_EPOCH)).cast("decimal(20,6)")
    return F.floor(seconds * 1000).cast("bigint")


def hour_of(wall: Column) -> Column:
    return F.hour(wall)


def day_of(wall: Column) -> Column:
    return F.dayofmonth(wall)


def iso_week_of(wall: Column) -> Column:
    """ISO 8601 week number 1-53 (2018-12-31 is week 1)."""
    return F.weekofyear(wall)


def month_of(wall: Column) -> Column:
    return F.month(wall)


def year_of(wall: Column) -> Column:
    """Calendar year, not the ISO week-year."""
    return F.year(wall)


def iso_weekday_of(wall: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(wall) + 1


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(utc_wall_time(ms))


def calendar_parts(ms: Column | str) -> dict[str, Column]:
    """The six calendar columns of the time dimension for an epoch-ms column."""
    wall = utc_wall_time(ms)
    return {
        "hour": hour_of(wall).cast("int"),
        "day": day_of(wall).cast("int"),
        "week": iso_week_of(wall).cast("int"),
        "month": month_of(wall).cast("int"),
        "year": year_of(wall).cast("int"),
        "weekday": iso_weekday_of(wall).cast("int"),
    }
