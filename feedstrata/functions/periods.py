"""Convert periods and timestamps to sequential quarters, days and hours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def quarter_index(year: Column, period: Column) -> Column:
    """Return quarters since year 0 for ``Q01`` to ``Q04``; consecutive quarters differ by one."""
    return year.cast("bigint") * 4 + substring(period, 3, 1).try_cast("int") - 1


def quarter_year(index: Column) -> Column:
    """Return the year of a quarter index."""
    return floor(index / 4).cast("int")


def quarter_period(index: Column) -> Column:
    """Return the period code of a quarter index."""
    return concat(lit("Q0"), (pmod(index, lit(4)) + 1).cast("string"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
