"""Arithmetic on timestamps without a time zone.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def start_of_hour(ts: Column | str) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def count_second_boundaries(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed between two timestamps. For example, 0.9 s to 1.1 s crosses one."""
    epoch = timestamp(EPOCH)
    return (
        F.floor(seconds_between(epoch, end)) - F.floor(seconds_between(epoch, start))
    ).cast("bigint")
