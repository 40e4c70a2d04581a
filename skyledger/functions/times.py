"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400

MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Resolution of stored timestamps. Adding it makes an inclusive lower bound exclusive.
ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def decimal_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from start to end as a decimal, so that sums have no rounding error."""
    return F.expr(f"CAST(({end}) - ({start}) AS decimal(18,6))")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from start to end as a double."""
    return decimal_seconds_between(start, end).cast("double")


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from start to end as a double."""
    return seconds_between(start, end) / MINUTE


def period_index_sql(timestamp: str, period_seconds: int) -> str:
    """Return SQL for the index of the midnight-aligned period containing ``timestamp``."""
    return f"((({timestamp}) - {MIN_TIMESTAMP}) div INTERVAL {period_seconds} SECONDS)"


def period_start_sql(period_index: str, period_seconds: int) -> str:
    """Return SQL for the start timestamp of the period at ``period_index``."""
    return f"({MIN_TIMESTAMP} + INTERVAL {period_seconds} SECONDS * {period_index})"


def floor_time(timestamp: str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its midnight-aligned period."""
    return F.expr(
        period_start_sql(period_index_sql(timestamp, period_seconds), period_seconds)
    )


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss.ffffff``.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    as_string = f"string({timestamp})"
    return F.expr(
        f"concat(split_part({as_string}, '.', 1), '.', rpad(split_part({as_string}, '.', 2), 6, '0'))"
    )
