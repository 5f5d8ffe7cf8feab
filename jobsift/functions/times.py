"""Time expressions: lenient parsing to naive timestamps, schedule arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_naive(col: Column, fmt: str) -> Column:
    """Parse text with ``fmt`` to TIMESTAMP_NTZ; null when it does not parse.

    The session runs in UTC, so the round trip through TIMESTAMP keeps the
    wall-clock value.
    """
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def parse_schedule_time(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' or 'YYYY-MM-DD HH:MM:SS'; anything else is null."""
    return F.coalesce(parse_naive(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                      parse_naive(col, "yyyy-MM-dd HH:mm:ss"))


def next_run(start: Column, frequency: Column, interval: Column) -> Column:
    """``start`` plus ``interval`` days, weeks or calendar months (clamped to month end).

    Frequency is compared exactly; anything else, null included, means days.
    """
    n = F.coalesce(interval, F.lit(1))
    return (F.when(frequency == F.lit("weekly"), F.timestamp_add("DAY", n * 7, start))
            .when(frequency == F.lit("monthly"), F.timestamp_add("MONTH", n, start))
            .otherwise(F.timestamp_add("DAY", n, start)))


def format_seconds(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
