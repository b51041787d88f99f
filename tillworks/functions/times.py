"""Date and time expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    substring_index,
    translate,
    trunc,
)


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def hours_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    elapsed = (ts - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return call_function("div", elapsed, lit(bucket_seconds))


def format_iso_timestamp(column: str) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss."""
    return translate(substring_index(col(column).cast("string"), ".", 1), " ", "T")


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month, which is cheaper to group by than a formatted string."""
    return trunc(col(column).cast("date"), "month")


def format_month(column: str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(col(column).cast("string"), "-", 2)


def date_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(column).cast("date")
