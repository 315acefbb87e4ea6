"""Date and timestamp expressions. All timestamps in the feeds are UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp, ignoring trailing text. Return null if it is invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp"),
    )


def hour_key(text: Column | str) -> Column:
    """``2019-04-13 10:33:57`` as ``2019041310``."""
    return F.translate(F.substring(text, 1, 13), "- ", "")


def make_hour_key(date: Column | str, hour: Column | str) -> Column:
    """Build a ``yyyyMMddHH`` hour key from a date and an hour of the day."""
    return F.format_string(
        "%04d%02d%02d%02d", F.year(date), F.month(date), F.day(date), hour
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the UTC hour. ``date_trunc`` would use the session time zone, which may have a half-hour offset."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds. Adding an interval would be affected by daylight saving in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def format_processing_time(now: datetime | None = None) -> Column:
    """Return the processing time as a string literal for timestamping output rows."""
    return F.lit((now or datetime.now(UTC)).strftime("%Y-%m-%d %H:%M:%S"))
