"""Event-time watermarks for bounding streaming state."""

from pyspark.sql import Column, DataFrame

from tillstream.functions.times import add_seconds

# Two thousand Gregorian years.
EVENT_TIME_SHIFT_SECONDS = 730_485 * 86_400


def with_event_time_watermark(
    df: DataFrame, time_column: Column | str, delay_seconds: int
) -> DataFrame:
    """Add an ``event_time`` column with a watermark delay of ``delay_seconds``.

    Spark's initial watermark is the Unix epoch, so earlier timestamps would be late before any data has arrived.
    ``event_time`` is therefore shifted forward by 2,000 years, which preserves ordering, intervals and hour of day.
    """
    event_time = add_seconds(time_column, EVENT_TIME_SHIFT_SECONDS)
    return df.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )
