"""The hourly sales sink, shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame

from tillstream.functions.times import format_processing_time
from tillstream.settings import Settings, parse_key_value_options
from tillstream.sinks.jdbc import JdbcTable
from tillstream.sinks.output import Output
from tillstream.sinks.table import Table
from tillstream.sources.tables import SCHEMAS

HourlyTable = Table | JdbcTable

_SCHEMA = SCHEMAS["stored_hour_totals"]


def open_hourly_table(
    out: Output, settings: Settings, initial: DataFrame | None = None
) -> HourlyTable:
    """Open the JDBC table if one is configured, otherwise ``hourly_sales``, seeded from ``initial`` if new."""
    if settings.jdbc_url:
        properties = parse_key_value_options(settings.jdbc_options)
        return JdbcTable(
            out.spark,
            settings.jdbc_url,
            properties,
            settings.jdbc_table,
            _SCHEMA,
            ["pay_hour"],
        )
    table = out.table("hourly_sales", _SCHEMA, ["pay_hour"], small=True)
    if initial is not None and not table.exists():
        table.replace(initial)
    return table


def upsert_hours(table: HourlyTable, hourly_totals: DataFrame) -> None:
    """Upsert hourly totals with the processing time. Writing full totals, not increments, makes retries safe."""
    table.upsert(hourly_totals.withColumn("create_time", format_processing_time()))
