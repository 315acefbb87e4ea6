"""Change data capture (CDC) feeds: inserts, updates and deletes from the orders and order-lines tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payloads import (
    STRING_MAP_TYPE,
    parse_object,
    string_struct_type,
)
from tillstream.functions.text import is_empty
from tillstream.functions.times import parse_time
from tillstream.sources.tables import ARRIVAL_ORDER, LINE_FEED, read_feed
from tillstream.sources.validation import select_accepted_records, rejection_reason

# Fields of the changed row that are needed to validate the record.
_REQUIRED_FIELDS = ("order_id", "sub_order_id", "modify_time")

CHANGE_ORDER = ("modified_at", *ARRIVAL_ORDER)


def data_field(name: str) -> Column:
    """Return a field of the changed row as a string column."""
    return F.col(f"data.{name}")


def data_fields(*names: str) -> list[Column]:
    return [data_field(name) for name in names]


def read_changes(
    spark: SparkSession, source: str, *topics: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read the valid records of one or both stored CDC feeds, parsing ``fields`` into ``data``."""
    return select_accepted_records(
        decode_changes(read_feed(spark, source, *topics), *fields)
    )


def decode_changes(records: DataFrame, *fields: str) -> DataFrame:
    """Add the CDC envelope, ``order_id``, ``sub_order_id``, ``modified_at`` and ``reason`` to feed records.

    In the envelope, ``tp`` is the operation, ``es`` an opaque stamp and ``data`` the after image, of which only the
    required fields and ``fields`` are parsed. ``updata`` holds the previous values of the changed fields; it is a map
    because a struct cannot distinguish a missing field from a null one.
    """
    return _decode(records, string_struct_type(*_REQUIRED_FIELDS, *fields))


def decode_whole_changes(records: DataFrame) -> DataFrame:
    """Decode like ``decode_changes``, but parse ``data`` as a map of all fields, including unknown ones."""
    return _decode(records, STRING_MAP_TYPE)


def _decode(records: DataFrame, data_schema: str) -> DataFrame:
    envelope_schema = f"struct<tp: string, es: string, data: {data_schema}, updata: {STRING_MAP_TYPE}>"
    is_line = F.col("topic") == LINE_FEED
    reason = rejection_reason(
        bad_tp=F.expr("tp IS NULL OR tp NOT IN ('INSERT', 'UPDATE', 'DELETE')"),
        no_data=F.isnull("data"),
        no_order_id=is_empty("order_id"),
        no_sub_order_id=is_line & is_empty("sub_order_id"),
        bad_modify_time=F.isnull("modified_at"),
    )
    return (
        records.withColumn("body", parse_object("payload", envelope_schema))
        .select("*", "body.*")
        .withColumns(
            {
                "order_id": data_field("order_id"),
                "sub_order_id": F.when(is_line, data_field("sub_order_id")),
                "modified_at": parse_time(data_field("modify_time")),
            }
        )
        .withColumn("reason", reason)
        .drop("body")
    )
