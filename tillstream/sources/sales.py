"""The paid-line feed: one flat JSON message per paid order line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import MONEY, parse_amount, parse_count
from tillstream.functions.payloads import parse_object, string_struct_type
from tillstream.functions.text import is_empty
from tillstream.functions.times import hour_key, parse_time, utc_date
from tillstream.sources.tables import PAID_FEED, read_feed
from tillstream.sources.validation import rejection_reason, filter_valid_records

# The fields of a paid line. Messages also include their creation time.
LINE_FIELDS = (
    "sub_order_id",
    "order_id",
    "consumer_id",
    "pay_time",
    "buyer_province",
    "buyer_city",
    "order_type",
    "es",
    "channel_id",
    "shop_id",
    "item_id",
    "barcode",
    "buy_count",
    "deal_price",
    "total_price",
    "bus_type",
    "store_code",
    "shop_type",
    "buyer",
    "dept_id",
    "dept_name",
    "buyer_group_name",
    "cid1",
    "brand_id",
)
MESSAGE_FIELDS = (*LINE_FIELDS, "json_create_time")

# Maps current field names to their names in the legacy message format.
_LEGACY_FIELD_NAMES = {
    "dept_id": "deptId",
    "dept_name": "deptName",
    "buyer_group_name": "buyerGroupName",
    "json_create_time": "json_createTime",
}

# Fields a message must have to be a valid sale.
_REQUIRED_FIELDS = ("order_id", "pay_time", "total_price", "buy_count")

_PARSERS = {
    "total_price": parse_amount,
    "deal_price": parse_amount,
    "buy_count": parse_count,
}


def read_sales(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    """Read the valid records of the stored paid-line feed, decoded by ``decode_sales``. Duplicates are not removed."""
    return filter_valid_records(
        decode_sales(read_feed(spark, source, PAID_FEED), *fields)
    )


def decode_sales(records: DataFrame, *fields: str) -> DataFrame:
    """Add the required fields, ``fields``, ``paid_at``, ``pay_date``, ``pay_hour`` and ``reason`` to feed records.

    No other fields are parsed. Current and legacy messages produce the same schema. Prices and ``buy_count`` are
    parsed to numeric types, and are null if invalid.
    """
    field_names = (*_REQUIRED_FIELDS, *fields)
    legacy_names = {
        name: _LEGACY_FIELD_NAMES[name]
        for name in field_names
        if name in _LEGACY_FIELD_NAMES
    }
    typed_columns = {
        name: _PARSERS[name](F.col(name)) for name in field_names if name in _PARSERS
    }
    coalesced_columns = {
        name: F.coalesce(name, legacy_name)
        for name, legacy_name in legacy_names.items()
    }
    reason = rejection_reason(
        no_order_id=is_empty("order_id"),
        bad_pay_time=F.isnull("paid_at"),
        bad_total_price=F.isnull("total_price"),
        bad_buy_count=F.isnull("buy_count"),
    )
    return (
        records.withColumn(
            "body",
            parse_object(
                "payload", string_struct_type(*field_names, *legacy_names.values())
            ),
        )
        .select("*", "body.*")
        .withColumns(
            {
                **typed_columns,
                **coalesced_columns,
                "paid_at": parse_time(F.col("pay_time")),
            }
        )
        .withColumns(
            {
                "pay_date": utc_date("paid_at"),
                "pay_hour": hour_key("pay_time"),
                "reason": reason,
            }
        )
        .drop("body", *legacy_names.values())
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert text file messages (column ``value``) to the feed schema, with null IDs, partitions and offsets."""
    return messages.select(
        F.lit(PAID_FEED).alias("topic"),
        *[
            F.lit(None).cast("long").alias(name)
            for name in ("record_id", "partition_no", "offset_no")
        ],
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def decode_published(messages: DataFrame) -> DataFrame:
    """Deserialize messages published by this library (column ``value``) back into paid lines."""
    lines = messages.select(
        parse_object("value", string_struct_type(*LINE_FIELDS)).alias("body")
    ).select("body.*")
    types = {"buy_count": "long", "deal_price": MONEY, "total_price": MONEY}
    return lines.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    ).select(*LINE_FIELDS)
