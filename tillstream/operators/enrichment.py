"""Enrichment of paid order lines from dimension lookups, and their serialization as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import MONEY, parse_amount_or_zero
from tillstream.functions.payloads import to_message
from tillstream.functions.text import or_default, extract_delimited_part
from tillstream.functions.times import format_processing_time
from tillstream.operators.lookups import Lookups
from tillstream.sources.sales import LINE_FIELDS

# The paid-line column used as each dimension's join key. The department is looked up afterwards, by buyer.
LINE_LOOKUPS = {
    "adjustment": "sub_order_id",
    "buyer": "barcode",
    "category": "item_id",
    "brand": "item_id",
}

DEPARTMENT_FIELDS = ("dept_id", "dept_name", "buyer_group_name")
LOOKED_UP_FIELDS = ("buyer", *DEPARTMENT_FIELDS, "cid1", "brand_id")


def parse_department_fields(lookup_value: Column | str) -> dict[str, Column]:
    """Split a delimited department lookup value into its three fields."""
    return {
        name: extract_delimited_part(lookup_value, i)
        for i, name in enumerate(DEPARTMENT_FIELDS, start=1)
    }


def enrich(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Adjust ``deal_price`` and add the merchandiser (``buyer``), department, category and brand.

    No rows are added or dropped: a lookup miss gives ``"-1"``, or no adjustment. The default buyer can map to a
    department like any other buyer. Raw lookup results are kept in ``<dimension>_value``.
    """
    lines = lookups.attach(lines, **LINE_LOOKUPS)
    lines = lines.withColumns(
        {
            "deal_price": (
                F.col("deal_price") - parse_amount_or_zero(F.col("adjustment_value"))
            ).cast(MONEY),
            "buyer": or_default("buyer_value"),
            "cid1": or_default("category_value"),
            "brand_id": or_default("brand_value"),
        }
    )
    lines = lookups.attach(lines, department="buyer")
    return lines.withColumns(parse_department_fields("department_value"))


def to_message_fields(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the 25 message fields from enriched lines, setting ``json_create_time`` to the processing time."""
    return lines.select(
        *LINE_FIELDS, format_processing_time().alias("json_create_time"), *extra_cols
    )


def serialize_enriched_line() -> Column:
    """Serialize an enriched line as JSON, aliased to ``value`` as Spark's text and Kafka sinks expect."""
    fields = {name: F.col(name) for name in LINE_FIELDS}
    return to_message(**fields, json_create_time=format_processing_time()).alias(
        "value"
    )
