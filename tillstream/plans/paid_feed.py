"""Archiving, re-routing and auditing the published paid lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.text import java_hash
from tillstream.functions.times import add_seconds
from tillstream.operators.sales import SCOPE_FIELDS, in_scope
from tillstream.operators.timeline import Timeline, running_count
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks import kafka
from tillstream.sinks.output import Output
from tillstream.sources.sales import MESSAGE_FIELDS, decode_sales, read_sales
from tillstream.sources.tables import ARRIVAL_ORDER, PAID_FEED, read_feed
from tillstream.sources.validation import select_wanted_and_malformed

__all__ = [
    "paid_feed_archive",
    "route_by_key_hash",
    "sub_order_conflicts",
    "scope_text_mismatch",
]


def paid_feed_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the paid-line messages of both formats into one typed table, partitioned by payment date.

    Overwrites the tables ``paid_archive``, which has all 25 fields, and ``quarantine``.
    """
    out = Output(spark, output)
    columns = [
        *MESSAGE_FIELDS,
        "paid_at",
        "pay_hour",
        in_scope(settings).alias("in_scope"),
        "pay_date",
    ]
    decoded = decode_sales(read_feed(spark, source, PAID_FEED), *MESSAGE_FIELDS)
    sales = out.quarantine(select_wanted_and_malformed(decoded, columns)).drop("topic")
    archive = out.save(
        "paid_archive", sales.hint("rebalance", "pay_date"), partition_by=["pay_date"]
    )
    return archive.select(
        "record_id",
        "order_id",
        "sub_order_id",
        "paid_at",
        "pay_date",
        "pay_hour",
        "total_price",
        "deal_price",
        "buy_count",
        "dept_id",
        "dept_name",
        "buyer_group_name",
        "in_scope",
    )


def route_by_key_hash(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    partitions: int = 32,
) -> DataFrame:
    """Republish the paid lines hash-partitioned by order id, so that each order's lines share a partition.

    Overwrites the table ``routed``: key and unchanged payload in one folder per partition, with zero-based offsets
    in arrival order. If Kafka is configured, also publishes to the same partitions of ``Settings.routed_topic``.
    """
    sales = (
        read_sales(spark, source)
        .select(
            *ARRIVAL_ORDER,
            "order_id",
            "payload",
            java_hash("order_id").alias("key_hash"),
        )
        .withColumn("target_partition", F.pmod("key_hash", partitions))
    )
    numbered = (
        Timeline.of(sales, ["target_partition"], ARRIVAL_ORDER)
        .scan(number=running_count())
        .rows
    )
    routed = numbered.withColumn("target_offset", F.col("number") - 1).drop("number")
    saved = Output(spark, output).save(
        "routed", routed, partition_by=["target_partition"]
    )
    if settings.kafka_servers:
        # Ordering within a Kafka partition is only guaranteed with a single producer.
        sorted_sales = saved.repartition(
            partitions, "target_partition"
        ).sortWithinPartitions("target_offset")
        messages = sorted_sales.selectExpr(
            "order_id AS key", "payload AS value", "target_partition AS partition"
        )
        kafka.publish(messages, settings.routed_topic, settings)
    return saved.select(
        "record_id", "order_id", "key_hash", "target_partition", "target_offset"
    )


def sub_order_conflicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sub-orders published more than once, distinguishing harmless replays from conflicting duplicates.

    ``variants`` is 1 if the duplicates differ only in formatting. ``outlived_memory`` flags those that arrived after
    the publishing job's deduplication state for the first record had expired.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    state_expires_at = add_seconds("first_arrived_at", settings.memory_seconds)
    return (
        read_sales(spark, source, "sub_order_id")
        .where("sub_order_id != ''")
        .groupBy("sub_order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("order_id", "paid_at", "total_price", "buy_count").alias(
                "variants"
            ),
            F.min_by("record_id", arrival_order).alias("first_record_id"),
            F.min_by("total_price", arrival_order).alias("first_price"),
            F.max_by("total_price", arrival_order).alias("last_price"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where("copies > 1")
        .withColumn("outlived_memory", F.col("last_arrived_at") >= state_expires_at)
    )


def scope_text_mismatch(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sales where a substring match on the raw payload and a filter on the parsed fields disagree on scope.

    Spaces after colons, unquoted numbers and nested objects break the substring match, which explains a shift in the
    hourly figures when a consumer switches from one filter to the other.
    """

    def payload_contains_any(name: str, values: tuple[str, ...]) -> Column:
        return reduce(
            or_,
            [F.col("payload").contains(f'"{name}":"{value}"') for value in values],
            F.lit(False),
        )

    by_text = payload_contains_any(
        "bus_type", settings.business_types
    ) & ~payload_contains_any("cid1", settings.excluded_categories)
    return (
        read_sales(spark, source, *SCOPE_FIELDS)
        .select(
            "record_id",
            "pay_hour",
            "total_price",
            by_text.alias("by_text"),
            in_scope(settings).alias("by_fields"),
        )
        .where("by_text != by_fields")
    )
