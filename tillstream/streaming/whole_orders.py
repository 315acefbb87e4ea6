"""Publish each order as a single message containing its header and current lines."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import (
    MONEY_TOTAL,
    parse_amount_or_zero,
    parse_amount,
    parse_count,
)
from tillstream.functions.payloads import string_struct_type
from tillstream.functions.text import java_hash
from tillstream.operators.ranking import last_per
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks import kafka
from tillstream.sinks.output import Output
from tillstream.sources.changes import CHANGE_ORDER, decode_whole_changes
from tillstream.sources.tables import CHANGE_FEEDS
from tillstream.sources.validation import (
    select_accepted_records,
    select_wanted_and_malformed,
)
from tillstream.storage import materialize
from tillstream.streaming.feeds import build_ingest_stage, open_feeds
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.memory import build_aggregate_changelog_stage
from tillstream.streaming.runner import run

__all__ = ["whole_orders_stream"]

_ROW_KEYS = ["topic", "row_id"]
# Headers use an empty sub_order_id, which no line can have. ``fields`` is the row serialized as a JSON object.
_PARTS_SCHEMA = "order_id string, sub_order_id string, fields string"
_PART_KEYS = ["order_id", "sub_order_id"]
_MESSAGES_SCHEMA = "key string, value string, partition int, delivery_no long"


def whole_orders_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    partitions: int = 32,
) -> DataFrame:
    """Publish each order whose header or lines changed as one JSON message, keyed by order ID.

    Each header or line reflects its latest change, regardless of arrival order, and a line belongs to the order
    referenced by that change. Lines without a header are retained indefinitely. Deleting a header publishes a
    tombstone (a message with a null value). Malformed records go to the ``order_changes_quarantine`` log.

    Messages go to the ``order_messages`` log, and to ``Settings.order_topic`` if Kafka is configured, using the same
    partitioning as ``route_by_key_hash``. Returns the current orders from their latest messages, one row per line.
    """
    out = Output(spark, output)
    validated_df = select_wanted_and_malformed(
        decode_whole_changes(open_feeds(source, out, settings, *CHANGE_FEEDS)),
        _row_change_columns(),
    )
    changes_queue = StageQueue(
        out,
        "order_changes",
        select_accepted_records(validated_df).select(*_ROW_KEYS, "change").schema,
    )
    parts_table = out.table("order_parts", _PARTS_SCHEMA, _PART_KEYS)
    message_log = out.log("order_messages", _MESSAGES_SCHEMA)

    def append_latest_changes(batch_df: DataFrame, batch_id: int) -> None:
        changes_queue.append(last_per(batch_df, _ROW_KEYS, ["change"]), batch_id)

    def publish_changed_orders(changelog_df: DataFrame, batch_id: int) -> None:
        updates_df = _build_part_updates(changelog_df)
        stored_df = parts_table.read(
            matching=updates_df.select("order_id"), before=batch_id
        )
        messages_df = _find_changed_orders(stored_df, updates_df).withColumn(
            "partition", F.pmod(java_hash("key"), partitions)
        )
        if settings.kafka_servers:
            messages_df = materialize(messages_df)
            kafka.publish(messages_df, settings.order_topic, settings)
        message_log.append(
            messages_df.withColumn("delivery_no", F.lit(batch_id).cast("long")),
            batch_id,
        )
        old_df, new_df = (
            changelog_df.select(f"{side}.*").where("fields IS NOT NULL")
            for side in ("old", "new")
        )
        parts_table.upsert(new_df, batch_id, delete=old_df)

    ingest_stage = build_ingest_stage(
        "order_changes",
        validated_df,
        source,
        out,
        settings,
        append_latest_changes,
        writes=changes_queue,
    )
    run(
        out,
        settings,
        replace(ingest_stage, apart=F.isnotnull("reason")),
        build_aggregate_changelog_stage(
            "orders",
            out,
            changes_queue,
            _ROW_KEYS,
            F.max("change"),
            publish_changed_orders,
        ),
    )
    return _get_current_order_lines(message_log.read())


def _row_change_columns() -> list[Column]:
    """Return the ``row_id`` column and a ``change`` struct that sorts in change order. Deletes have null ``fields``."""
    sub_order_id = F.coalesce("sub_order_id", F.lit("")).alias("sub_order_id")
    fields = F.when(F.col("tp") != "DELETE", F.to_json("data")).alias("fields")
    change = F.struct(*CHANGE_ORDER, "order_id", sub_order_id, fields)
    return [
        F.coalesce("sub_order_id", "order_id").alias("row_id"),
        change.alias("change"),
    ]


def _build_part_updates(changelog_df: DataFrame) -> DataFrame:
    """Return header and line updates. Null ``fields`` marks a delete, or a moved line's removal from its old order."""
    current_exprs = "new.order_id, new.sub_order_id, new.fields"
    removal_exprs = "nullif(old.order_id, new.order_id), old.sub_order_id, NULL"
    updates_df = changelog_df.selectExpr(
        f"stack(2, {current_exprs}, {removal_exprs}) AS (order_id, sub_order_id, fields)"
    )
    return updates_df.where("order_id IS NOT NULL")


def _find_changed_orders(stored: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ``key`` and new ``value`` of each order whose message changed.

    An order is included if any part differs from its stored version and it has a header before or after the update.
    """
    joined_df = stored.withColumnRenamed("fields", "stored").join(
        updates_df.withColumn("edited", F.lit(True)), _PART_KEYS, "full"
    )
    parts_df = joined_df.withColumn("fields", F.expr("if(edited, fields, stored)"))
    has_changes = F.expr("bool_or(fields IS DISTINCT FROM stored)")
    has_or_had_header = F.expr(
        "bool_or(sub_order_id = '' AND coalesce(fields, stored) IS NOT NULL)"
    )
    return _build_order_messages(parts_df, has_changes & has_or_had_header)


def _build_order_messages(parts: DataFrame, should_publish: Column) -> DataFrame:
    """Build a message for each order that satisfies the aggregate predicate ``should_publish``.

    The value is ``{"header":{...},"lines":[{...}]}``, or null if the order has no header. Lines are sorted by ID, and
    parts with null ``fields`` are excluded.
    """
    current_parts = F.expr(
        "sort_array(collect_list(struct(sub_order_id, fields)) FILTER (WHERE fields IS NOT NULL))"
    )
    orders_df = (
        parts.groupBy("order_id")
        .agg(current_parts.alias("parts"), should_publish.alias("due"))
        .where("due")
    )
    header = F.expr("if(get(parts, 0).sub_order_id = '', parts[0].fields, NULL)")
    lines = F.array_join(F.slice("parts.fields", 2, F.size("parts")), ",")
    value = F.concat(
        F.lit('{"header":'), header, F.lit(',"lines":['), lines, F.lit("]}")
    )
    return orders_df.select(F.col("order_id").alias("key"), value.alias("value"))


def _get_current_order_lines(messages_df: DataFrame) -> DataFrame:
    line_schema = string_struct_type(
        "sub_order_id", "item_id", "sub_order_status", "buy_count", "total_price"
    )
    order = F.from_json(
        "value",
        f"header {string_struct_type('shop_id', 'pay_time')}, lines array<{line_schema}>",
    )

    def add_price(total: Column, line: Column) -> Column:
        return (total + parse_amount_or_zero(line["total_price"])).cast(MONEY_TOTAL)

    return (
        last_per(messages_df, ["key"], ["delivery_no"])
        .where("value IS NOT NULL")
        .select("key", "partition", F.inline(F.array(order)))
        .withColumn("order_lines", F.size("lines").cast("long"))
        .withColumn(
            "order_total", F.aggregate("lines", F.lit(0).cast(MONEY_TOTAL), add_price)
        )
        .withColumn("line", F.explode_outer("lines"))
        .select(
            F.col("key").alias("order_id"),
            F.coalesce("line.sub_order_id", F.lit("")).alias("sub_order_id"),
            F.col("partition").alias("target_partition"),
            "header.shop_id",
            "header.pay_time",
            "line.item_id",
            "line.sub_order_status",
            parse_count(F.col("line.buy_count")).alias("buy_count"),
            parse_amount(F.col("line.total_price")).alias("total_price"),
            "order_lines",
            "order_total",
        )
    )
