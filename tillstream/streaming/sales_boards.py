"""Streaming sales aggregates by merchandiser, department and item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.text import null_if_empty, or_default
from tillstream.operators.ranking import top_per
from tillstream.operators.sales import (
    SALE_COLUMNS,
    deduplicate_sales,
    aggregate_streaming_sales,
    aggregate_order_totals,
)
from tillstream.operators.watermarks import with_event_time_watermark
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.tables import LINE_FEED
from tillstream.storage import materialize
from tillstream.streaming.feeds import open_payments, open_sales, open_sales_in_scope
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.lookups import LiveLookups
from tillstream.streaming.runner import Stage, run

__all__ = [
    "buyer_hourly_sales_stream",
    "dept_hourly_sales_stream",
    "hourly_top_items_stream",
    "payment_rate_sliding_stream",
]

_TOP_ITEMS_SCHEMA = "pay_hour string, place int, item_id string, item_name string, revenue decimal(28,2), units long"


def buyer_hourly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the ``buyer_hourly_sales`` table: hourly sales metrics per merchandiser, deduplicated by sub-order.

    Only the first sale received for each sub-order is counted, regardless of age, and no scope filter applies. An
    order with lines from several merchandisers counts once for each. A missing merchandiser defaults to "-1".
    """
    return _hourly_sales_by(
        "buyer", "buyer_hourly_sales", source, Output(spark, output), settings
    )


def dept_hourly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the ``dept_hourly_sales`` table: hourly sales metrics per department, deduplicated by sub-order.

    Follows the same rules as ``buyer_hourly_sales_stream``. Distinct order counts cannot be rolled up from that
    table, because one order may have lines from several merchandisers in a department.
    """
    return _hourly_sales_by(
        "dept_id", "dept_hourly_sales", source, Output(spark, output), settings
    )


def _hourly_sales_by(
    group_col: str, table_name: str, source: str, out: Output, settings: Settings
) -> DataFrame:
    keys = ["pay_hour", group_col]
    sales_df = open_sales(source, out, settings, "sub_order_id", group_col)
    deduplicated_df = deduplicate_sales(
        sales_df, *SALE_COLUMNS, or_default(group_col).alias(group_col)
    )
    order_totals_queue = StageQueue(
        out, "order_totals", aggregate_order_totals(deduplicated_df, keys).schema
    )

    def append_order_totals(batch_df: DataFrame, batch_id: int) -> None:
        order_totals_queue.append(aggregate_order_totals(batch_df, keys), batch_id)

    metrics_df = aggregate_streaming_sales(
        order_totals_queue.stream(), keys
    ).withColumnRenamed("lines", "sub_orders")
    table = out.table(table_name, metrics_df.schema, keys)
    run(
        out,
        settings,
        Stage(
            "first_sales",
            deduplicated_df,
            append_order_totals,
            "update",
            writes=order_totals_queue,
        ),
        Stage(table_name, metrics_df, table.upsert, "update", reads=order_totals_queue),
    )
    return table.read()


def hourly_top_items_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """Maintain the ``top_items`` table: each hour's top items by revenue, enriched with item names.

    Uses the same sales as the hourly table, including duplicates, and breaks ties by ascending item ID. Revenue can
    decrease, so ``item_totals`` stores every item and each updated hour is re-ranked from it.
    """
    out = Output(spark, output)
    item_totals_df = (
        open_sales_in_scope(source, out, settings, "item_id")
        .where("item_id != ''")
        .groupBy("pay_hour", "item_id")
        .agg(F.sum("total_price").alias("revenue"), F.sum("buy_count").alias("units"))
    )
    item_totals_table = out.table(
        "item_totals", item_totals_df.schema, ["pay_hour", "item_id"]
    )
    top_items_table = out.table("top_items", _TOP_ITEMS_SCHEMA, ["pay_hour", "place"])
    lookups = LiveLookups(source, out, settings)

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        item_totals_table.upsert(batch_df, batch_id)
        candidates_df = item_totals_table.read(matching=batch_df.select("pay_hour"))
        top_items_df = materialize(
            top_per(candidates_df, ["pay_hour"], [F.desc("revenue"), "item_id"], places)
        )
        enriched_df = lookups.for_rows(top_items_df, item_name="item_id").attach(
            top_items_df, item_name="item_id"
        )
        top_items_table.upsert(
            enriched_df.withColumn("item_name", null_if_empty("item_name_value")),
            batch_id,
        )

    run(out, settings, Stage("top_items", item_totals_df, update_rankings, "update"))
    return top_items_table.read()


def payment_rate_sliding_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the ``payment_rates`` table: payment count, units and revenue per item and sliding window.

    Surfaces demand spikes within seconds. There is one row per window and item with a line payment, and duplicate
    payments are counted. Each row is emitted immediately and updated by payments up to ``lateness_seconds`` late,
    after which its state is evicted.
    """
    out = Output(spark, output)
    window = F.window(
        "modified_at",
        f"{settings.window_seconds} seconds",
        f"{settings.slide_seconds} seconds",
    )
    payments_df = open_payments(source, out, settings, LINE_FEED).select(
        window, or_default("item_id").alias("item_id"), "buy_count", "total_price"
    )
    # A window can end up to one window duration after its payments, so add that duration to the watermark delay.
    rates_df = (
        with_event_time_watermark(
            payments_df,
            "window.end",
            settings.lateness_seconds + settings.window_seconds,
        )
        .groupBy("event_time", F.col("window.start").alias("window_start"), "item_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.zeroifnull("buy_count")).alias("units"),
            F.sum("total_price").alias("revenue"),
        )
        .drop("event_time")
    )
    table = out.table("payment_rates", rates_df.schema, ["window_start", "item_id"])
    run(out, settings, Stage("payment_rates", rates_df, table.upsert, "update"))
    return table.read()
