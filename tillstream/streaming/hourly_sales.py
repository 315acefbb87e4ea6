"""Streaming hourly sales aggregation (the second main job) and its bounded-state variants."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.sketches import distinct_sketch
from tillstream.functions.text import null_if_empty
from tillstream.operators.sales import (
    SALE_COLUMNS,
    SCOPE_FIELDS,
    in_scope,
    aggregate_streaming_sales,
    aggregate_order_totals,
    sales_metric_aggregates,
)
from tillstream.operators.watermarks import with_event_time_watermark
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.hourly import HourlyTable, open_hourly_table, upsert_hours
from tillstream.sinks.output import Output
from tillstream.sources.sales import decode_sales, messages_to_records
from tillstream.sources.tables import PAID_FEED
from tillstream.sources.validation import (
    select_accepted_records,
    select_wanted_and_malformed,
)
from tillstream.streaming.feeds import (
    build_ingest_stage,
    open_feeds,
    open_sales_in_scope,
)
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.paid_lines import open_message_log, build_paid_line_stages
from tillstream.streaming.runner import Stage, run

__all__ = [
    "hourly_sales_stream",
    "orders_to_hourly_sales_stream",
    "hourly_sales_closed_stream",
    "hourly_orders_approx_stream",
]


def hourly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert revenue, units and distinct order counts per payment hour into the ``hourly_sales`` table.

    Only sales with an in-scope business type and category are included, and revenue uses list price. Late sales
    always update their hour, and duplicate messages are counted again in the sums. Malformed records go to the
    ``sales_quarantine`` log. Each micro-batch overwrites the hours it changed, so replays are idempotent. A failed
    write fails the run. Returns the table.
    """
    out = Output(spark, output)
    table = open_hourly_table(out, settings)
    run(
        out,
        settings,
        *_build_hourly_stages(
            open_feeds(source, out, settings, PAID_FEED), table, source, out, settings
        )
    )
    return table.read().drop("create_time")


def orders_to_hourly_sales_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run both main jobs, with the hourly sales job consuming the messages published by the paid-line stream.

    Stages ``changes``, ``join`` and ``publish`` form the first job, and ``sales`` and ``hours`` the second. Each has
    its own checkpoint, so ``Settings.stages`` lets either job stop and resume independently without double counting.
    """
    out = Output(spark, output)
    table = open_hourly_table(out, settings)
    published = messages_to_records(open_message_log(out).stream())
    hourly_stages = _build_hourly_stages(
        published, table, source, out, replace(settings, commit_group="")
    )
    run(out, settings, *build_paid_line_stages(source, out, settings), *hourly_stages)
    return table.read().drop("create_time")


def _build_hourly_stages(
    records: DataFrame, table: HourlyTable, source: str, out: Output, settings: Settings
) -> list[Stage]:
    """Build stages that pre-aggregate each micro-batch by order to avoid skew, then roll the totals up by hour."""
    parsed = select_wanted_and_malformed(
        decode_sales(records, *SCOPE_FIELDS), [*SALE_COLUMNS, *SCOPE_FIELDS]
    )
    queue = StageQueue(
        out,
        "order_totals",
        aggregate_order_totals(select_accepted_records(parsed), ["pay_hour"]).schema,
    )

    def enqueue_order_totals(batch_df: DataFrame, batch_id: int) -> None:
        queue.append(aggregate_order_totals(batch_df, ["pay_hour"]), batch_id)

    hourly_totals = aggregate_streaming_sales(queue.stream(), ["pay_hour"])
    return [
        build_ingest_stage(
            "sales",
            parsed,
            source,
            out,
            settings,
            enqueue_order_totals,
            in_scope(settings),
            queue,
        ),
        Stage(
            "hours",
            hourly_totals,
            lambda batch_df, _: upsert_hours(table, batch_df),
            "update",
            reads=queue,
        ),
    ]


def hourly_sales_closed_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each hour's final sales totals to the ``closed_hours`` log and evict its state.

    A window closes once a payment is seen ``lateness_seconds`` past its end; later sales for it are dropped.
    """
    out = Output(spark, output)
    sales = open_sales_in_scope(source, out, settings).select("paid_at", *SALE_COLUMNS)
    sales = with_event_time_watermark(sales, "paid_at", settings.lateness_seconds)
    hourly_totals = (
        aggregate_order_totals(sales, [F.window("event_time", "1 hour"), "pay_hour"])
        .groupBy("window", "pay_hour")
        .agg(*sales_metric_aggregates(orders=F.count("*")))
        .drop("window")
    )
    log = out.log("closed_hours", hourly_totals.schema)
    run(out, settings, Stage("closed_hours", hourly_totals, log.append))
    return log.read()


def hourly_orders_approx_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert exact revenue and approximate distinct order and consumer counts into ``hourly_estimates``.

    Each hour uses two HyperLogLog sketches, so its state is bounded regardless of order volume.
    """
    out = Output(spark, output)
    hourly_estimates = (
        open_sales_in_scope(source, out, settings, "consumer_id")
        .groupBy("pay_hour")
        .agg(
            F.sum("total_price").alias("total_sale"),
            F.hll_sketch_estimate(distinct_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(distinct_sketch(null_if_empty("consumer_id"))).alias(
                "approx_consumers"
            ),
        )
    )
    table = out.table(
        "hourly_estimates", hourly_estimates.schema, ["pay_hour"], small=True
    )
    run(
        out,
        settings,
        Stage("hourly_estimates", hourly_estimates, table.upsert, "update"),
    )
    return table.read()
