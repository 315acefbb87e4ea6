"""Streaming alerts for missing order headers and payments.

Both jobs hold a row in the state store until the watermark shows that a matching event can no longer arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.orders import extract_order_events, is_paid_in_time
from tillstream.operators.watermarks import with_event_time_watermark
from tillstream.operators.window_join import window_join
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.tables import CHANGE_FEEDS, HEADER_FEED
from tillstream.streaming.feeds import open_feeds, open_payments
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.runner import Stage, run

__all__ = ["unmatched_paid_lines_stream", "unpaid_order_timeouts_stream"]


def unmatched_paid_lines_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append paid lines with no matching header within the allowed lateness to the ``unmatched_lines`` log.

    These lines are paid but will never be published. Each stays in checkpointed state and is reported once both
    feeds have advanced ``lateness_seconds`` past its last window. Returns all alerts so far.
    """
    out = Output(spark, output)
    alert_columns = [
        "record_id",
        "order_id",
        "sub_order_id",
        "modified_at",
        "total_price",
    ]
    payments = open_payments(source, out, settings, *CHANGE_FEEDS).select(
        *alert_columns
    )
    queue = StageQueue(out, "payment_times", payments.schema)
    is_line = F.isnotnull("sub_order_id")

    def enqueue_payments(batch_df: DataFrame, batch_id: int) -> None:
        # Only header timestamps are needed. Deduplicate them to avoid fan-out in the join.
        header_times = (
            batch_df.where(~is_line).select("order_id", "modified_at").distinct()
        )
        queue.append(union_all([batch_df.where(is_line), header_times]), batch_id)

    queued_payments = queue.stream()
    joined = window_join(
        queued_payments.where(is_line),
        queued_payments.where(~is_line),
        settings,
        "left",
    )
    unmatched = joined.where("header.order_id IS NULL").select(
        *[f"line.{name}" for name in alert_columns]
    )
    alert_log = out.log("unmatched_lines", unmatched.schema)
    run(
        out,
        settings,
        Stage("payment_times", payments, enqueue_payments, writes=queue),
        Stage("unmatched_lines", unmatched, alert_log.append, reads=queue),
    )
    return alert_log.read()


def unpaid_order_timeouts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append orders not paid within the payment timeout after creation to the ``unpaid_orders`` log.

    Alerts are also delayed by the allowed lateness and are not retracted by a later payment or delete. Each order's
    first creation and payment events stay in state indefinitely, so reinserting it never raises a duplicate alert.
    """
    out = Output(spark, output)
    orders = _aggregate_order_events(
        extract_order_events(open_feeds(source, out, settings, HEADER_FEED), "shop_id")
    )
    queue = StageQueue(
        out,
        "known_orders",
        orders.select("order_id", "opening", "paid_at", "waits_from").schema,
    )

    def enqueue_order_updates(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.where(
            F.expr("just_opened OR opening.modified_at < waits_from")
            | is_paid_in_time(settings)
        )
        # Add a heartbeat row with no order ID to advance the watermark even if the latest event was filtered out.
        queue.append(
            union_all([updates, batch_df.agg(F.max("newest").alias("waits_from"))]),
            batch_id,
        )

    overdue_orders = _find_overdue_orders(queue.stream(), settings)
    alert_log = out.log("unpaid_orders", overdue_orders.schema)
    run(
        out,
        settings,
        Stage("known_orders", orders, enqueue_order_updates, "update", writes=queue),
        Stage("unpaid_orders", overdue_orders, alert_log.append, reads=queue),
    )
    return alert_log.read()


def _aggregate_order_events(events: DataFrame) -> DataFrame:
    """Return each order's earliest ``opening`` and ``paid_at``.

    ``waits_from`` is the event time of the first creation event to be processed.
    """
    order_state = (
        events.withColumn("delivered_at", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.min("opening").alias("opening"),
            F.min("paid_at").alias("paid_at"),
            F.min(
                F.expr(
                    "nvl2(opening, struct(delivered_at, opening.modified_at AS time), NULL)"
                )
            ).alias("opened"),
            F.max(F.greatest("opening.modified_at", "paid_at")).alias("newest"),
            F.max("delivered_at").alias("now"),
        )
    )
    return order_state.selectExpr(
        "*", "opened.time AS waits_from", "opened.delivered_at = now AS just_opened"
    )


def _find_overdue_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return orders that were not paid within the timeout.

    All updates for an order share one event time, so they form a single group that is emitted once.
    """
    delay_seconds = settings.payment_timeout_seconds + settings.lateness_seconds + 1
    return (
        with_event_time_watermark(orders, "waits_from", delay_seconds)
        .groupBy("order_id", "event_time")
        # A plain min over structs would use a sort aggregate, and Spark 4.1 fails to cache such a micro-batch.
        .agg(
            F.array_min(F.collect_set("opening")).alias("opening"),
            F.min("paid_at").alias("paid_at"),
        )
        .where(F.isnotnull("opening") & ~is_paid_in_time(settings))
        .selectExpr("order_id", "opening.shop_id", "opening.modified_at AS created_at")
    )
