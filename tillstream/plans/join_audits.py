"""Audits of the window join between header and line payments: matches, missed payments and their causes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.windows import SlidingWindows
from tillstream.operators.payments import header_payments, select_line_payments
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from tillstream.operators.window_join import (
    PAIR_ID_COLUMNS,
    pair_epoch_seconds,
    window_join,
    explode_shared_windows,
)
from tillstream.plans.paid_lines import read_payments
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.tables import ARRIVAL_ORDER, CHANGE_FEEDS, HEADER_FEED
from tillstream.storage import materialize

__all__ = [
    "window_join_pairs",
    "join_sliding_window",
    "unmatched_paid_changes",
    "window_size_recall",
    "late_change_audit",
]


def window_join_pairs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per pair of header and line payments that belong to the same order and share a window.

    This is the paid-lines join before deduplication by sub-order, so duplicate messages are separate records
    here. ``gap_seconds`` is the line time minus the header time. With the default windows, a gap of up to 3 seconds
    always matches, 4 seconds matches only when starting on an even second, and 5 seconds never matches.
    """
    payments = read_payments(spark, source, settings, *CHANGE_FEEDS)
    header_second, line_second = pair_epoch_seconds()
    shared_starts = SlidingWindows.of(settings).shared_starts(
        header_second, line_second
    )
    return window_join(
        select_line_payments(payments), header_payments(payments), settings
    ).select(
        *map(F.expr, PAIR_ID_COLUMNS),
        (line_second - header_second).alias("gap_seconds"),
        F.size(shared_starts).alias("shared_windows"),
        F.timestamp_seconds(shared_starts[0]).alias("first_window_start"),
    )


def join_sliding_window(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join header and line payments, returning one row per pair and shared window.

    The batch equivalent of ``window_join_panes_stream``, for rebuilding its output from the stored feeds. Late
    payments are never dropped.
    """
    payments = read_payments(spark, source, settings, *CHANGE_FEEDS)
    return explode_shared_windows(
        select_line_payments(payments), header_payments(payments), settings
    )


def unmatched_paid_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the payments that the join silently drops because no counterpart shares a window with them.

    A counterpart is a payment for the same order in the other feed. Returns one row per unmatched payment, with
    the reason "no_counterpart" or "outside_window" and the gap in seconds to the nearest counterpart.

    Only the nearest preceding and following counterparts are checked: if any counterpart shares a window with the
    payment, one of those two does.
    """
    payments = read_payments(spark, source, settings, *CHANGE_FEEDS).select(
        F.when(F.col("topic") == HEADER_FEED, "header").otherwise("line").alias("side"),
        "record_id",
        "order_id",
        "sub_order_id",
        F.unix_seconds("modified_at").alias("second"),
    )
    event_second = F.col("second")
    is_header = F.col("side") == "header"
    timeline = Timeline.of(
        payments, ["order_id"], ["second", "side", "record_id"]
    ).scan(
        header_before=previous_non_null(F.when(is_header, event_second)),
        line_before=previous_non_null(F.when(~is_header, event_second)),
        header_after=next_non_null(F.when(is_header, event_second)),
        line_after=next_non_null(F.when(~is_header, event_second)),
    )
    previous_second = F.expr("if(side = 'header', line_before, header_before)")
    next_second = F.expr("if(side = 'header', line_after, header_after)")
    windows = SlidingWindows.of(settings)
    is_matched = (previous_second >= windows.first_start(event_second)) | (
        next_second < windows.last_end(event_second)
    )
    nearest_gap = F.least(event_second - previous_second, next_second - event_second)
    return timeline.rows.where(~is_matched.eqNullSafe(True)).select(
        "side",
        "record_id",
        "order_id",
        "sub_order_id",
        F.when(nearest_gap.isNull(), "no_counterpart")
        .otherwise("outside_window")
        .alias("reason"),
        nearest_gap.alias("nearest_gap_seconds"),
    )


def window_size_recall(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    sizes: Sequence[int] = (5, 10, 30, 60, 300, 1800),
) -> DataFrame:
    """Measure how many paid sub-orders the join would match for each window size.

    Returns one row per size, with the number of join ``pairs`` and the ``recall``, the fraction of paid sub-orders
    matched. A wider window drops fewer lines but produces more pairs.

    The pairs are never materialized. For each size, a header matches the lines within one time interval, and a
    running sum per order counts the intervals that are active at each line.
    """
    payments = read_payments(spark, source, settings, *CHANGE_FEEDS)
    counts_by_second = materialize(
        payments.groupBy(
            "order_id", F.unix_seconds("modified_at").alias("second"), "sub_order_id"
        ).count()
    )
    event_second = F.col("second")
    payment_count = F.col("count")
    boundaries = []
    for size in sizes:
        windows = SlidingWindows(size, settings.slide_seconds)
        boundaries.append(
            F.struct(
                F.lit(size),
                windows.first_start(event_second),
                payment_count.alias("opened"),
            )
        )
        boundaries.append(
            F.struct(
                F.lit(size),
                windows.last_end(event_second),
                (-payment_count).alias("opened"),
            )
        )
    boundary_events = counts_by_second.where("sub_order_id IS NULL").select(
        "order_id", F.inline(F.array(*boundaries)).alias("size", "second", "opened")
    )
    # Interval boundaries have a null sub_order_id, so they sort before lines in the same second.
    events = union_all(
        [boundary_events, counts_by_second.where("sub_order_id IS NOT NULL")]
    )
    active_intervals = {
        f"open_{size}": running_sum(F.when(F.col("size") == size, F.col("opened")))
        for size in sizes
    }
    pair_counts = (
        Timeline.of(events, ["order_id"], ["second", "sub_order_id"], like=events)
        .scan(**active_intervals)
        .rows.where("sub_order_id IS NOT NULL")
        .groupBy("sub_order_id")
        .agg(
            *[
                F.sum(payment_count * F.col(f"open_{size}")).alias(f"pairs_{size}")
                for size in sizes
            ]
        )
    )
    metrics_per_size = [
        F.struct(
            F.lit(size).alias("window_seconds"),
            F.count("*").alias("paid_sub_orders"),
            F.zeroifnull(F.sum(f"pairs_{size}")).alias("pairs"),
            F.count_if(F.col(f"pairs_{size}") > 0).alias("matched_sub_orders"),
        )
        for size in sizes
    ]
    return (
        pair_counts.agg(F.array(*metrics_per_size).alias("sizes"))
        .select(F.inline("sizes"))
        .withColumn("recall", F.try_divide("matched_sub_orders", "paid_sub_orders"))
    )


def late_change_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the payments that arrived out of order within their feed.

    Each feed is scanned in arrival order across all partitions, and ``newest_seen_at`` is the maximum payment time
    seen so far. ``verdict`` is "in_time" if the payment's last window was still open, "late" if it was within
    the allowed lateness, and "dropped" otherwise.
    """
    payments = read_payments(spark, source, settings, *CHANGE_FEEDS)
    payments = payments.select("topic", *ARRIVAL_ORDER, "order_id", "modified_at")
    arrivals = Timeline.of(payments, ["topic"], ARRIVAL_ORDER)
    event_second = F.unix_seconds("modified_at")
    max_event_second = F.unix_seconds("newest_seen_at")
    lateness = max_event_second - SlidingWindows.of(settings).last_end(event_second)
    verdict = (
        F.when(lateness < 0, "in_time")
        .when(lateness < settings.lateness_seconds, "late")
        .otherwise("dropped")
    )
    return (
        arrivals.scan(newest_seen_at=running_max("modified_at"))
        .rows.where("modified_at < newest_seen_at")
        .select("topic", "record_id", "order_id", "modified_at", "newest_seen_at")
        .withColumns(
            {"behind_seconds": max_event_second - event_second, "verdict": verdict}
        )
    )
