"""Join header and line payments of the same order that share a sliding window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.times import seconds_between
from tillstream.functions.windows import SlidingWindows
from tillstream.operators.payments import (
    HEADER_TEXT_FIELDS,
    LINE_TEXT_FIELDS,
    header_payments,
    select_line_payments,
)
from tillstream.operators.ranking import first_per
from tillstream.operators.timeline import Timeline, next_non_null, previous_non_null
from tillstream.operators.watermarks import with_event_time_watermark
from tillstream.settings import DEFAULTS, Settings

# Wide enough that few headers span two buckets, but narrow enough that each line is compared with few headers.
_WINDOWS_PER_BUCKET = 12

# Expressions that identify a row in the output of window_join.
PAIR_ID_COLUMNS = (
    "header.record_id AS header_record_id",
    "line.record_id AS line_record_id",
    "line.order_id",
    "line.sub_order_id",
)


def pair_epoch_seconds() -> tuple[Column, Column]:
    """Return the header and line timestamps of a ``window_join`` row as epoch seconds."""
    return F.unix_seconds("header.modified_at"), F.unix_seconds("line.modified_at")


def window_join(
    lines: DataFrame,
    headers: DataFrame,
    settings: Settings = DEFAULTS,
    how: str = "inner",
) -> DataFrame:
    """Return one row per pair that shares a window, with columns qualified by ``line.`` and ``header.``.

    The join key is the order id and a time bucket, so a hot order is spread across tasks and each line is compared
    only with nearby headers. Streams use the same join and keep a payment in state until its last window is
    ``lateness_seconds`` old.
    """
    windows = SlidingWindows.of(settings)
    event_seconds = F.unix_seconds("modified_at")

    def to_bucket(epoch_seconds: Column) -> Column:
        return F.floor(epoch_seconds / (windows.size * _WINDOWS_PER_BUCKET))

    header_buckets = F.sequence(
        to_bucket(windows.first_start(event_seconds)),
        to_bucket(windows.last_end(event_seconds) - 1),
    )
    lines = lines.withColumn("bucket", to_bucket(event_seconds))
    headers = headers.withColumn("bucket", F.explode(header_buckets))
    join_conditions = [
        F.expr("line.order_id = header.order_id AND line.bucket = header.bucket"),
        # Without eqNullSafe, a streaming join would mistake this for a time range and warn on every micro-batch.
        windows.share(*pair_epoch_seconds()).eqNullSafe(True),
    ]

    if lines.isStreaming:
        # Adaptive execution splits skewed buckets in batch but is unavailable in streaming, so salt the join key.
        num_salts = settings.join_salts
        lines = lines.withColumn("salt", F.pmod(F.hash("record_id"), num_salts))
        headers = headers.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        delay = settings.lateness_seconds + windows.size
        lines = with_event_time_watermark(lines, "modified_at", delay)
        headers = with_event_time_watermark(headers, "modified_at", delay)
        # Sharing a window implies this range, but Spark needs the explicit condition to evict old state.
        interval = f"INTERVAL {windows.size} SECONDS"
        range_condition = f"line.event_time > header.event_time - {interval} AND line.event_time < header.event_time + {interval}"
        join_conditions.append(F.expr(f"line.salt = header.salt AND {range_condition}"))

    return lines.alias("line").join(headers.alias("header"), join_conditions, how)


def flatten_pairs(
    pairs: DataFrame, settings: Settings = DEFAULTS, above_all: Sequence[Column] = ()
) -> DataFrame:
    """Flatten each joined pair into a paid line. ``joined_at`` is the later of the two arrival times.

    Deduplication keeps the pair with the lowest ``precedence`` per sub-order. It sorts by the ``above_all`` values,
    then by first shared window, header timestamp, line timestamp and record ids.
    """
    header_seconds, line_seconds = pair_epoch_seconds()
    precedence = F.array(
        *above_all,
        SlidingWindows.of(settings).first_shared(header_seconds, line_seconds),
        header_seconds,
        line_seconds,
        "header.record_id",
        "line.record_id",
    )
    line_columns = (
        "sub_order_id",
        "order_id",
        *LINE_TEXT_FIELDS,
        "buy_count",
        "deal_price",
        "total_price",
    )
    return pairs.select(
        *[f"line.{name}" for name in line_columns],
        *[f"header.{name}" for name in ("es", *HEADER_TEXT_FIELDS)],
        F.greatest("header.arrived_at", "line.arrived_at").alias("joined_at"),
        precedence.alias("precedence"),
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the first payment per header or line in each second, since no other can take precedence.

    Each line then joins to only a few headers, no matter how many times either was resent.
    """
    id_columns = [
        name for name in ("order_id", "sub_order_id") if name in payments.columns
    ]
    return first_per(payments, ["modified_at", *id_columns], ["record_id"])


def join_paid_lines(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Join the stored payments from both feeds into one paid line per sub-order."""
    lines = deduplicate_payments(select_line_payments(payments))
    headers = deduplicate_payments(header_payments(payments))
    pairs = flatten_pairs(window_join(lines, headers, settings), settings)
    return first_per(pairs, ["sub_order_id"], ["precedence"]).drop("precedence")


def with_nearest_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Enrich each line with its order's nearest header payment, with no time limit. Ties go to the earlier header.

    ``gap_seconds`` is the line's timestamp minus the header's. Lines whose order has no header payment are dropped.
    """
    header = F.struct("modified_at", "es", *HEADER_TEXT_FIELDS).alias("header")
    events = union_all(
        [deduplicate_payments(headers).select("order_id", "modified_at", header), lines]
    )
    previous_gap = seconds_between("before.modified_at", "modified_at")
    next_gap = seconds_between("modified_at", "after.modified_at")
    return (
        Timeline.of(events, ["order_id"], ["modified_at", "sub_order_id"])
        .scan(before=previous_non_null("header"), after=next_non_null("header"))
        .rows.where("sub_order_id IS NOT NULL AND coalesce(before, after) IS NOT NULL")
        .withColumn(
            "header",
            F.when(next_gap < previous_gap, F.col("after")).otherwise(
                F.coalesce("before", "after")
            ),
        )
        .select(
            *lines.columns,
            *[f"header.{name}" for name in ("es", *HEADER_TEXT_FIELDS)],
            seconds_between("header.modified_at", "modified_at").alias("gap_seconds"),
        )
    )


def explode_shared_windows(
    lines: DataFrame, headers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per pair and shared window. Windows are exploded after the join to avoid inflating its inputs."""
    window_starts = SlidingWindows.of(settings).shared_starts(*pair_epoch_seconds())
    return (
        window_join(lines, headers, settings)
        .select(
            F.explode(window_starts).alias("window_start"),
            *map(F.expr, PAIR_ID_COLUMNS),
        )
        .withColumn("window_start", F.timestamp_seconds("window_start"))
    )
