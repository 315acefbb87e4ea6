"""State that a stage retains across micro-batches.

Spark's stateful operators look up only the keys in a micro-batch, but they do not let the batch handler write to
their state. The handler therefore writes to a feedback queue (``echo``) that its own stage reads. The next
micro-batch loads those rows into join or aggregation state, so no row has to pass through Python.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.frames import union_all
from tillstream.operators.watermarks import with_event_time_watermark
from tillstream.sinks.output import Output
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.runner import BatchHandler, Stage

# Lookup requests and state entries share a clock, so the watermark follows whichever side is further ahead.
_MAX_WATERMARK_OPTIONS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
# The last microsecond before the year 1.
_MIN_CLOCK_MICROS = -62_135_596_800_000_001


def build_ttl_state_stage(
    name: str,
    out: Output,
    source: StageQueue,
    key: str,
    lookup_time: Column,
    ttl_seconds: int,
    process_batch: Callable[[DataFrame, int], DataFrame],
) -> Stage:
    """Build a stage that retains values of ``key`` in join state for ``ttl_seconds`` and then evicts them.

    ``process_batch`` receives the rows of ``source``, plus a (``key``, ``since``) row for each of their keys found in
    state at ``lookup_time``. That time must not decrease between micro-batches, and rows where it is null skip the
    lookup. ``process_batch`` returns the keys to store, each with ``since`` and ``noted_at``. The TTL starts at
    ``noted_at``, which must not be earlier than the key's lookup time.
    """
    feedback_queue = StageQueue(
        out,
        f"{name}_memory",
        StructType.fromDDL(f"{key} string, since timestamp, noted_at timestamp"),
    )
    source_df = source.stream()
    lookup_requests = with_event_time_watermark(
        source_df.select(key, lookup_time.alias("asked_at")).dropna(), "asked_at", 1
    ).alias("question")
    state_entries = with_event_time_watermark(
        feedback_queue.stream(), "noted_at", 1
    ).alias("memory")
    # Use seconds because a day interval would be affected by daylight saving in the session time zone.
    join_condition = F.expr(f"""
        memory.{key} = question.{key}
        AND memory.event_time < question.event_time
        AND memory.event_time >= question.event_time - make_interval(0, 0, 0, 0, 0, 0, {ttl_seconds})
    """)
    matched_state = lookup_requests.join(state_entries, join_condition).select(
        f"memory.{key}", "since"
    )

    def process_and_update_state(batch_df: DataFrame, batch_id: int) -> None:
        feedback_queue.append(process_batch(batch_df, batch_id), batch_id)

    return Stage(
        name,
        union_all([source_df, matched_state]),
        process_and_update_state,
        reads=source,
        echo=feedback_queue,
        options=_MAX_WATERMARK_OPTIONS,
    )


def build_aggregate_changelog_stage(
    name: str,
    out: Output,
    source: StageQueue,
    keys: Sequence[str],
    agg_expr: Column,
    process_batch: BatchHandler,
) -> Stage:
    """Build a stage that maintains ``agg_expr`` per key and emits the ``old`` and ``new`` values when it changes.

    ``old`` is null for a key's first update. The aggregate must ignore rows in which its inputs are null.
    """
    source_df = source.stream()
    feedback_queue = StageQueue(
        out,
        f"{name}_memory",
        source_df.groupBy(*keys).agg(agg_expr.alias("old")).schema,
    )
    last_emitted = F.max_by("old", F.expr("nvl2(old, delivery_no, NULL)"))
    aggregates = (
        union_all([source_df, feedback_queue.stream()])
        .groupBy(*keys)
        .agg(agg_expr.alias("new"), last_emitted.alias("old"))
    )

    def process_and_update_state(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        feedback_queue.append(batch_df.withColumn("old", F.col("new")), batch_id)

    changelog = aggregates.where("new IS DISTINCT FROM old")
    return Stage(
        name,
        changelog,
        process_and_update_state,
        "update",
        reads=source,
        echo=feedback_queue,
    )


class BatchSpan(NamedTuple):
    """Stream time in microseconds ``before`` and ``after`` a micro-batch, and a predicate for its ``new`` rows."""

    before: int
    after: int
    new: Column


class ProgressTracker:
    """Track a stream's high-water mark, a (timestamp, sequence number) pair, in the ``progress`` table."""

    def __init__(self, out: Output, order_by: Sequence[str]):
        time_column, sequence_column = order_by
        self._place = F.array(F.unix_micros(time_column), sequence_column)
        self._table = out.table("progress", "before array<long>, after array<long>")

    def exists(self) -> bool:
        return self._table.exists()

    def advance(self, batch_df: DataFrame, batch_id: int) -> BatchSpan:
        previous_progress = self._table.read(before=batch_id).selectExpr(
            "after AS before", "after"
        )
        initial_position = F.lit([_MIN_CLOCK_MICROS, 0])
        positions = union_all(
            [previous_progress, batch_df.select(self._place.alias("after"))]
        )
        progress = positions.agg(
            F.coalesce(F.max("before"), initial_position).alias("before"),
            F.max("after").alias("after"),
        )
        progress = progress.withColumn("after", F.coalesce("after", "before"))
        self._table.replace(progress, batch_id)
        before, after = self._table.read().first()
        return BatchSpan(
            before[0], after[0], self._place > F.lit(before).cast("array<long>")
        )
