"""The main job: join the two change streams and publish paid lines.

It runs as three queries connected by log-backed queues, because each needs different time semantics:

1. ``changes`` parses the feeds, quarantines malformed records, deduplicates payments and batch-joins any backlog.
2. ``join`` joins headers to lines, buffering unmatched rows for the allowed lateness in event time.
3. ``publish`` drops already published sub-orders, tracked with a processing-time TTL, and enriches the rest.

Throughout this module, ``delivery`` is the micro-batch ID.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import empty_frame, union_all
from tillstream.operators.enrichment import (
    LINE_LOOKUPS,
    enrich,
    serialize_enriched_line,
)
from tillstream.operators.payments import (
    header_payments,
    select_line_payments,
    flatten_change_records,
)
from tillstream.operators.ranking import first_per
from tillstream.operators.window_join import (
    flatten_pairs,
    window_join,
    deduplicate_payments,
)
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks import kafka
from tillstream.sinks.log import BatchLog
from tillstream.sinks.output import Output
from tillstream.sources.sales import decode_published
from tillstream.sources.tables import CHANGE_FEEDS
from tillstream.sources.validation import select_accepted_records
from tillstream.storage import materialize
from tillstream.streaming.feeds import build_ingest_stage, open_feeds
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.lookups import LiveLookups
from tillstream.streaming.memory import ProgressTracker, build_ttl_state_stage
from tillstream.streaming.runner import Stage, run

__all__ = ["paid_lines_stream", "paid_lines_from_commits"]


def paid_lines_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the order and order-line change streams into enriched paid lines and publish each once as JSON.

    A line is paid when its payment and its order's payment fall in the same sliding window; either may arrive up to
    ``lateness_seconds`` late. Duplicates of a published sub-order are suppressed for ``memory_seconds`` of processing
    time. Malformed records go to the ``changes_quarantine`` log.

    Messages are written to the ``paid_line_messages`` log, and also to Kafka if configured. Each micro-batch uses the
    lookups current at that time and fails if it cannot read them. Returns the published lines.
    """
    out = Output(spark, output)
    run(out, settings, *build_paid_line_stages(source, out, settings))
    return decode_published(open_message_log(out).read())


def paid_lines_from_commits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    group: str = "order_join",
) -> DataFrame:
    """Start the paid-line stream from the committed offsets of a stopped consumer group.

    A partition with no committed offset starts at its latest offset. No earlier state is restored.
    """
    return paid_lines_stream(
        spark, source, output, replace(settings, start=f"group:{group}")
    )


def open_message_log(out: Output) -> BatchLog:
    return out.log("paid_line_messages", "value string", "text")


def build_paid_line_stages(source: str, out: Output, settings: Settings) -> list[Stage]:
    changes_stage, payments_queue = _build_changes_stage(source, out, settings)
    join_stage, lines_queue = _build_join_stage(payments_queue, out, settings)
    return [
        changes_stage,
        join_stage,
        _build_publish_stage(lines_queue, source, out, settings),
    ]


def _build_changes_stage(
    source: str, out: Output, settings: Settings
) -> tuple[Stage, StageQueue]:
    """Build the stage that enqueues payments that may match across micro-batches and pre-joins the rest as ``pair``.

    This keeps most of a backlog out of the join state. The two sets overlap by one window, so both sides of every
    pair fall together in at least one of them.
    """
    change_records = flatten_change_records(
        open_feeds(source, out, settings, *CHANGE_FEEDS), settings
    )
    progress = ProgressTracker(out, ("modified_at", "record_id"))

    def pre_join_backlog(
        batch_df: DataFrame, delivery: int, margin_seconds: Column
    ) -> DataFrame:
        batch_df = batch_df.drop("sub_order_status", "is_payment")
        backlog = batch_df.where(margin_seconds > 0).withColumn(
            "delivery_no", F.lit(delivery)
        )
        pairs = _join_payment_pairs(
            deduplicate_payments(select_line_payments(backlog)),
            deduplicate_payments(header_payments(backlog)),
            settings,
        )
        pending_payments = deduplicate_payments(
            batch_df.where(margin_seconds <= settings.window_seconds)
        )
        return union_all([pending_payments, pairs.select(F.struct("*").alias("pair"))])

    payments_queue = StageQueue(
        out,
        "payments",
        pre_join_backlog(
            empty_frame(out.spark, select_accepted_records(change_records).schema),
            0,
            F.lit(0),
        ).schema,
    )

    def enqueue_payments(batch_df: DataFrame, delivery: int) -> None:
        payments_queue.append(
            pre_join_backlog(
                batch_df,
                delivery,
                _batch_margin_seconds(batch_df, delivery, progress, settings),
            ),
            delivery,
        )

    stage = build_ingest_stage(
        "changes",
        change_records,
        source,
        out,
        settings,
        enqueue_payments,
        F.col("is_payment"),
        payments_queue,
    )
    return replace(stage, apart=F.isnotnull("reason")), payments_queue


def _batch_margin_seconds(
    payments: DataFrame, delivery: int, progress: ProgressTracker, settings: Settings
) -> Column:
    """Return how many seconds a payment lies inside its micro-batch's exclusive time range, or 0 or less if outside.

    The range starts after the latest payment of all earlier micro-batches. It ends at the watermark this micro-batch
    produces, before which payments in later micro-batches are too late.
    """
    if delivery and not progress.exists():
        # Earlier micro-batches did not record their event times.
        return F.lit(0)
    if (
        settings.trigger_seconds
        or settings.stages
        or settings.files_per_delivery
        or settings.records_per_delivery
    ):
        # The join may consume this micro-batch and the next together, before its watermark advances.
        progress.advance(payments, delivery)
        return F.lit(0)
    # Each feed's latest payment determines both the progress and the watermark, so one scan of the batch serves both.
    event_second = F.unix_seconds("modified_at")
    feed_positions = [
        F.when(F.col("topic") == topic, F.array(event_second, "record_id"))
        for topic in CHANGE_FEEDS
    ]
    latest_positions = [
        position
        for position in payments.agg(*map(F.max, feed_positions)).first()
        if position
    ]
    range_start = (
        progress.advance(
            _create_payment_positions(payments.sparkSession, latest_positions), delivery
        ).before
        // 1_000_000
    )
    if len(latest_positions) < len(CHANGE_FEEDS):
        return F.lit(0)
    range_end = (
        min(paid_second for paid_second, _ in latest_positions)
        - settings.lateness_seconds
        - settings.window_seconds
    )
    return F.least(event_second - range_start, range_end - event_second)


def _create_payment_positions(
    spark: SparkSession, places: list[list[int]]
) -> DataFrame:
    """Convert (epoch second, record ID) pairs to a DataFrame of ``modified_at`` and ``record_id``."""
    positions = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(places).cast("array<array<long>>")).alias("place")
    )
    return positions.selectExpr(
        "timestamp_seconds(place[0]) AS modified_at", "place[1] AS record_id"
    )


def _join_payment_pairs(
    lines: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    match_batch_id = F.greatest("header.delivery_no", "line.delivery_no")
    return flatten_pairs(
        window_join(lines, headers, settings), settings, above_all=[match_batch_id]
    )


def _build_join_stage(
    payments_queue: StageQueue, out: Output, settings: Settings
) -> tuple[Stage, StageQueue]:
    source_df = payments_queue.log.stream()
    # Track only one of the three branches, so that both sides of the join can skip the files of pre-joined pairs.
    payments = source_df.drop("pair")
    pre_joined_pairs = (
        payments_queue.tracked(source_df).where("pair IS NOT NULL").select("pair.*")
    )
    pairs = union_all(
        [
            _join_payment_pairs(
                select_line_payments(payments), header_payments(payments), settings
            ),
            pre_joined_pairs,
        ]
    )
    lines_queue = StageQueue(out, "joined_lines", pairs.schema)

    def deduplicate_batch(batch_df: DataFrame, delivery: int) -> None:
        lines_queue.append(
            first_per(batch_df, ["sub_order_id"], ["precedence"]), delivery
        )

    return (
        Stage(
            "join", pairs, deduplicate_batch, reads=payments_queue, writes=lines_queue
        ),
        lines_queue,
    )


def _build_publish_stage(
    lines: StageQueue, source: str, out: Output, settings: Settings
) -> Stage:
    lookups = LiveLookups(source, out, settings)
    now = F.current_timestamp()

    def publish_batch(batch_df: DataFrame, delivery: int) -> DataFrame:
        # A published sub-order's state row has a null precedence, so it sorts before any of its lines.
        unpublished_lines = first_per(batch_df, ["sub_order_id"], ["precedence"]).where(
            "since IS NULL"
        )
        messages = enrich(
            unpublished_lines, lookups.for_rows(batch_df, **LINE_LOOKUPS)
        ).select(serialize_enriched_line())
        if settings.kafka_servers:
            messages = materialize(messages)
            kafka.publish(messages, settings.paid_topic, settings)
        open_message_log(out).append(messages, delivery)
        return unpublished_lines.withColumns({"since": now, "noted_at": now})

    stage = build_ttl_state_stage(
        "publish",
        out,
        lines,
        "sub_order_id",
        now,
        settings.memory_seconds,
        publish_batch,
    )
    # No-data micro-batches are unnecessary: the batch that loads the feedback queue already evicts expired state.
    return replace(
        stage,
        options={
            **stage.options,
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        },
    )
