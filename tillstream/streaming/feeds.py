"""Open feeds as file or Kafka streams, starting from the configured offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.payments import extract_payments
from tillstream.operators.sales import SCOPE_FIELDS, in_scope
from tillstream.settings import Settings
from tillstream.sinks.commits import OffsetCommitter, open_start_offsets_table
from tillstream.sinks.output import Output
from tillstream.sources import kafka
from tillstream.sources.commands import COMMAND_LOG, filter_valid_commands
from tillstream.sources.lookups import filter_valid_corrections
from tillstream.sources.offsets import (
    get_committed_offsets,
    filter_from_offsets,
    read_commits,
    get_resume_offsets,
)
from tillstream.sources.sales import decode_sales
from tillstream.sources.tables import (
    PAID_FEED,
    read_positions,
    repartition_if_needed,
    stream_input,
)
from tillstream.sources.validation import (
    select_accepted_records,
    select_quarantine_records,
    filter_valid_records,
)
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.runner import BatchHandler, Stage


def open_feeds(source: str, out: Output, settings: Settings, *topics: str) -> DataFrame:
    """Return one or more feeds as a single stream with a ``topic`` column.

    ``settings.start`` applies only to a job's first run in ``out``; later runs resume from the checkpoint.
    """
    if settings.kafka_servers:
        return union_all(
            _open_kafka_feed(source, out, settings, topic) for topic in topics
        )
    records = union_all(
        _open_stored_feed(source, out, settings, topic) for topic in topics
    )
    if settings.trigger_seconds:
        return records
    return repartition_if_needed(
        records,
        stored=read_positions(out.spark, settings.feed_folder or source, *topics),
    )


def open_payments(
    source: str, out: Output, settings: Settings, *topics: str
) -> DataFrame:
    """Return a stream of payments from the given CDC feeds."""
    return extract_payments(open_feeds(source, out, settings, *topics), settings)


def open_sales(source: str, out: Output, settings: Settings, *fields: str) -> DataFrame:
    """Return a stream of valid paid-line records, with ``fields`` in addition to the required fields."""
    return filter_valid_records(
        decode_sales(open_feeds(source, out, settings, PAID_FEED), *fields)
    )


def open_sales_in_scope(
    source: str, out: Output, settings: Settings, *fields: str
) -> DataFrame:
    """Return a stream of the sales that are in scope for the hourly metrics."""
    return open_sales(source, out, settings, *SCOPE_FIELDS, *fields).where(
        in_scope(settings)
    )


def open_commands(source: str, out: Output, settings: Settings, *ops: str) -> DataFrame:
    """Return a stream of valid store commands whose operation is in ``ops``."""
    commands = stream_input(
        out.spark,
        settings.feed_folder or source,
        COMMAND_LOG,
        settings.files_per_delivery,
    )
    return filter_valid_commands(commands, *ops)


def open_corrections(source: str, out: Output, settings: Settings) -> DataFrame:
    """Return a stream of set and delete operations on lookup keys."""
    corrections = stream_input(
        out.spark,
        settings.feed_folder or source,
        "lookup_changes",
        settings.files_per_delivery,
    )
    return filter_valid_corrections(corrections)


def build_ingest_stage(
    name: str,
    parsed: DataFrame,
    source: str,
    out: Output,
    settings: Settings,
    batch_handler: BatchHandler,
    condition: Column | bool = True,
    writes: StageQueue | None = None,
) -> Stage:
    """Build a stage that passes valid records matching ``condition`` to ``batch_handler``.

    Records are parsed once, and malformed ones go to the ``<name>_quarantine`` log. If ``commit_group`` is set, the
    stage then commits the offsets of all records, including those filtered out.
    """
    quarantine = out.log(f"{name}_quarantine", select_quarantine_records(parsed).schema)
    committer = (
        OffsetCommitter(source, out, settings) if settings.commit_group else None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            select_quarantine_records(batch_df).hint("rebalance"), batch_id
        )
        batch_handler(
            select_accepted_records(batch_df).where(F.lit(condition)), batch_id
        )
        if committer:
            committer.commit(batch_df)

    return Stage(
        name,
        parsed if committer else parsed.where(F.isnotnull("reason") | condition),
        process_batch,
        writes=writes,
    )


def _open_stored_feed(
    source: str, out: Output, settings: Settings, topic: str
) -> DataFrame:
    folder = settings.feed_folder or source
    records = stream_input(
        out.spark, folder, topic, settings.files_per_delivery
    ).withColumn("topic", F.lit(topic))
    start_offsets_table = open_start_offsets_table(out, topic)
    if settings.start != "earliest" and not out.checkpoints.exists():
        committed_offsets = _read_group_offsets(source, out, settings, topic)
        start_offsets_table.replace(
            get_resume_offsets(
                read_positions(out.spark, folder, topic), committed_offsets
            )
        )
    return (
        filter_from_offsets(records, start_offsets_table.read())
        if start_offsets_table.exists()
        else records
    )


def _open_kafka_feed(
    source: str, out: Output, settings: Settings, topic: str
) -> DataFrame:
    committed_offsets = _read_group_offsets(source, out, settings, topic)
    start_offsets = (
        None
        if committed_offsets is None
        else dict(committed_offsets.select("partition_no", "start_offset").collect())
    )
    return kafka.stream_topic(out.spark, topic, settings, start_offsets).withColumn(
        "topic", F.lit(topic)
    )


def _read_group_offsets(
    source: str, out: Output, settings: Settings, topic: str
) -> DataFrame | None:
    """Return per-partition offsets of the consumer group in ``settings.start``, or None for other start modes."""
    if not settings.start.startswith("group:"):
        return None
    offsets = get_committed_offsets(read_commits(out.spark, source, settings))
    return offsets.where(
        (F.col("start_mode") == settings.start) & (F.col("topic") == topic)
    )
