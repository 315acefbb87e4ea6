"""Read the raw feeds as a member of a consumer group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.commits import OffsetCommitter
from tillstream.sinks.output import Output
from tillstream.sources.offsets import PARTITION_KEYS
from tillstream.sources.tables import FEEDS
from tillstream.streaming.feeds import open_feeds
from tillstream.streaming.runner import Stage, run

__all__ = ["group_reader_stream"]


def group_reader_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    group: str = "audit",
    topics: Sequence[str] = FEEDS,
) -> DataFrame:
    """Copy feed records to the ``records`` log, resuming from and committing a consumer group's offsets.

    A partition with no committed offset starts at its latest offset. Malformed and duplicate records are copied too.
    After each micro-batch is written, the group's offsets are appended to ``Settings.commit_log``, so that
    ``consumer_group_lag`` reports this consumer and one with a new output directory can resume from them.
    Returns the records.
    """
    out = Output(spark, output)
    committer = OffsetCommitter(source, out, replace(settings, commit_group=group))
    settings = replace(
        settings, start=f"group:{group}", commit_log=committer.log.folder.path
    )
    records = open_feeds(source, out, settings, *topics).select(
        *PARTITION_KEYS, "offset_no", "arrived_at", "payload"
    )
    log = out.log("records", records.schema)

    def copy_and_commit(batch_df: DataFrame, batch_id: int) -> None:
        log.append(batch_df, batch_id)
        committer.commit(batch_df)

    run(out, settings, Stage("records", records, copy_and_commit))
    if not committer.positions.exists():
        committer.commit()
    return log.read()
