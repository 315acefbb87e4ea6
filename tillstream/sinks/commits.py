"""Consumer group offset commits, written with the ``consumer_commits`` schema."""

from contextlib import suppress

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.settings import Settings
from tillstream.sinks.log import BatchLog
from tillstream.sinks.output import Output
from tillstream.sinks.table import Table
from tillstream.sources.offsets import COMMITS_TABLE, PARTITION_KEYS
from tillstream.sources.tables import FEEDS, SCHEMAS, read_input
from tillstream.storage import Folder


def open_start_offsets_table(out: Output, topic: str) -> Table:
    """Open the job's start offsets table for a stored feed. It does not exist if the job read from the beginning."""
    return out.table(
        f"start_offsets/{topic}", "topic string, partition_no long, start_offset long"
    )


class OffsetCommitter:
    """Commits the offsets of the job in ``out`` under the consumer group ``settings.commit_group``.

    Commits go to ``settings.commit_log`` if set, otherwise to the job's own ``consumer_commits`` log. A new log is
    seeded from the source table. Jobs can share a log: the first to write a batch ID wins, and the others retry.
    """

    def __init__(self, source: str, out: Output, settings: Settings):
        self.out, self.group = out, settings.commit_group
        folder = (
            Folder(out.spark, settings.commit_log)
            if settings.commit_log
            else out.folder / COMMITS_TABLE
        )
        self.log = BatchLog(folder, SCHEMAS[COMMITS_TABLE])
        self.positions = out.table(
            "read_positions", "topic string, partition_no long, next_offset long"
        )
        if (
            not self.log.deliveries()
            and Folder(out.spark, f"{source}/{COMMITS_TABLE}.parquet").exists()
        ):
            self.log.append(read_input(out.spark, source, COMMITS_TABLE), 0)

    def commit(self, *consumed_dfs: DataFrame) -> None:
        """Commit each partition's next unread offset, or its start offset if no records have been consumed."""
        start_offsets = union_all(
            open_start_offsets_table(self.out, topic).read() for topic in FEEDS
        )
        next_offsets = [
            df.selectExpr(*PARTITION_KEYS, "offset_no + 1 AS next_offset")
            for df in consumed_dfs
        ]
        offsets = union_all(
            [
                self.positions.read(),
                start_offsets.withColumnRenamed("start_offset", "next_offset"),
                *next_offsets,
            ]
        )
        self.positions.replace(
            offsets.groupBy(*PARTITION_KEYS).agg(
                F.max("next_offset").alias("next_offset")
            )
        )
        if not self.positions.read().isEmpty():
            self._append(self.positions.read())

    def _append(self, offsets: DataFrame) -> None:
        while True:
            latest_batch = self.log.deliveries()[-1:]
            with suppress(FileExistsError):
                if self.log.append(
                    self._following(self.log.read(*latest_batch), offsets),
                    sum(latest_batch) + 1,
                ):
                    return

    def _following(self, latest_commits: DataFrame, offsets: DataFrame) -> DataFrame:
        """Build commit rows whose IDs and timestamps exceed those in ``latest_commits``, and hence the whole log."""
        last_id, last_time = (
            latest_commits.agg(F.max("commit_id"), F.max(F.unix_micros("committed_at")))
            .fillna(0)
            .first()
        )
        return offsets.withColumns(
            {
                # An unpartitioned window is safe here: there is only one row per topic partition.
                "commit_id": F.row_number()
                .over(Window.orderBy(*PARTITION_KEYS))
                .cast("long")
                + last_id,
                "committed_at": F.greatest(
                    F.current_timestamp(), F.timestamp_micros(F.lit(last_time + 1))
                ),
                "group_name": F.lit(self.group),
            }
        )
