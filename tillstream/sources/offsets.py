"""Consumer offsets for feed partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.settings import Settings
from tillstream.sources.tables import SCHEMAS, read_input

COMMITS_TABLE = "consumer_commits"
PARTITION_KEYS = ["topic", "partition_no"]
COMMIT_ORDER = ("committed_at", "commit_id")


def read_commits(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """Read offset commits from the commit log if one is configured, otherwise from the source table."""
    if settings.commit_log:
        return spark.read.schema(SCHEMAS[COMMITS_TABLE]).parquet(
            settings.commit_log, recursiveFileLookup=True
        )
    return read_input(spark, source, COMMITS_TABLE)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition as ``start_offset``, even if an earlier commit was higher."""
    start_mode = F.concat(F.lit("group:"), "group_name").alias("start_mode")
    last_committed = F.max_by("next_offset", F.struct(*COMMIT_ORDER))
    return commits.groupBy(*PARTITION_KEYS, start_mode).agg(
        last_committed.alias("start_offset")
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return the ``end_offset`` (the next offset to be written) of each non-empty partition."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("end_offset")
    )


def get_resume_offsets(
    records: DataFrame, committed: DataFrame | None = None
) -> DataFrame:
    """Return a ``start_offset`` per partition: one group's ``committed`` offset, falling back to the end offset."""
    end_offsets = get_end_offsets(records)
    if committed is None:
        return end_offsets.withColumnRenamed("end_offset", "start_offset")
    start_offset = F.coalesce("start_offset", "end_offset").alias("start_offset")
    return end_offsets.join(committed, PARTITION_KEYS, "full").select(
        *PARTITION_KEYS, start_offset
    )


def filter_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``start_offset``. Partitions without one are not filtered."""
    return (
        records.join(start_offsets, PARTITION_KEYS, "left")
        .where("start_offset IS NULL OR offset_no >= start_offset")
        .drop("start_offset")
    )
