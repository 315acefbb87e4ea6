"""Reports on feed offsets and consumer groups. Malformed records are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.timeline import Timeline, previous_non_null, running_max
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.offsets import (
    COMMIT_ORDER,
    PARTITION_KEYS,
    get_committed_offsets,
    read_commits,
)
from tillstream.sources.tables import FEEDS, read_positions
from tillstream.storage import materialize

__all__ = ["feed_start_positions", "consumer_group_lag", "feed_offset_gaps"]


def feed_start_positions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the starting offset and backlog of every partition under each start mode.

    One row per topic, partition and mode: "earliest", "latest", and "group:NAME" for each consumer group with commits
    in the topic. A group starts at its last committed offset, or at the end of a partition for which it has none.
    Use this report to choose ``Settings.start``.
    """
    records = read_positions(spark, source, *FEEDS)
    committed = get_committed_offsets(read_commits(spark, source, settings))
    fixed_modes = spark.range(1).select(F.explode(F.lit(list(FEEDS))).alias("topic"))
    fixed_modes = fixed_modes.withColumn(
        "start_mode", F.explode(F.lit(["earliest", "latest"]))
    )
    modes = fixed_modes.unionByName(committed.select("topic", "start_mode").distinct())

    start_offset = F.expr(
        "coalesce(start_offset, if(start_mode = 'earliest', lowest, highest + 1))"
    )
    start_positions = (
        records.groupBy(*PARTITION_KEYS)
        .agg(F.min("offset_no").alias("lowest"), F.max("offset_no").alias("highest"))
        .join(modes, "topic")
        .join(committed, [*PARTITION_KEYS, "start_mode"], "left")
        .select(*PARTITION_KEYS, "start_mode", start_offset.alias("start_offset"))
    )
    pending_at = F.expr("if(offset_no >= start_offset, arrived_at, NULL)")
    return (
        records.join(materialize(start_positions), PARTITION_KEYS)
        .groupBy(*PARTITION_KEYS, "start_mode", "start_offset")
        .agg(
            F.count(pending_at).alias("pending_records"),
            F.min(pending_at).alias("oldest_pending_at"),
        )
    )


def consumer_group_lag(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each consumer group's lag at every commit, and flag offset rewinds, which cause reprocessing.

    One row per commit. ``end_offset`` is the partition's end offset at commit time, null if nothing had arrived yet,
    and ``offsets_behind`` is never negative. ``rewound`` compares with the group's previous commit in that partition.
    """
    commits = read_commits(spark, source, settings)
    commit_timeline = Timeline.of(
        commits, ["group_name", *PARTITION_KEYS], COMMIT_ORDER, like=commits
    )
    with_previous = commit_timeline.scan(
        previous_offset=previous_non_null("next_offset")
    ).rows

    # Records have a null commit id, so they sort before commits with the same timestamp.
    records = read_positions(spark, source, *FEEDS).withColumnRenamed(
        "arrived_at", "committed_at"
    )
    events = Timeline.of(
        union_all([with_previous, records]),
        PARTITION_KEYS,
        [*COMMIT_ORDER, "offset_no"],
        like=union_all([commits, records]),
    )
    return (
        events.scan(end_offset=running_max(F.col("offset_no") + 1))
        .rows.where("commit_id IS NOT NULL")
        .selectExpr(
            "commit_id",
            "group_name",
            *PARTITION_KEYS,
            "end_offset",
            "end_offset - least(next_offset, end_offset) AS offsets_behind",
            "coalesce(next_offset < previous_offset, false) AS rewound",
        )
    )


def feed_offset_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the offset gaps in each partition, which indicate lost records.

    One row per gap, with the arrival times of the adjacent records to show when the loss occurred. Gaps before a
    partition's first record or after its last cannot be detected.
    """
    records = read_positions(spark, source, *FEEDS)
    return (
        Timeline.of(records, PARTITION_KEYS, ["offset_no", "arrived_at"], like=records)
        .scan(
            offset_before=previous_non_null("offset_no"),
            before_at=previous_non_null("arrived_at"),
        )
        .rows.where("offset_no - offset_before > 1")
        .selectExpr(
            *PARTITION_KEYS,
            "offset_before + 1 AS first_missing",
            "offset_no - 1 AS last_missing",
            "offset_no - offset_before - 1 AS missing_offsets",
            "before_at",
            "arrived_at AS after_at",
        )
    )
