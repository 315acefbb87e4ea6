"""Kafka source for the feeds. Requires the ``spark-sql-kafka`` package on the cluster."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.settings import Settings, parse_key_value_options
from tillstream.sources.tables import HEADER_FEED, LINE_FEED, PAID_FEED

FORMAT = "kafka"

_LATEST_OFFSET = -1
_OFFSET_BITS = 48


def stream_topic(
    spark: SparkSession,
    feed: str,
    settings: Settings,
    committed: Mapping[int, int] | None = None,
) -> DataFrame:
    """Read a feed's Kafka topic as a stream of feed records."""
    return to_feed_records(
        spark.readStream.format(FORMAT)
        .options(**reader_options(feed, settings, committed))
        .load()
    )


def reader_options(
    feed: str, settings: Settings, committed: Mapping[int, int] | None = None
) -> dict[str, str]:
    """Build a feed's source options. If ``committed`` is given, partitions missing from it start at the latest offset.

    The connector requires a starting offset for every partition. If the topic's partition count is not configured,
    it is inferred from the highest partition with a committed offset.
    """
    topics = {
        HEADER_FEED: settings.header_topic,
        LINE_FEED: settings.line_topic,
        PAID_FEED: settings.paid_topic,
    }
    starting_offsets = settings.start
    if committed is not None:
        num_partitions = int(
            parse_key_value_options(settings.kafka_partitions).get(
                topics[feed], max(committed, default=-1) + 1
            )
        )
        offsets = dict.fromkeys(range(num_partitions), _LATEST_OFFSET) | dict(committed)
        starting_offsets = json.dumps({topics[feed]: offsets}) if offsets else "latest"
    options = {
        "kafka.bootstrap.servers": settings.kafka_servers,
        "subscribe": topics[feed],
        "startingOffsets": starting_offsets,
    }
    if settings.records_per_delivery:
        options["maxOffsetsPerTrigger"] = str(settings.records_per_delivery)
    return options | parse_key_value_options(settings.kafka_options)


def to_feed_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the stored feed schema, deriving ``record_id`` from the partition and offset."""
    partition = F.col("partition").cast("long")
    return messages.select(
        (F.shiftleft(partition, _OFFSET_BITS) + F.col("offset")).alias("record_id"),
        partition.alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
