"""The input tables. Each is a Parquet file or folder named ``<table>.parquet`` inside a source folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.storage import Folder

HEADER_FEED = "order_header_feed"
LINE_FEED = "order_line_feed"
PAID_FEED = "paid_line_feed"
CHANGE_FEEDS = (HEADER_FEED, LINE_FEED)
FEEDS = (*CHANGE_FEEDS, PAID_FEED)

ARRIVAL_ORDER = ("arrived_at", "record_id")

_RECORD_METADATA_SCHEMA = (
    "record_id long, partition_no long, offset_no long, arrived_at timestamp"
)

# The timestamp type makes Spark read timezone-naive Parquet values as UTC, regardless of the session time zone.
SCHEMAS = {
    HEADER_FEED: f"{_RECORD_METADATA_SCHEMA}, msg_key string, payload string",
    LINE_FEED: f"{_RECORD_METADATA_SCHEMA}, msg_key string, payload string",
    PAID_FEED: f"{_RECORD_METADATA_SCHEMA}, payload string",
    "consumer_commits": (
        "commit_id long, committed_at timestamp, group_name string, topic string, partition_no long,"
        " next_offset long"
    ),
    "lookup_entries": "lookup_key string, lookup_value string",
    "lookup_changes": (
        "change_id long, changed_at timestamp, lookup_key string, op string, lookup_value string"
    ),
    "store_commands": (
        "seq long, issued_at timestamp, store_key string, op string, member_key string, text_value string,"
        " amount decimal(18,2), ttl_seconds int"
    ),
    "stored_hour_totals": (
        "pay_hour string, total_order_num long, total_sale decimal(28,2), item_buy_num long,"
        " create_time string"
    ),
}


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def get_size_and_fingerprint(
    spark: SparkSession, source: str, table: str
) -> tuple[int, str]:
    """Return a table's size in bytes and a fingerprint for detecting file changes. Only file metadata is read."""
    files = spark.read.load(
        f"{source}/{table}.parquet", "binaryFile", recursiveFileLookup=True
    )
    fingerprint = F.hex(
        F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return tuple(files.agg(F.zeroifnull(F.sum("length")), fingerprint).first())


def stream_input(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int = 0
) -> DataFrame:
    """Read an input table as a stream. If it is a folder, new files are picked up in later micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = f"{table}.parquet"
    if (Folder(spark, source) / name).is_file():
        # The file source only accepts a directory or a glob, so wrap a single file name in a glob.
        name = "{" + name + "}"
    return reader.parquet(f"{source}/{name}")


def read_positions(spark: SparkSession, source: str, *topics: str) -> DataFrame:
    """Read the topic, partition, offset and arrival time of every stored record in one or more feeds."""
    return _union_feeds(spark, source, topics).select(
        "topic", "partition_no", "offset_no", "arrived_at"
    )


def read_feed(spark: SparkSession, source: str, *topics: str) -> DataFrame:
    """Read the stored records of one or more feeds, adding a ``topic`` column."""
    records = _union_feeds(spark, source, topics)
    return repartition_if_needed(records, stored=records)


def repartition_if_needed(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Repartition feed records across all cores if the partitions of ``stored`` would leave at least half idle.

    JSON compresses so well that a file too small to be split can still be slow to parse.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return (
        records.repartition(parallelism, "record_id")
        if 0 < stored.rdd.getNumPartitions() <= parallelism // 2
        else records
    )


def _union_feeds(spark: SparkSession, source: str, topics: Iterable[str]) -> DataFrame:
    return union_all(
        read_input(spark, source, topic).withColumn("topic", F.lit(topic))
        for topic in topics
    )
