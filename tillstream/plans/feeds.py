"""Data quality checks and profiling for the raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.payloads import STRING_MAP_TYPE, parse_object
from tillstream.functions.times import utc_date
from tillstream.sinks.output import Output
from tillstream.sources.changes import decode_changes, read_changes
from tillstream.sources.sales import decode_sales, read_sales
from tillstream.sources.tables import (
    CHANGE_FEEDS,
    FEEDS,
    PAID_FEED,
    read_feed,
    read_input,
)
from tillstream.sources.validation import select_quarantine_records

__all__ = [
    "feed_rejects",
    "feed_field_profile",
    "feed_delay_quantiles",
    "hot_key_detection",
]

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Matches a string value up to its end or first escape. The lookahead rules out starting at a closing quote.
_START_OF_TEXT_VALUE = r': ?"(?![ ,:}\]])[^"\\\x00-\x1f]++'

_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_KEYS = 10_000


def feed_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate all three feeds and write each invalid record, with its first validation error, to ``quarantine``.

    The table preserves each record's partition, offset, arrival time and raw payload, so that it can be traced to
    its producer and replayed. A record is either quarantined or used by the other jobs, never both.
    """
    changes = decode_changes(read_feed(spark, source, *CHANGE_FEEDS))
    sales = decode_sales(read_feed(spark, source, PAID_FEED))
    quarantine = Output(spark, output).save(
        "quarantine",
        select_quarantine_records(changes).unionByName(
            select_quarantine_records(sales)
        ),
    )
    return quarantine.select("topic", "record_id", "reason", "payload")


def feed_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness and first and last appearance of each feed field to detect schema drift.

    Returns one row per topic, section and field name, covering every JSON object payload, valid or not.
    ``section`` is "top" for top-level fields, or "data" or "updata" for fields nested in those objects. Among the
    ``records`` that contain the field, counts those where it is null, ``""`` or not a string.
    """
    # Masking string values makes most payloads identical, so each distinct shape is parsed only once.
    payload_shapes = (
        read_feed(spark, source, *FEEDS)
        .groupBy(
            "topic",
            F.regexp_replace("payload", _START_OF_TEXT_VALUE, ':"x').alias("shape"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    # "1" and 1 parse to the same string, so prefix every JSON string with $ to distinguish them.
    prefixed_json = F.regexp_replace("shape", _JSON_STRING, r'"\$$1"')
    sections = F.create_map(
        F.lit("top"),
        "top",
        F.lit("data"),
        F.from_json(F.col("top")["$data"], STRING_MAP_TYPE),
        F.lit("updata"),
        F.from_json(F.col("top")["$updata"], STRING_MAP_TYPE),
    )
    value = F.expr("fields[name]")

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    return (
        payload_shapes.withColumn("top", parse_object(prefixed_json, STRING_MAP_TYPE))
        .select("*", F.explode(sections).alias("section", "fields"))
        .withColumn("name", F.explode(F.array_distinct(F.map_keys("fields"))))
        .groupBy("topic", "section", F.substr("name", F.lit(2)).alias("field_name"))
        .agg(
            F.sum("records").alias("records"),
            count_records_where(value.isNull()).alias("null_values"),
            count_records_where(value == "$").alias("blank_values"),
            count_records_where(~value.startswith("$")).alias("unquoted_values"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
    )


def feed_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily arrival delay quantiles for each feed to help tune the allowed lateness.

    Returns one row per topic and arrival date. The delay is arrival time minus event time (``modify_time`` for a
    change, ``pay_time`` for a sale). Counts are exact. Quantiles come from a mergeable sketch and have a rank error
    of at most 0.01%.
    """
    events = union_all(
        [
            read_changes(spark, source, *CHANGE_FEEDS).selectExpr(
                "topic", "arrived_at", "modified_at AS happened_at"
            ),
            read_sales(spark, source).selectExpr(
                "topic", "arrived_at", "paid_at AS happened_at"
            ),
        ]
    )
    delay_seconds = (F.unix_micros("arrived_at") - F.unix_micros("happened_at")) / 1e6
    percentiles = (50, 95, 99)
    return (
        events.groupBy("topic", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay_seconds > 1800).alias("over_30_minutes"),
            F.percentile_approx(
                delay_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                f"p{p}_seconds": F.col("quantiles")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def hot_key_detection(
    spark: SparkSession, source: str, hot_share: float = 0.01
) -> DataFrame:
    """Find the message keys and store keys that account for a large share of their table's rows.

    A frequent-items sketch finds them in one pass, without shuffling the keys. Its count error is under 0.1% of
    the rows, so the threshold is set to 75% of ``hot_share`` to avoid missing any key that reaches ``hot_share``.
    """
    key_columns = dict.fromkeys(CHANGE_FEEDS, "msg_key") | {
        "store_commands": "store_key"
    }
    keys = union_all(
        read_input(spark, source, table).select(
            F.lit(table).alias("source"), F.col(column).alias("key")
        )
        for table, column in key_columns.items()
    )
    threshold = 0.75 * hot_share
    top_keys = F.call_function(
        "approx_top_k",
        F.col("key"),
        F.lit(int(1 / threshold) + 1),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return (
        keys.where("key IS NOT NULL")
        .groupBy("source")
        .agg(top_keys.alias("top"), F.count("*").alias("source_rows"))
        .select(
            "source", F.inline("top").alias("hot_key", "approx_rows"), "source_rows"
        )
        .where(F.col("approx_rows") >= F.col("source_rows") * threshold)
    )
