"""Streaming deduplication of sales by sub-order, with a time-to-live (TTL)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.ranking import first_with_totals
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.tables import ARRIVAL_ORDER
from tillstream.storage import materialize, release_materialized
from tillstream.streaming.feeds import open_sales
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.memory import ProgressTracker, build_ttl_state_stage
from tillstream.streaming.runner import Stage, run

__all__ = ["sub_order_dedup_stream"]


def sub_order_dedup_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop sales that arrive less than ``memory_seconds`` after the last emitted sale for the same sub-order.

    Dropped duplicates do not extend the TTL. Emitted payloads are appended unchanged to the ``passed_sales`` log.
    State is looked up once per sub-order per micro-batch, regardless of the number of duplicates, and is evicted
    once arrival time passes its expiry. Returns the emitted sales, numbered per sub-order.
    """
    out = Output(spark, output)
    sales = open_sales(source, out, settings, "sub_order_id").where(
        "sub_order_id != ''"
    )
    sales = sales.select(
        "record_id", "sub_order_id", "arrived_at", "total_price", "payload"
    )
    log = out.log("passed_sales", sales.schema)
    progress = ProgressTracker(out, ARRIVAL_ORDER)
    queue = StageQueue(
        out, "arrivals", sales.withColumn("asked_at", F.col("arrived_at")).schema
    )
    arrival_micros = F.unix_micros("arrived_at")
    ttl_micros = settings.memory_seconds * 1_000_000

    def enqueue_sales_and_lookups(batch_df: DataFrame, batch_id: int) -> None:
        # Look up state as of the batch start, since a key that expires mid-batch still drops duplicates until then.
        lookup_time = F.timestamp_micros(
            F.lit(progress.advance(batch_df, batch_id).before + 1)
        )
        lookups = (
            batch_df.select("sub_order_id")
            .distinct()
            .withColumn("asked_at", lookup_time)
        )
        queue.append(union_all([batch_df, lookups]), batch_id)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_sales = batch_df.where("record_id IS NOT NULL").select(*sales.columns)
        state = batch_df.groupBy("sub_order_id").agg(
            *[F.max(name).alias(name) for name in ("since", "asked_at")]
        )
        candidates = batch_sales.join(materialize(state), "sub_order_id")
        candidates = candidates.where(
            F.isnull("since") | (arrival_micros >= F.unix_micros("since") + ttl_micros)
        )
        deduplicated = _deduplicate_with_ttl(
            candidates.select("sub_order_id", *ARRIVAL_ORDER, "asked_at"),
            arrival_micros,
            arrival_micros + ttl_micros,
        )
        log.append(batch_sales.join(deduplicated, "record_id", "left_semi"), batch_id)
        # A heartbeat with an empty sub-order ID advances the watermark even if the latest sale was dropped.
        heartbeats = batch_df.selectExpr("'' AS sub_order_id", "arrived_at", "asked_at")
        return (
            union_all([deduplicated, heartbeats])
            .groupBy("sub_order_id")
            .agg(
                F.max("arrived_at").alias("since"),
                F.max(F.greatest("arrived_at", "asked_at")).alias("noted_at"),
            )
        )

    dedup_stage = build_ttl_state_stage(
        "passed_sales",
        out,
        queue,
        "sub_order_id",
        F.col("asked_at"),
        settings.memory_seconds,
        deduplicate_batch,
    )
    run(
        out,
        settings,
        Stage("arrivals", sales, enqueue_sales_and_lookups, writes=queue),
        dedup_stage,
    )
    # Each sub-order has at most one row here per TTL period.
    sequence_number = F.row_number().over(
        Window.partitionBy("sub_order_id").orderBy(*ARRIVAL_ORDER)
    )
    return log.read().drop("payload").withColumn("pass_no", sequence_number)


def _deduplicate_with_ttl(
    sales: DataFrame, arrival_time: Column, until: Column
) -> DataFrame:
    """Keep each sub-order's first sale, then the first at or after that sale's expiry (``until``), and so on.

    Runs one iteration per TTL period spanned by the micro-batch, so a live micro-batch needs only one.
    """
    results, to_release = [], []
    while True:
        first_sales = materialize(
            first_with_totals(
                sales, ["sub_order_id"], ARRIVAL_ORDER, last_seen=F.max(arrival_time)
            )
        )
        results.append(first_sales.drop("last_seen"))
        remaining_keys = first_sales.where(F.col("last_seen") >= until).select(
            "sub_order_id", until.alias("until")
        )
        if remaining_keys.isEmpty():
            return union_all(results)
        sales = materialize(
            sales.join(remaining_keys, "sub_order_id")
            .where(arrival_time >= F.col("until"))
            .drop("until")
        )
        release_materialized(*to_release)
        to_release = [sales]
