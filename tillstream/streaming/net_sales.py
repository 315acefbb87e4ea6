"""Streaming sales totals net of refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.numbers import sum_money
from tillstream.functions.times import hour_start
from tillstream.operators.lines import (
    extract_line_events,
    aggregate_line_outcomes,
    outcome_aggregates,
)
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.tables import LINE_FEED
from tillstream.storage import materialize
from tillstream.streaming.feeds import open_feeds
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.memory import build_aggregate_changelog_stage
from tillstream.streaming.runner import Stage, run

__all__ = ["hourly_net_sales_stream"]

_NET_SALES_SCHEMA = "paid_hour timestamp, paid_lines long, refunded_lines long, refunds decimal(28,2), net decimal(28,2)"


def hourly_net_sales_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the ``hourly_net_sales`` table: revenue after discounts and refunds, by payment hour.

    Unlike hourly sales, which only accumulate, a refund subtracts its line from the hour in which it was first paid,
    however long ago. A late-arriving earlier payment moves the line to that payment's hour. Changes may arrive in
    any order.

    Each line's outcome is kept in Spark state. Each micro-batch retracts its lines' previous contributions and adds
    their new ones, so no hour is recomputed from scratch.
    """
    out = Output(spark, output)
    events = extract_line_events(open_feeds(source, out, settings, LINE_FEED), settings)
    outcomes_queue = StageQueue(out, "line_outcomes", events.schema)
    net_sales = out.table(
        "hourly_net_sales", _NET_SALES_SCHEMA, ["paid_hour"], small=True
    )

    def pre_aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_queue.append(aggregate_line_outcomes(batch_df), batch_id)

    def apply_deltas(changelog: DataFrame, batch_id: int) -> None:
        deltas = _sum_by_hour(
            _compute_line_deltas(changelog.select("old.*"), -1),
            _compute_line_deltas(changelog.select("new.*"), 1),
        )
        totals = materialize(
            _sum_by_hour(
                net_sales.read(before=batch_id).join(deltas, "paid_hour", "left_semi"),
                deltas,
            )
        )
        net_sales.upsert(
            totals.where("paid_lines > 0"),
            batch_id,
            delete=totals.where("paid_lines = 0"),
        )

    run(
        out,
        settings,
        Stage("line_outcomes", events, pre_aggregate_batch, writes=outcomes_queue),
        build_aggregate_changelog_stage(
            "net_sales",
            out,
            outcomes_queue,
            ["sub_order_id"],
            F.struct(*outcome_aggregates()),
            apply_deltas,
        ),
    )
    return net_sales.read()


def _compute_line_deltas(outcomes: DataFrame, sign: int) -> DataFrame:
    """Return each paid line's contribution to its hourly totals, or its retraction when ``sign`` is -1."""
    signed_amount = F.expr("payment.gross - payment.discount") * sign
    is_refunded = F.col("state.refunded")
    return outcomes.where("payment IS NOT NULL").select(
        hour_start("payment.modified_at").alias("paid_hour"),
        F.lit(sign).alias("paid_lines"),
        F.when(is_refunded, sign).otherwise(0).alias("refunded_lines"),
        F.when(is_refunded, signed_amount).alias("refunds"),
        F.when(~is_refunded, signed_amount).alias("net"),
    )


def _sum_by_hour(*parts: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("paid_lines", "refunded_lines")]
    amounts = [sum_money(name).alias(name) for name in ("refunds", "net")]
    return union_all(parts).groupBy("paid_hour").agg(*counts, *amounts)
