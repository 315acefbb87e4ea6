"""Batch aggregation of revenue, units and distinct orders per payment hour, with related diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.numbers import MONEY_TOTAL, sum_money
from tillstream.functions.text import is_empty
from tillstream.functions.times import hour_key, make_hour_key, hour_start, add_seconds
from tillstream.operators.ranking import first_per
from tillstream.operators.sales import (
    SALES_METRIC_COLUMNS,
    SALE_COLUMNS,
    SCOPE_FIELDS,
    deduplicate_sales,
    in_scope,
    sales_metric_aggregates,
    invalid_sale_reason,
)
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_count,
    running_sum,
)
from tillstream.plans.paid_lines import paid_lines_backfill
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.hourly import open_hourly_table, upsert_hours
from tillstream.sinks.output import Output
from tillstream.sources.sales import decode_sales, read_sales
from tillstream.sources.tables import ARRIVAL_ORDER, PAID_FEED, read_feed, read_input
from tillstream.sources.validation import select_wanted_and_malformed
from tillstream.storage import materialize

__all__ = [
    "hourly_sales_backfill",
    "orders_to_hourly_sales",
    "hourly_running_totals",
    "hourly_sales_deduplicated",
    "hourly_sales_late_arrivals",
    "hourly_orders_idle_expiry",
    "hourly_order_anomalies",
]


def read_sales_in_scope(
    spark: SparkSession, source: str, settings: Settings, *fields: str
) -> DataFrame:
    """Read the stored sales that count toward the hourly metrics, including duplicates."""
    return read_sales(spark, source, *SCOPE_FIELDS, *fields).where(in_scope(settings))


def hourly_sales_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the hourly sales from the paid-line feed and upsert them into the stored table.

    The ``hourly_sales`` table is initialized from ``stored_hour_totals``. Recomputed hours overwrite stored ones,
    and other hours are unchanged. Returns the full table, with each hour's upsert outcome and previous revenue.
    """
    sink = Output(spark, output)
    decoded = decode_sales(read_feed(spark, source, PAID_FEED), *SCOPE_FIELDS)
    sales = sink.quarantine(
        select_wanted_and_malformed(decoded, SALE_COLUMNS, in_scope(settings))
    )
    computed_totals = materialize(
        sales.groupBy("pay_hour").agg(*sales_metric_aggregates())
    )

    table = open_hourly_table(
        sink, settings, initial=read_input(spark, source, "stored_hour_totals")
    )
    stored_totals = table.read().selectExpr(
        "pay_hour", "total_sale AS previous_sale", "true AS stored"
    )
    upsert_hours(table, computed_totals)

    outcome = F.expr(
        "CASE WHEN computed IS NULL THEN 'kept' WHEN stored THEN 'updated' ELSE 'inserted' END"
    )
    return (
        table.read()
        .join(
            computed_totals.selectExpr("pay_hour", "true AS computed"),
            "pay_hour",
            "left",
        )
        .join(stored_totals, "pay_hour", "left")
        .select(
            "pay_hour", *SALES_METRIC_COLUMNS, outcome.alias("outcome"), "previous_sale"
        )
    )


def orders_to_hourly_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the end-to-end pipeline from the raw CDC feeds to the hourly sales.

    Writes the outputs of ``paid_lines_backfill``, quarantines lines without a valid payment time or unit count
    in ``unusable_paid_lines``, and upserts ``hourly_sales`` from the valid lines.
    """
    sink = Output(spark, output)
    lines = paid_lines_backfill(spark, source, sink.folder.path, settings).withColumn(
        "reason", invalid_sale_reason()
    )
    sink.save("unusable_paid_lines", lines.where("reason IS NOT NULL"))

    sales = lines.where("reason IS NULL").where(in_scope(settings))
    table = open_hourly_table(sink, settings)
    upsert_hours(
        table,
        sales.groupBy(hour_key("pay_time").alias("pay_hour")).agg(
            *sales_metric_aggregates()
        ),
    )
    return table.read().drop("create_time")


def hourly_running_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute running totals per hour in arrival order, giving the full history of the hourly table.

    Returns one row per in-scope sale, with its hour's distinct orders, revenue and units up to and including that
    sale. This reproduces what a dashboard showed at any time; an hour's last row matches its row in the hourly table.
    """
    sales = materialize(
        read_sales_in_scope(spark, source, settings).select(
            *ARRIVAL_ORDER, *SALE_COLUMNS
        )
    )
    first_sales = first_per(
        sales.select("pay_hour", "order_id", *ARRIVAL_ORDER),
        ["pay_hour", "order_id"],
        ARRIVAL_ORDER,
    )
    flagged_sales = sales.join(
        first_sales.selectExpr("record_id", "true AS new_order"), "record_id", "left"
    )
    totals = Timeline.of(flagged_sales, ["pay_hour"], ARRIVAL_ORDER, like=sales).scan(
        total_order_num=running_count(F.col("new_order")),
        total_sale=running_sum("total_price"),
        item_buy_num=running_sum("buy_count"),
    )
    return totals.rows.select("record_id", "pay_hour", *SALES_METRIC_COLUMNS)


def hourly_sales_deduplicated(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly sales deduplicated by sub-order, and how much duplicates inflate the published metrics.

    The hourly table sums every message, so a line that is sent twice counts twice. Here an in-scope sale is a
    duplicate if an earlier one has the same sub-order id, regardless of hour or values. The metrics exclude
    duplicates, and ``total_sale`` plus ``repeated_sale`` equals the published revenue.
    """
    in_scope_sales = read_sales_in_scope(spark, source, settings, "sub_order_id")
    sales = materialize(
        in_scope_sales.select("sub_order_id", *ARRIVAL_ORDER, *SALE_COLUMNS)
    )
    deduplicated_sales = union_all(
        [deduplicate_sales(sales, *SALE_COLUMNS), sales.where(is_empty("sub_order_id"))]
    )
    published_sales = sales.selectExpr("pay_hour", "total_price AS published_price")
    return (
        union_all([deduplicated_sales, published_sales])
        .groupBy("pay_hour")
        .agg(
            *sales_metric_aggregates(),
            (F.count("published_price") - F.count("total_price")).alias(
                "repeated_lines"
            ),
            (sum_money("published_price") - sum_money("total_price"))
            .cast(MONEY_TOTAL)
            .alias("repeated_sale"),
        )
    )


def hourly_sales_late_arrivals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each hour's last arrival time and the sales that enforcing the allowed lateness would drop.

    A sale is late if it arrives more than ``lateness_seconds`` after the end of its hour.
    """
    is_late = F.col("arrived_at") > add_seconds(
        hour_start("paid_at"), 3600 + settings.lateness_seconds
    )
    return (
        read_sales_in_scope(spark, source, settings)
        .groupBy("pay_hour")
        .agg(
            F.count("*").alias("lines"),
            sum_money("total_price").alias("total_sale"),
            F.count_if(is_late).alias("late_lines"),
            sum_money(F.when(is_late, F.col("total_price"))).alias("late_sale"),
            F.max("arrived_at").alias("settled_at"),
        )
    )


def hourly_orders_idle_expiry(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    idle_seconds: int = 60,
) -> DataFrame:
    """Measure the hourly order undercount when each hour's set of order ids has an idle timeout.

    Starting with an hour's second sale, each sale adds its own order and the previous sale's order to the set.
    The set is reset first if the last write is more than ``idle_seconds`` old. The final set holds the orders
    from the sale preceding the last reset onward.
    """
    sales = read_sales_in_scope(spark, source, settings).select(
        "pay_hour", "order_id", *ARRIVAL_ORDER
    )
    triggers_reset = (F.col("sale_no") > 2) & (
        F.col("arrived_at") > add_seconds("previous_at", idle_seconds)
    )
    timeline = (
        Timeline.of(sales, ["pay_hour"], ARRIVAL_ORDER)
        .scan(sale_no=running_count(), previous_at=previous_non_null("arrived_at"))
        .derive(empties=triggers_reset)
        .scan(
            resets=running_count(F.col("empties")),
            next_empties=next_non_null("empties"),
        )
    )
    # The generation of the set that an order was last written to, i.e. the number of preceding resets.
    last_generation = F.expr(
        "if(sale_no > 1 OR next_empties IS NOT NULL, resets + if(next_empties, 1, 0), NULL)"
    )
    return (
        timeline.rows.groupBy("pay_hour", "order_id")
        .agg(F.max(last_generation).alias("last_set"))
        .groupBy("pay_hour", "last_set")
        .agg(F.count("*").alias("orders"))
        .groupBy("pay_hour")
        .agg(
            F.zeroifnull(F.max_by("orders", "last_set")).alias("reported_orders"),
            F.zeroifnull(F.max("last_set")).alias("resets"),
            F.sum("orders").alias("true_orders"),
        )
    )


def hourly_order_anomalies(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    deviations: float = 6.0,
) -> DataFrame:
    """Flag hours whose order count is anomalous for that time of day, such as during outages and flash sales.

    Returns 24 rows for every day with a sale. The baseline is the median count for that hour of the day. An hour more
    than ``deviations`` times the median absolute deviation (MAD, floored at 1) from the baseline is a "spike" or a
    "drop". Using medians keeps the baseline robust to the anomalies themselves.
    """
    hourly_counts = with_hourly_baseline(
        order_counts_by_hour(read_sales_in_scope(spark, source, settings))
    )
    residual = F.col("total_order_num") - F.col("typical_orders")
    tolerance = F.greatest("typical_deviation", F.lit(1.0)) * deviations
    verdict = (
        F.when(residual > tolerance, "spike")
        .when(-residual > tolerance, "drop")
        .otherwise("normal")
    )
    return hourly_counts.select(
        make_hour_key("pay_date", "hour").alias("pay_hour"),
        "total_order_num",
        "typical_orders",
        "typical_deviation",
        verdict.alias("verdict"),
    )


def order_counts_by_hour(sales: DataFrame) -> DataFrame:
    """Return ``total_order_num`` for each ``hour`` (0 to 23) of every ``pay_date`` with a sale, zero-filling gaps."""
    hour = F.substring("pay_hour", 9, 2).cast("int").alias("hour")
    return (
        sales.groupBy("pay_date", hour)
        .agg(F.count_distinct("order_id").alias("orders"))
        .groupBy("pay_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "orders"))).alias(
                "orders"
            )
        )
        .selectExpr("pay_date", "orders", "explode(sequence(0, 23)) AS hour")
        .selectExpr("pay_date", "hour", "coalesce(orders[hour], 0) AS total_order_num")
    )


def with_hourly_baseline(hourly_counts: DataFrame) -> DataFrame:
    """Add the median order count and its median absolute deviation for each hour of the day."""
    hour_window = Window.partitionBy("hour")
    return hourly_counts.withColumn(
        "typical_orders", F.median("total_order_num").over(hour_window)
    ).withColumn(
        "typical_deviation",
        F.median(F.expr("abs(total_order_num - typical_orders)")).over(hour_window),
    )
