"""Sales by department, brand, region and consumer, deduplicated by sub-order and with no scope filter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import parse_amount_or_zero, sum_money
from tillstream.functions.sketches import distinct_sketch
from tillstream.functions.text import null_if_empty, or_default
from tillstream.functions.times import utc_date
from tillstream.operators.lines import extract_line_events, aggregate_line_outcomes
from tillstream.operators.lookups import load_current_lookups
from tillstream.operators.sales import (
    SALES_METRIC_COLUMNS,
    deduplicate_sales,
    sales_metric_aggregates,
)
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.sales import read_sales
from tillstream.sources.tables import LINE_FEED, read_feed

__all__ = [
    "dept_sales_rollup",
    "brand_net_sales",
    "region_daily_sales",
    "consumer_repeat_cohorts",
    "consumer_reach_rolling",
]


def dept_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up daily sales by department, buyer group and merchandiser, with exact order counts at every level.

    ``rollup_level`` is "buyer", "group", "dept" or "day", and the columns that a level does not group by are ``""``.
    Sales are deduplicated by sub-order, keeping the first published values. Revenue and units are additive across
    levels; order counts are not, since an order can span departments.
    """
    hierarchy = ("dept_id", "buyer_group_name", "buyer")
    sales = deduplicate_sales(
        read_sales(spark, source, "sub_order_id", *hierarchy),
        "pay_date",
        "order_id",
        "total_price",
        "buy_count",
        *[or_default(name).alias(name) for name in hierarchy],
    )
    grouping_sets = [
        ("pay_date", *hierarchy[:depth]) for depth in range(len(hierarchy) + 1)
    ]
    rollup_level = (
        F.when(F.isnotnull("buyer"), "buyer")
        .when(F.isnotnull("buyer_group_name"), "group")
        .when(F.isnotnull("dept_id"), "dept")
        .otherwise("day")
    )
    return (
        sales.groupingSets(grouping_sets, "pay_date", *hierarchy)
        .agg(*sales_metric_aggregates())
        .select(
            "pay_date",
            rollup_level.alias("rollup_level"),
            *hierarchy,
            *SALES_METRIC_COLUMNS,
        )
        .fillna("", hierarchy)
    )


def brand_net_sales(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily gross sales, discounts, adjustments, refunds and net revenue per brand.

    One row per day and brand, based on each sub-order's first payment; no header payment is required. A line whose
    latest status is refunded is deducted on the day it was first paid, at the price paid.
    """
    lines = (
        aggregate_line_outcomes(
            extract_line_events(read_feed(spark, source, LINE_FEED), settings)
        )
        .where("payment IS NOT NULL")
        .select("sub_order_id", "payment.*", "state.refunded")
    )
    lines = load_current_lookups(spark, source, settings).attach(
        lines, adjustment="sub_order_id", brand="item_id"
    )
    paid_amount = F.expr("gross - discount - adjustment")
    return (
        lines.withColumn("adjustment", parse_amount_or_zero(F.col("adjustment_value")))
        .groupBy(
            utc_date("modified_at").alias("paid_date"),
            or_default("brand_value").alias("brand_id"),
        )
        .agg(
            F.count("*").alias("paid_lines"),
            sum_money("gross").alias("gross"),
            sum_money("discount").alias("discounts"),
            sum_money("adjustment").alias("adjustments"),
            sum_money(F.when(F.col("refunded"), paid_amount)).alias("refunds"),
            sum_money(F.when(~F.col("refunded"), paid_amount)).alias("net"),
        )
    )


def region_daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue, orders and distinct consumers per city, with each city's share of province revenue.

    Sales are deduplicated by sub-order. A missing province or city defaults to "-1", and guests count towards orders
    but not consumers. The share is null on a day when the province's revenue is 0.
    """
    region_columns = ("buyer_province", "buyer_city")
    sales = deduplicate_sales(
        read_sales(spark, source, "sub_order_id", "consumer_id", *region_columns),
        "pay_date",
        "order_id",
        "consumer_id",
        "total_price",
        *[or_default(name).alias(name) for name in region_columns],
    )
    province_revenue = F.sum("total_sale").over(
        Window.partitionBy("pay_date", "buyer_province")
    )
    return (
        sales.groupBy("pay_date", *region_columns)
        .agg(
            F.count_distinct("order_id").alias("total_order_num"),
            F.count_distinct(null_if_empty("consumer_id")).alias("consumers"),
            F.sum("total_price").alias("total_sale"),
        )
        .withColumn(
            "province_share",
            F.try_divide(F.col("total_sale").cast("double"), province_revenue),
        )
    )


def consumer_repeat_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute repeat-purchase retention for daily cohorts of first-time payers.

    A consumer's cohort is the date of their first payment in the feed. One row per cohort and day on which any member
    paid, with ``retention`` as the share that did. Sales are deduplicated by sub-order, and guests are excluded.
    """
    sales = read_sales(spark, source, "sub_order_id", "consumer_id")
    sales = deduplicate_sales(sales, "consumer_id", "pay_date", "total_price")
    # In both windows, each partition has at most one row per calendar day.
    active_days = (
        sales.where("consumer_id != ''")
        .groupBy("consumer_id", "pay_date")
        .agg(F.sum("total_price").alias("spent"))
        .withColumn(
            "cohort_date", F.min("pay_date").over(Window.partitionBy("consumer_id"))
        )
    )
    cohort_size = F.first("active_consumers").over(
        Window.partitionBy("cohort_date").orderBy("days_since")
    )
    return (
        active_days.groupBy(
            "cohort_date", F.datediff("pay_date", "cohort_date").alias("days_since")
        )
        .agg(
            F.count("*").alias("active_consumers"),
            sum_money("spent").alias("total_sale"),
        )
        .select(
            "cohort_date",
            "days_since",
            cohort_size.alias("cohort_size"),
            "active_consumers",
            "total_sale",
        )
        .withColumn("retention", F.col("active_consumers") / F.col("cohort_size"))
    )


def consumer_reach_rolling(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each shop's distinct paying consumers per day and over a trailing seven-day window.

    Overwrites the tables ``shop_day_sketches`` and ``consumer_reach``, and returns the latter. The weekly estimate
    merges the stored HyperLogLog sketches without rereading sales.
    """
    out = Output(spark, output)
    sales = read_sales(spark, source, "shop_id", "consumer_id").where(
        "shop_id != '' AND consumer_id != ''"
    )
    daily_sketches = sales.groupBy("shop_id", "pay_date").agg(
        distinct_sketch("consumer_id").alias("sketch")
    )
    week_window = (
        Window.partitionBy("shop_id")
        .orderBy(F.unix_date("pay_date"))
        .rangeBetween(-6, 0)
    )
    reach = out.save("shop_day_sketches", daily_sketches).select(
        "shop_id",
        "pay_date",
        F.hll_sketch_estimate("sketch").alias("day_consumers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_consumers"
        ),
    )
    return out.save("consumer_reach", reach)
