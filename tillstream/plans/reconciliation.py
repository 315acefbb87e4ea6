"""Reconciliation reports that trace paid lines through the two main jobs to explain a metric or field value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.numbers import sum_money
from tillstream.functions.times import hour_key, parse_time, utc_date
from tillstream.operators.enrichment import DEPARTMENT_FIELDS, LINE_LOOKUPS, enrich
from tillstream.operators.lines import get_current_rows
from tillstream.operators.lookups import load_current_lookups
from tillstream.operators.payments import select_line_payments, flatten_change_records
from tillstream.operators.ranking import first_per
from tillstream.operators.sales import in_scope, invalid_sale_reason
from tillstream.operators.window_join import join_paid_lines
from tillstream.plans.paid_lines import read_payments
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.changes import CHANGE_ORDER
from tillstream.sources.lookups import lookup_key
from tillstream.sources.tables import CHANGE_FEEDS, HEADER_FEED, LINE_FEED, read_feed
from tillstream.sources.validation import select_accepted_records
from tillstream.storage import materialize

__all__ = ["paid_line_funnel", "paid_line_lookup_trace", "hourly_sales_restated"]


def paid_line_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each day's paid sub-orders with the hourly sales, reporting the count and revenue dropped at each step.

    The outcome is the first that applies of "no_header_in_window", "bad_pay_time", "bad_buy_count",
    "out_of_scope" and "counted". Sub-orders are dated by their first payment. The counted revenue adds up to
    that of ``orders_to_hourly_sales``.
    """
    payments = materialize(read_payments(spark, source, settings, *CHANGE_FEEDS))
    line_payments = select_line_payments(payments).selectExpr(
        "sub_order_id", *CHANGE_ORDER, "total_price AS first_price"
    )
    outcome = F.coalesce(
        invalid_sale_reason(),
        F.when(in_scope(settings), "counted").otherwise("out_of_scope"),
    )
    joined = enrich(
        join_paid_lines(payments, settings),
        load_current_lookups(spark, source, settings),
    )
    return (
        first_per(line_payments, ["sub_order_id"], CHANGE_ORDER)
        .join(
            joined.select("sub_order_id", "total_price", outcome.alias("outcome")),
            "sub_order_id",
            "left",
        )
        .fillna({"outcome": "no_header_in_window"})
        .groupBy(utc_date("modified_at").alias("paid_date"), "outcome")
        .agg(
            F.count("*").alias("sub_orders"),
            F.sum(F.coalesce("total_price", "first_price")).alias("revenue"),
        )
    )


def paid_line_lookup_trace(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lookup key, matched value and derived result for each of a paid line's five lookups."""
    joined = join_paid_lines(
        read_payments(spark, source, settings, *CHANGE_FEEDS), settings
    )
    lines = enrich(
        joined.withColumn("unadjusted", F.col("deal_price")),
        load_current_lookups(spark, source, settings),
    )
    results = {
        "adjustment": F.expr("string(unadjusted - deal_price)"),
        "buyer": F.col("buyer"),
        "department": F.concat_ws("_", *DEPARTMENT_FIELDS),
        "category": F.col("cid1"),
        "brand": F.col("brand_id"),
    }
    id_columns = LINE_LOOKUPS | {"department": "buyer"}
    trace_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            lookup_key(name, id_columns[name]).alias("lookup_key"),
            F.col(f"{name}_value").alias("lookup_value"),
            result.alias("result"),
        )
        for name, result in results.items()
    ]
    return lines.select("sub_order_id", F.inline(F.array(*trace_structs)))


def hourly_sales_restated(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each hour's published revenue with the current state of the source tables.

    A line is published once, so later changes are not reflected in the hourly sales. Its revenue is
    *withdrawn* if it has since been refunded or deleted, or its order deleted or left without a payment time. It has
    *moved* if its order's payment time now falls in another hour. ``published_sale`` is the revenue of
    ``orders_to_hourly_sales``; ``restated_sale`` subtracts withdrawn and moved-out revenue and adds moved-in revenue.
    """
    changes = materialize(
        select_accepted_records(
            flatten_change_records(read_feed(spark, source, *CHANGE_FEEDS), settings)
        )
    )
    published = (
        enrich(
            join_paid_lines(changes.where("is_payment"), settings),
            load_current_lookups(spark, source, settings),
        )
        .where(invalid_sale_reason().isNull() & in_scope(settings))
        .select(
            "order_id",
            "sub_order_id",
            "total_price",
            hour_key("pay_time").alias("pay_hour"),
        )
    )
    paid_orders = (
        get_current_rows(changes.where(F.col("topic") == HEADER_FEED), "order_id")
        .where(parse_time(F.col("pay_time")).isNotNull())
        .select("order_id", hour_key("pay_time").alias("order_hour"))
    )
    current_lines = get_current_rows(
        changes.where(F.col("topic") == LINE_FEED), "sub_order_id"
    ).select(
        "sub_order_id",
        (~F.col("sub_order_status").eqNullSafe(settings.refunded_status)).alias(
            "stands"
        ),
    )
    revenue_flows = materialize(
        published.join(current_lines, "sub_order_id", "left")
        .join(materialize(paid_orders), "order_id", "left")
        .groupBy("pay_hour", F.expr("if(stands, order_hour, NULL)").alias("hour_now"))
        .agg(F.sum("total_price").alias("sale"))
    )
    outgoing = revenue_flows.selectExpr(
        "pay_hour",
        "sale AS published_sale",
        "if(hour_now IS NULL, sale, 0) AS withdrawn_sale",
        "if(hour_now != pay_hour, sale, 0) AS moved_out_sale",
    )
    incoming = revenue_flows.where("hour_now IS NOT NULL").selectExpr(
        "if(hour_now != pay_hour, sale, 0) AS moved_in_sale",
        "sale AS restated_sale",
        "hour_now AS pay_hour",
    )
    combined = union_all([outgoing, incoming])
    return combined.groupBy("pay_hour").agg(
        *[sum_money(name).alias(name) for name in combined.drop("pay_hour").columns]
    )
