"""Sales filters, deduplication and the three metrics shared by all sales tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.numbers import sum_money
from tillstream.functions.times import parse_time
from tillstream.operators.ranking import first_arrivals, first_per
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.tables import ARRIVAL_ORDER

SCOPE_FIELDS = ("bus_type", "cid1")
SALE_COLUMNS = ("pay_hour", "order_id", "total_price", "buy_count")
SALES_METRIC_COLUMNS = ("total_order_num", "total_sale", "item_buy_num")


def in_scope(settings: Settings = DEFAULTS) -> Column:
    """Check whether a line counts toward hourly sales. Never null; a missing category does not exclude a line."""
    is_included_type = F.col("bus_type").isin(*settings.business_types).eqNullSafe(True)
    return is_included_type & ~F.col("cid1").isin(
        *settings.excluded_categories
    ).eqNullSafe(True)


def invalid_sale_reason() -> Column:
    """Return the reason a joined paid line is invalid for hourly aggregation, or null if it is valid."""
    has_invalid_pay_time = F.isnull(parse_time(F.col("pay_time")))
    return F.when(has_invalid_pay_time, "bad_pay_time").when(
        F.isnull("buy_count"), "bad_buy_count"
    )


def deduplicate_sales(sales: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` of the earliest-arriving sale per sub-order. Sales without a sub-order id are dropped."""
    keyed_sales = sales.where("sub_order_id != ''").select(
        "sub_order_id", *ARRIVAL_ORDER, *columns
    )
    deduplicate = first_arrivals if sales.isStreaming else first_per
    return deduplicate(keyed_sales, ["sub_order_id"], ARRIVAL_ORDER)


def sales_metric_aggregates(orders: Column | None = None) -> list[Column]:
    """Return aggregate expressions for distinct orders, revenue at list price, and units sold."""
    orders = F.count_distinct("order_id") if orders is None else orders
    return [
        orders.alias("total_order_num"),
        sum_money("total_price").alias("total_sale"),
        F.zeroifnull(F.sum("buy_count")).alias("item_buy_num"),
    ]


def aggregate_order_totals(sales: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate sales to one row per key and order, with the line count in ``lines``."""
    return sales.groupBy(*keys, "order_id").agg(
        F.sum("total_price").alias("total_price"),
        F.sum("buy_count").alias("buy_count"),
        F.count("*").alias("lines"),
    )


def aggregate_streaming_sales(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incrementally aggregate ``lines`` and the sales metrics from a stream of ``aggregate_order_totals`` rows.

    Streaming does not support distinct counts, and a set per key would put a whole hour in one state row. Instead,
    each order adds one marker row when it is first seen, and the markers are counted. Arbitrarily late sales still
    update their key, so the deduplication state is kept indefinitely.
    """
    order_markers = orders.select(*keys, "order_id").dropDuplicates()
    combined = union_all([orders.drop("order_id"), order_markers])
    return combined.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        *sales_metric_aggregates(orders=F.count("order_id"))
    )
