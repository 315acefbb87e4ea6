"""Item-level sales reports: market basket analysis and product grouping by barcode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_money
from tillstream.operators.baskets import find_frequent_pairs
from tillstream.operators.graphs import connected_components
from tillstream.operators.sales import deduplicate_sales
from tillstream.sources.sales import read_sales
from tillstream.storage import materialize

__all__ = ["items_bought_together", "item_barcode_groups"]


def items_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of items purchased together in at least ``min_orders`` orders.

    Returns one row per pair, with ``item_a`` lexicographically before ``item_b``. ``both_orders`` counts orders with
    both items, and ``orders_a`` and ``orders_b`` count orders with each, ignoring duplicates and quantities. ``lift``
    is the ratio of observed co-occurrence to that expected by chance. All orders are included, regardless of size.
    """
    sales = read_sales(spark, source, "item_id").where("item_id != ''")
    basket_items = materialize(
        sales.selectExpr("order_id AS basket", "item_id AS item").distinct()
    )
    basket_count = basket_items.select(F.count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_items, min_orders).select(
        "item_a",
        "item_b",
        F.col("together").alias("both_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.expr("double(together)")
            * basket_count
            / F.expr("double(baskets_a) * baskets_b")
        ).alias("lift"),
    )


def item_barcode_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group listings transitively connected by shared barcodes into products, and sum each product's revenue.

    A relisted item gets a new id but keeps a barcode, so per-item sales understate product revenue. Returns one row
    per item sold: ``group_id`` is the minimum item id in its connected component, and ``group_items`` and
    ``group_sale`` are the group's item count and revenue. Sales are deduplicated by sub-order.
    """
    sales = read_sales(spark, source, "sub_order_id", "item_id", "barcode")
    sales = deduplicate_sales(sales, "item_id", "barcode", "total_price").where(
        "item_id != ''"
    )
    listings = materialize(
        sales.groupBy("item_id", "barcode").agg(F.sum("total_price").alias("sale"))
    )

    # Linking each item to its barcode's minimum item id yields the same components as linking every pair.
    by_barcode = listings.where("barcode != ''").groupBy("barcode")
    representatives = by_barcode.agg(
        F.min("item_id").alias("b"), F.count("*").alias("items")
    )
    edges = listings.join(
        materialize(representatives.where("items > 1")), "barcode"
    ).selectExpr("item_id AS a", "b")
    components = connected_components(edges).withColumnRenamed("node", "item_id")

    items = materialize(
        listings.groupBy("item_id")
        .agg(F.sum("sale").alias("sale"))
        .join(components, "item_id", "left")
        .selectExpr("item_id", "coalesce(root, item_id) AS group_id", "sale")
    )
    group_totals = items.groupBy("group_id").agg(
        F.count("*").alias("group_items"), sum_money("sale").alias("group_sale")
    )
    return items.join(materialize(group_totals), "group_id").select(
        "item_id", "group_id", "group_items", "group_sale"
    )
