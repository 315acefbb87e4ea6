"""Exact item co-occurrence counts, computed without enumerating every pair in every basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.ranking import top_per
from tillstream.storage import materialize

_BLOCK_ITEMS = 256


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` (2 or more) baskets.

    ``basket_items`` must have distinct (``basket``, ``item``) rows. In the result, ``together`` is the co-occurrence
    count, and ``baskets_a`` and ``baskets_b`` are the basket counts of the individual items.

    Uses the prefix filter from set-overlap joins. Each item defers its ``min_baskets - 1`` largest baskets.
    Neither item of a frequent pair defers their smallest common basket, so a self-join of the remaining rows
    finds every frequent pair, and a few membership checks complete its count. A very large basket generates
    pairs only for items that are also in ``min_baskets - 1`` larger ones.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    )
    basket_items = materialize(basket_items.join(basket_sizes, "basket"))
    largest_baskets = top_per(
        basket_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
        .join(
            largest_baskets.groupBy("item").agg(
                F.collect_list("basket").alias("aside")
            ),
            "item",
        )
    )
    prefix_rows = (
        basket_items.where("size > 1")
        .join(frequent_items, "item")
        .where("NOT array_contains(aside, basket)")
    )
    candidates = (
        _count_basket_pairs(prefix_rows)
        .join(frequent_items.toDF("item_a", "baskets_a", "aside_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b", "aside_b"), "item_b")
    )
    return _add_deferred_pair_counts(candidates, basket_items).where(
        F.col("together") >= min_baskets
    )


def _count_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the baskets per item pair as ``paired``. Large baskets are split into blocks to mitigate skew."""
    n_blocks = F.ceil(F.col("size") / _BLOCK_ITEMS)
    salted_items = basket_items.select(
        "basket", "item", F.pmod(F.xxhash64("item"), n_blocks)
    )
    replicated_items = basket_items.select(
        "basket", "item", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return (
        salted_items.toDF("basket", "item_a", "block")
        .join(replicated_items.toDF("basket", "item_b", "block"), ["basket", "block"])
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("paired"))
    )


def _add_deferred_pair_counts(
    candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Complete each pair's count by looking up each item in the other item's deferred baskets."""
    lookup_keys = F.concat(
        F.transform(
            "aside_a",
            lambda basket: F.struct(
                basket.alias("basket"), F.col("item_b").alias("item")
            ),
        ),
        F.transform(
            F.array_except("aside_b", "aside_a"),
            lambda basket: F.struct(
                basket.alias("basket"), F.col("item_a").alias("item")
            ),
        ),
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    return (
        candidates.select(*pair_cols, "paired", F.inline(lookup_keys))
        .join(basket_items, ["basket", "item"], "left")
        .groupBy(*pair_cols)
        .agg((F.max("paired") + F.count("size")).alias("together"))
    )
