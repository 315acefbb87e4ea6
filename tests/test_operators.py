"""Tests comparing the generic operators with built-in Spark windows and brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tillstream.operators.baskets import find_frequent_pairs
from tillstream.operators.graphs import connected_components, resolve_roots
from tillstream.operators.ranking import first_per, last_per
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    last_non_null,
    previous_non_null,
    running_max,
    running_sum,
)
from tillstream.operators.window_join import explode_shared_windows
from tillstream.settings import Settings


@pytest.mark.parametrize("within", [[], ["part"]])
def test_timeline_scans_match_window_functions(spark, slicing, within):
    rng = Random(0)
    df = spark.createDataFrame(
        [
            (
                rng.choice(["hot"] * 6 + [None, f"k{n % 40}"]),
                rng.choice("ab" + "c" * (n % 50 == 0)),
                n,
                value,
            )
            for n, value in enumerate(
                rng.choices([None] * 60 + list(range(-5, 6)), k=600)
            )
        ],
        "key string, part string, n int, v int",
    ).withColumn("part", F.nullif("part", F.lit("b")))
    timeline = Timeline.of(df, ["key"], ["n"]).scan(
        within,
        total=running_sum("v"),
        top=running_max("v"),
        now=last_non_null("v"),
        last=previous_non_null("v"),
        next=next_non_null("v"),
    )
    window = Window.partitionBy("key", *within).orderBy("n")
    expected_df = df.select(
        "*",
        F.sum("v").over(window),
        F.max("v").over(window),
        F.last("v", True).over(window),
        F.last("v", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("v", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted_rows(timeline.rows) == collect_sorted_rows(expected_df)


def test_first_per_and_last_per_preserve_columns_and_sort_nulls_lowest(spark):
    df = spark.sql(
        "VALUES ('a', NULL, 7), ('a', 1, 8), ('a', 2, 9), (NULL, NULL, 5)"
    ).toDF("key", "n", "place")
    assert collect_sorted_rows(first_per(df, ["key"], ["n"])) == [
        (None, None, 5),
        ("a", None, 7),
    ]
    assert collect_sorted_rows(last_per(df, ["key"], ["n"])) == [
        (None, None, 5),
        ("a", 2, 9),
    ]


seconds = st.lists(st.integers(-40, 100), min_size=1, max_size=25)


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    slide=st.integers(1, 5),
    overlap=st.integers(0, 7),
    header_seconds=seconds,
    line_seconds=seconds,
)
def test_window_join_matches_join_on_builtin_sliding_windows(
    spark, slide, overlap, header_seconds, line_seconds
):
    def make_payments(event_times):
        return (
            spark.range(1)
            .select(F.posexplode(F.lit(event_times)))
            .selectExpr(
                "pos AS record_id",
                "pos % 2 AS order_id",
                "pos AS sub_order_id",
                "timestamp_seconds(col) AS modified_at",
            )
        )

    headers_df = make_payments(header_seconds)
    lines_df = make_payments(line_seconds)
    window = F.window("modified_at", f"{slide + overlap} seconds", f"{slide} seconds")
    expected_df = (
        headers_df.select("order_id", "record_id", window)
        .join(
            lines_df.select("order_id", "sub_order_id", window), ["order_id", "window"]
        )
        .select("window.start", "record_id", "sub_order_id")
    )
    actual_df = explode_shared_windows(
        lines_df,
        headers_df,
        Settings(window_seconds=slide + overlap, slide_seconds=slide),
    )
    assert collect_sorted_rows(
        actual_df, "window_start", "header_record_id", "line_record_id"
    ) == collect_sorted_rows(expected_df)


def test_resolve_roots_handles_deep_chains_and_detects_cycles(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    cyclic_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2), (-6, -5)]
    roots_df = resolve_roots(
        spark.createDataFrame(chain_edges + cyclic_edges, "node int, target int")
    )
    expected = [(n, 300, 300 - n) for n, _ in chain_edges] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert_same_rows(collect_sorted_rows(roots_df), expected)


def test_connected_components_of_shuffled_path_star_and_isolated_edges(spark):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(n, 399) for n in range(300, 399)],
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = (
        [(n, 0) for n in range(1, 200)]
        + [(n, 300) for n in range(301, 400)]
        + [(601, 600)]
    )
    assert_same_rows(
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        ),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [2, 3, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = Random(min_baskets)
    sizes = [300, 290, 280, 270] + [rng.randint(1, 6) for _ in range(200)]
    baskets = [sorted(rng.sample(range(max(40, size + 100)), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items_df = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    assert_same_rows(
        collect_sorted_rows(
            find_frequent_pairs(basket_items_df, min_baskets),
            "item_a",
            "item_b",
            "together",
            "baskets_a",
            "baskets_b",
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    items_df = spark.range(100_000).selectExpr("id AS item")
    # Every item is in both large baskets and in a small basket with one adjacent item.
    basket_items_df = items_df.select(
        F.explode(F.array(F.lit(-1), F.lit(-2), F.expr("item div 2"))).alias("basket"),
        "item",
    )
    assert collect_sorted_rows(
        find_frequent_pairs(basket_items_df, 3).groupBy("together").count()
    ) == [(3, 50_000)]
