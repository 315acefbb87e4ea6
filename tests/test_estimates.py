"""Tests that compare approximate aggregations with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.awkward import build_edge_case_source
from tests.compare import query, collect_sorted_rows, query_spec_rows
from tests.made_up import Source
from tillstream.functions.sketches import distinct_sketch
from tillstream.plans.feeds import feed_delay_quantiles, hot_key_detection
from tillstream.plans.keyed_store import keyed_approx_distinct
from tillstream.plans.sales_reports import consumer_reach_rolling
from tillstream.streaming.hourly_sales import hourly_orders_approx_stream


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    source_dir = tmp_path_factory.mktemp(request.param)
    return (
        build_edge_case_source(source_dir, seed=2)
        if request.param == "awkward"
        else Source(source_dir)
    ).path


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.03)


def test_distinct_members_per_key(spark, tables):
    exact_rows = query_spec_rows(
        tables,
        "undeleted_commands",
        "store_key, count(*), count(DISTINCT member_key)",
        "WHERE op = 'pfadd' GROUP BY 1",
    )
    expected = [
        (key, add_count, approx_estimate(member_count))
        for key, add_count, member_count in sorted(exact_rows)
    ]
    assert collect_sorted_rows(keyed_approx_distinct(spark, tables)) == expected


def test_hourly_orders_and_consumers(spark, tables):
    select_list = "pay_hour, sum(total_price), count(DISTINCT order_id), count(DISTINCT nullif(consumer_id, ''))"
    exact_rows = query_spec_rows(
        tables, "sales", select_list, "WHERE in_scope GROUP BY 1"
    )
    expected = [
        (
            hour,
            total_sale,
            approx_estimate(order_count),
            approx_estimate(consumer_count),
        )
        for hour, total_sale, order_count, consumer_count in sorted(exact_rows)
    ]
    assert collect_sorted_rows(hourly_orders_approx_stream(spark, tables)) == expected


def test_daily_and_weekly_reach(spark, tables):
    visits = query_spec_rows(
        tables,
        "sales",
        "DISTINCT body ->> 'shop_id' AS shop, pay_date, consumer_id",
        "WHERE shop != '' AND consumer_id != ''",
    )
    daily_consumers_by_shop: dict[str, dict] = {}
    for shop, day, consumer in visits:
        daily_consumers_by_shop.setdefault(shop, {}).setdefault(day, set()).add(
            consumer
        )

    def get_expected_reach(shop, last_day, window_days: int):
        consumer_sets = [
            consumers
            for day, consumers in daily_consumers_by_shop[shop].items()
            if 0 <= (last_day - day).days < window_days
        ]
        return approx_estimate(len(set().union(*consumer_sets)))

    shop_days = sorted({(shop, day) for shop, day, _ in visits})
    expected = [
        (shop, day, get_expected_reach(shop, day, 1), get_expected_reach(shop, day, 7))
        for shop, day in shop_days
    ]
    assert collect_sorted_rows(consumer_reach_rolling(spark, tables)) == expected


def test_delay_quantiles(spark, tables):
    delay_rows = sorted(
        row
        for view_name, time_column in (("changes", "modified_at"), ("sales", "paid_at"))
        for row in query_spec_rows(
            tables,
            view_name,
            f"topic, arrived_at::DATE, list((epoch_us(arrived_at) - epoch_us({time_column})) / 1e6)",
            "GROUP BY 1, 2",
        )
    )
    for actual, (topic, day, delays) in zip(
        collect_sorted_rows(feed_delay_quantiles(spark, tables)),
        delay_rows,
        strict=True,
    ):
        delays, n = sorted(float(f"{delay:.10g}") for delay in delays), len(delays)
        assert actual[:4] == (topic, day, n, sum(delay > 1800 for delay in delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[4:], strict=True):
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n), n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_hot_keys(spark, tables):
    hot_keys = {
        (table, key): metrics
        for table, key, *metrics in collect_sorted_rows(
            hot_key_detection(spark, tables)
        )
    }
    key_columns = {
        "order_header_feed": "msg_key",
        "order_line_feed": "msg_key",
        "store_commands": "store_key",
    }
    for table, column in key_columns.items():
        result = query(
            tables,
            f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
        )
        counts = dict(result.fetchall())
        total = sum(counts.values())
        for key, row_count in counts.items():
            if (table, key) in hot_keys:
                assert row_count >= 0.005 * total
                assert hot_keys.pop((table, key)) == [
                    pytest.approx(row_count, abs=0.001 * total),
                    total,
                ]
            else:
                assert row_count < 0.01 * total
    assert not hot_keys


def test_sketch_size_is_bounded(spark):
    sketch = distinct_sketch(F.col("id").cast("string"))
    [(size_bytes, estimate)] = collect_sorted_rows(
        spark.range(2_000_000).agg(
            F.octet_length(sketch), F.hll_sketch_estimate(sketch)
        )
    )
    assert size_bytes < 17_000 and estimate == approx_estimate(2_000_000)
