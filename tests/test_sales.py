"""Tests for the hourly metrics and sales reports against hand-calculated results."""

from datetime import date

from tests.compare import collect_sorted_rows
from tests.made_up import (
    DAY,
    HOUR,
    make_line_payment,
    make_line_status_change,
    make_sale,
)

TEN, ELEVEN = "2024030810", "2024030811"


def test_running_totals_emit_one_row_per_sale_in_arrival_order(source, job):
    source.sales(
        (5, make_sale("A_1", 0)),
        (5, make_sale("A_2", 0, total_price="2.50", buy_count="3")),
        (1, make_sale("B_1", 0, cid1=None)),
        (6, make_sale("C_1", 0, cid1="293")),
        (7, make_sale("A_1", HOUR)),
    )
    assert collect_sorted_rows(job("hourly_running_totals")) == [
        (1, TEN, 2, 20, 2),
        (2, TEN, 2, 22.5, 5),
        (3, TEN, 1, 10, 1),
        (5, ELEVEN, 1, 10, 1),
    ]


def test_deduplication_only_considers_in_scope_sales_with_an_id(source, job):
    sale_without_id = make_sale("", 0, order_id="E")
    source.sales(
        make_sale("A_1", 0, bus_type="2"),
        make_sale("A_1", 0),
        make_sale("A_1", HOUR, total_price="7"),
        sale_without_id,
        sale_without_id,
    )
    assert collect_sorted_rows(job("hourly_sales_deduplicated")) == [
        (TEN, 2, 30, 3, 0, 0),
        (ELEVEN, 0, 0, 0, 1, 7),
    ]


def test_order_set_expires_after_more_than_sixty_idle_seconds(source, job):
    source.sales(
        *[
            (second, make_sale(f"{order}_1", 0))
            for order, second in zip("ABCD", (0, 100, 160, 221))
        ]
    )
    source.sales(make_sale("E_1", HOUR))
    assert collect_sorted_rows(job("hourly_orders_idle_expiry")) == [
        (TEN, 2, 1, 4),
        (ELEVEN, 0, 0, 1),
    ]


def test_flags_hours_more_than_six_deviations_from_the_median(source, job):
    order_counts = {0: 20, DAY: 20, 2 * DAY: 13, HOUR: 7, 2 * HOUR: 6}
    source.sales(
        *[
            make_sale(f"{number}_1", second)
            for second, count in order_counts.items()
            for number in range(count)
        ]
    )
    hourly_rows = collect_sorted_rows(job("hourly_order_anomalies"))
    assert len(hourly_rows) == 3 * 24
    assert [row for row in hourly_rows if row[-1] != "normal"] == [
        (ELEVEN, 7, 0, 0, "spike"),
        ("2024031010", 13, 20, 0, "drop"),
    ]


def test_rollup_sums_sales_and_counts_distinct_orders(source, job):
    group = {"deptId": "1", "buyer_group_name": "g"}
    source.sales(
        make_sale("A_1", 0, buyer="x", **group),
        make_sale("A_2", 0, **group),
        make_sale("A_1", 0, buyer="repeat"),
    )
    assert collect_sorted_rows(
        job("dept_sales_rollup").drop("pay_date", "item_buy_num")
    ) == [
        ("buyer", "1", "g", "-1", 1, 10),
        ("buyer", "1", "g", "x", 1, 10),
        ("day", "", "", "", 1, 20),
        ("dept", "1", "", "", 1, 20),
        ("group", "1", "g", "", 1, 20),
    ]


def test_refund_is_attributed_to_first_payment_date(source, job):
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("A_2", 0),
        make_line_payment("A_2", DAY),
        make_line_status_change("A_1", DAY, "7"),
    )
    source.lookups(
        {
            "t_item_bc11": "b",
            "t_detail_expand_orderA_1": "1.50",
            "t_detail_expand_orderA_2": "bad",
        }
    )
    assert collect_sorted_rows(job("brand_net_sales")) == [
        (date(2024, 3, 8), "b", 2, 60, 5, 1.5, 26, 27.5)
    ]


def test_city_revenue_share_is_computed_per_province(source, job):
    source.sales(
        make_sale("A_1", 0, buyer_province="p", buyer_city="c", consumer_id="1"),
        make_sale("B_1", 0, buyer_province="p", total_price="30", consumer_id=""),
        make_sale("C_1", 0, buyer_province="q", buyer_city="c", total_price="0"),
    )
    assert collect_sorted_rows(job("region_daily_sales").drop("pay_date")) == [
        ("p", "-1", 1, 0, 30, 0.75),
        ("p", "c", 1, 1, 10, 0.25),
        ("q", "c", 1, 0, 0, None),
    ]


def test_consumer_cohort_is_earliest_payment_date(source, job):
    payments = [("1", 2 * DAY), ("1", 0), ("2", 0), ("", 0)]
    source.sales(
        *[
            make_sale(f"{n}_1", second, consumer_id=consumer)
            for n, (consumer, second) in enumerate(payments)
        ]
    )
    assert collect_sorted_rows(job("consumer_repeat_cohorts").drop("cohort_date")) == [
        (0, 2, 2, 20, 1),
        (2, 2, 1, 10, 0.5),
    ]


def test_item_pairs_require_at_least_three_shared_baskets(source, job):
    baskets = [["10", "9", "9", "x"], ["10", "9", "x"], ["10", "9"], ["9"], ["y"], [""]]
    source.sales(
        *[
            make_sale(f"{order}_1", 0, item_id=item)
            for order, items in enumerate(baskets)
            for item in items
        ]
    )
    assert collect_sorted_rows(job("items_bought_together")) == [
        ("10", "9", 3, 3, 4, 1.25)
    ]


def test_items_are_grouped_transitively_by_shared_barcodes(source, job):
    pairs = [("3", "a"), ("2", "a"), ("2", "b"), ("10", "b"), ("a", ""), ("z", "")]
    source.sales(
        *[
            make_sale(f"A_{n}", 0, item_id=item, barcode=barcode)
            for n, (item, barcode) in enumerate(pairs)
        ]
    )
    assert collect_sorted_rows(job("item_barcode_groups")) == [
        ("10", "10", 3, 40),
        ("2", "10", 3, 40),
        ("3", "10", 3, 40),
        ("a", "a", 1, 10),
        ("z", "z", 1, 10),
    ]
