"""Tests for the feed reconciliation reports against hand-computed results."""

from datetime import date

from tests.compare import collect_sorted_rows
from tests.made_up import (
    at,
    make_change,
    make_header_payment,
    make_line_payment,
    make_line_status_change,
    opening,
    make_sale,
    timestamp_string_at,
)
from tillstream.plans.change_history import line_status_backlog, order_state_mismatches
from tillstream.plans.hourly_sales import hourly_sales_late_arrivals
from tillstream.plans.reconciliation import hourly_sales_restated

HOUR = 3600
DAY = 24 * HOUR


def test_restatement_subtracts_refunds_and_reversals_and_moves_corrected_payments(
    spark, source
):
    prices = {"kept": "1", "refunded": "2", "reversed": "4", "corrected": "8"}
    source.headers(*[make_header_payment(order_id, 0) for order_id in prices])
    source.lines(
        *[
            make_line_payment(f"{order_id}_1", 0, total_price=price)
            for order_id, price in prices.items()
        ]
    )
    source.lines(make_line_status_change("refunded_1", DAY, "7"))
    for order_id, pay_time in (
        ("reversed", ""),
        ("corrected", timestamp_string_at(HOUR)),
    ):
        source.headers(
            make_change(
                "UPDATE",
                DAY,
                {"pay_time": timestamp_string_at(0)},
                order_id=order_id,
                pay_time=pay_time,
            )
        )
    assert collect_sorted_rows(hourly_sales_restated(spark, source.path)) == [
        ("2024030810", 15, 6, 8, 0, 1),
        ("2024030811", 0, 0, 0, 8, 8),
    ]


def test_sale_is_late_only_after_hour_end_plus_allowed_lateness(spark, source):
    source.sales(
        (1.5 * HOUR, make_sale("A_1", 0)),
        (1.5 * HOUR + 0.5, make_sale("B_1", HOUR - 1)),
    )
    assert collect_sorted_rows(hourly_sales_late_arrivals(spark, source.path)) == [
        ("2024030810", 2, 20, 1, 10, at(1.5 * HOUR + 0.5))
    ]


def test_each_header_and_line_mismatch_type_is_reported(spark, source):
    source.headers(
        make_header_payment("fine", 0),
        opening("empty", 0),
        opening("unpaid", 0),
        make_header_payment("paid", 0),
    )
    source.lines(
        *[
            make_line_payment(f"{order_id}_1", 0)
            for order_id in ("fine", "orphan", "unpaid")
        ]
    )
    source.lines(make_line_status_change("paid_1", 0, "1"))
    assert collect_sorted_rows(
        order_state_mismatches(spark, source.path), "order_id", "problem"
    ) == [
        ("empty", "no_lines"),
        ("orphan", "no_header"),
        ("paid", "open_line_of_paid_order"),
        ("unpaid", "paid_line_of_unpaid_order"),
    ]


def test_backlog_carries_forward_across_days_without_status_changes(spark, source):
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("A_2", 0),
        make_line_status_change("A_1", 3 * DAY, "5"),
    )
    assert collect_sorted_rows(line_status_backlog(spark, source.path)) == [
        (date(2024, 3, 8), "4", 2, 0, 2),
        (date(2024, 3, 11), "4", 0, 1, 1),
        (date(2024, 3, 11), "5", 1, 0, 1),
    ]
