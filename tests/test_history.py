"""Tests for the change feed mirror, history and audit jobs, with hand-computed expected results."""

from tests.compare import collect_sorted_rows
from tests.made_up import (
    at,
    make_change,
    make_header_payment,
    make_line_payment,
    make_line_status_change,
    opening,
)
from tillstream import read_table


def test_orders_mirror_keeps_latest_change_regardless_of_arrival_order(
    spark, source, output, job
):
    source.headers(
        make_header_payment("late insert", 5),
        opening("late insert", 0),
        opening("deleted", 0),
        make_change("DELETE", 0, order_id="deleted"),
        make_change("DELETE", 0, order_id="revived"),
        opening("revived", 1),
        "[]",
    )
    job("orders_mirror", output=output)
    assert collect_sorted_rows(
        read_table(spark, f"{output}/orders"),
        "order_id",
        "shop_id",
        "paid_at",
        "record_id",
    ) == [
        ("late insert", None, at(5), 1),
        ("revived", "9", None, 6),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/quarantine"), "payload"
    ) == [("[]",)]


def test_status_period_ends_on_status_change_or_delete(source, job):
    source.lines(
        *[
            make_line_status_change("A_1", second, status)
            for second, status in enumerate(["1", "", "1", "4"])
        ]
    )
    source.lines(
        make_line_status_change("A_1", 3, "4") | {"tp": "DELETE"},
        make_line_status_change("A_1", 9, "4"),
    )
    assert collect_sorted_rows(job("line_status_history").drop("sub_order_id")) == [
        (1, "1", at(0), at(3), "4", 3),
        (2, "4", at(3), at(3), "deleted", 0),
        (3, "4", at(9), None, None, None),
    ]


def test_each_change_is_validated_against_previous_change(source, job):
    source.headers(
        opening("A", 0, remark=None),
        opening("A", 0, remark=None),
        make_change(
            "UPDATE",
            1,
            {"remark": None, "missing": None, "pay_time": "", "shop_id": 9},
            order_id="A",
            x="",
            y="1",
        ),
        make_change("UPDATE", 2, {"y": "2", "x": None, "z": ""}, order_id="A"),
        opening("A", 3),
        make_change("DELETE", 4, order_id="A"),
        make_header_payment("A", 5),
    )
    assert collect_sorted_rows(
        job("lost_change_audit"), "record_id", "problem", "differing_fields"
    ) == [
        (4, "old_value_differs", "x,y,z"),
        (5, "second_insert", None),
        (7, "no_insert", None),
    ]


def test_lineage_resolves_roots_and_detects_orphans_and_cycles(source, job):
    parents = {
        "root": "",
        "child": "root",
        "grandchild": "child",
        "orphan": "unknown",
        "own": "own",
        "into": "own",
    }
    source.lines(
        *[
            make_line_payment(sub_order_id, 0, original_sub_order_id=parent_id)
            for sub_order_id, parent_id in parents.items()
        ]
    )
    assert collect_sorted_rows(job("sub_order_lineage")) == [
        ("child", "root", 1, "resolved"),
        ("grandchild", "root", 2, "resolved"),
        ("into", None, None, "loop"),
        ("orphan", "unknown", 1, "dangling"),
        ("own", None, None, "loop"),
    ]


def test_window_join_reports_matches_unmatched_changes_and_recall(source, job):
    source.headers(make_header_payment("A", 1), make_header_payment("B", 0))
    source.lines(
        make_line_payment("A_1", 5),
        make_line_payment("B_1", 1),
        make_line_payment("C_1", 0),
        make_line_payment("C_2", 0),
    )
    assert collect_sorted_rows(
        job("join_sliding_window"), "window_start", "sub_order_id"
    ) == [(at(-2), "B_1"), (at(0), "B_1")]
    assert collect_sorted_rows(job("unmatched_paid_changes").drop("record_id")) == [
        ("header", "A", None, "outside_window", 4),
        ("line", "A", "A_1", "outside_window", 4),
        ("line", "C", "C_1", "no_counterpart", None),
        ("line", "C", "C_2", "no_counterpart", None),
    ]
    larger_window_rows = [
        (window_seconds, 4, 2, 2, 0.5) for window_seconds in (10, 30, 60, 300, 1800)
    ]
    assert collect_sorted_rows(job("window_size_recall")) == [
        (5, 4, 1, 1, 0.25),
        *larger_window_rows,
    ]


def test_payment_lateness_is_classified_by_last_window_end(source, job):
    source.headers(
        opening("no payment", 9999),
        *[
            make_header_payment("A", second)
            for second in (2000, 2000, 1996, 1995, 196, 195)
        ],
    )
    assert collect_sorted_rows(
        job("late_change_audit"), "behind_seconds", "verdict"
    ) == [
        (4, "in_time"),
        (5, "late"),
        (1804, "late"),
        (1805, "dropped"),
    ]
