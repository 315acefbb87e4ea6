"""Tests for the raw feed and offset jobs, with hand-computed expected results and synthetic malformed payloads."""

import json
from decimal import Decimal
from pathlib import Path

from tests.compare import collect_sorted_rows
from tests.made_up import DAY, HOUR, at, make_line_payment, opening, make_sale
from tillstream import read_table
from tillstream.sources.sales import MESSAGE_FIELDS
from tillstream.sources.tables import PAID_FEED


def to_json_with_unquoted_numbers(fields: dict, *numbers: str) -> str:
    text = json.dumps(fields)
    for number in numbers:
        text = text.replace(f'"{number}"', number)
    return text


def add_commits(source, *commits: tuple[int, str, int, int]) -> None:
    columns = ("committed_at", "group_name", "partition_no", "next_offset")
    rows = [dict(zip(columns, (at(second), *rest))) for second, *rest in commits]
    source.add(
        "consumer_commits",
        [{"commit_id": n, "topic": PAID_FEED, **row} for n, row in enumerate(rows)],
    )


def test_records_are_rejected_with_first_validation_error(spark, source, output, job):
    source.headers(None, {"tp": "update"}, {"tp": "INSERT", "data": []})
    source.headers(opening("", 0), opening("A", 0, modify_time=""))
    source.lines(
        make_line_payment("A_1", 0, sub_order_id=""), make_line_payment("A_1", 0)
    )
    malformed_payloads = [
        json.dumps(make_sale("A_1", 0)) + suffix
        for suffix in (',"x":1', ',"complete":true} junk')
    ]
    source.sales(
        *malformed_payloads,
        *[
            make_sale("A_1", 0, **{field: "1,5"})
            for field in ("pay_time", "total_price", "buy_count")
        ],
    )
    job("feed_rejects", output=output)
    quarantined_rows = collect_sorted_rows(
        read_table(spark, f"{output}/quarantine"),
        "topic",
        "offset_no",
        "arrived_at",
        "reason",
    )
    assert all(
        arrived_at == at(offset) for _, offset, arrived_at, _ in quarantined_rows
    )
    assert [reason for *_, reason in quarantined_rows] == [
        "empty_payload",
        "bad_tp",
        "no_data",
        "no_order_id",
        "bad_modify_time",
        "no_sub_order_id",
        "not_json_object",
        "not_json_object",
        "bad_pay_time",
        "bad_total_price",
        "bad_buy_count",
    ]


def test_fields_are_profiled_by_section(source, job):
    source.sales('{"a":null}', '{"a":"","data":{"b":1.10}}', '{"a":"1"}', "[]")
    assert collect_sorted_rows(job("feed_field_profile").drop("topic")) == [
        ("data", "b", 1, 0, 0, 1, at(2), at(2)),
        ("top", "a", 3, 1, 1, 0, at(1), at(3)),
        ("top", "data", 1, 0, 0, 1, at(2), at(2)),
    ]


def test_archive_preserves_precision_partitions_by_date_and_is_idempotent(
    spark, source, output, job
):
    prices_by_order = {"1.10": "99999999999999.99", "1.1": "1.0049999999999999"}
    for order_id, price in prices_by_order.items():
        source.sales(
            to_json_with_unquoted_numbers(
                make_sale(f"{order_id}_1", 0, total_price=price), order_id, price
            )
        )
    source.sales(make_sale("old_1", DAY, deptId="7", cid1=293), "heartbeat")
    for _ in range(2):
        archive_df = job("paid_feed_archive", output=output)
    assert collect_sorted_rows(
        archive_df, "order_id", "total_price", "dept_id", "in_scope"
    ) == [
        ("1.1", 1, None, True),
        ("1.10", Decimal("99999999999999.99"), None, True),
        ("old", 10, "7", False),
    ]
    stored_df = read_table(spark, f"{output}/paid_archive")
    assert set(MESSAGE_FIELDS) <= set(stored_df.columns) and stored_df.count() == 3
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "pay_date=2024-03-08",
        "pay_date=2024-03-09",
    }
    assert collect_sorted_rows(
        read_table(spark, f"{output}/quarantine"), "payload"
    ) == [("heartbeat",)]


def test_lines_of_same_order_are_routed_unchanged_to_one_partition(
    spark, source, output, job
):
    payloads = [
        json.dumps(make_sale(sub_order_id, 0), indent=1)
        for sub_order_id in ("hello_1", "hello_2", "polygenelubricants_1")
    ]
    source.sales((9, payloads[0]), *payloads[1:], "")
    assert collect_sorted_rows(
        job("route_by_key_hash", output=output).drop("order_id")
    ) == [
        (1, 99162322, 18, 1),
        (2, 99162322, 18, 0),
        (3, -(2**31), 0, 0),
    ]
    partition_df = spark.read.parquet(f"{output}/routed/*/target_partition=18")
    assert collect_sorted_rows(partition_df, "order_id", "payload") == [
        ("hello", payload) for payload in payloads[:2]
    ]


def test_conflicts_ignore_formatting_and_flag_duplicates_after_three_day_ttl(
    source, job
):
    source.sales(
        (0, make_sale("A_1", 0)),
        (72 * HOUR, make_sale("A_1", 0, total_price="1e1")),
        make_sale("C_1", 0),
    )
    source.sales((2, make_sale("B_1", 0, total_price="11")), (1, make_sale("B_1", 0)))
    assert collect_sorted_rows(job("sub_order_conflicts")) == [
        ("A_1", 2, 1, 1, 10, 10, at(0), at(72 * HOUR), True),
        ("B_1", 2, 2, 5, 10, 11, at(1), at(2), False),
    ]


def test_whitespace_nesting_and_unquoted_numbers_cause_scope_text_mismatches(
    source, job
):
    nested_sale = make_sale("B_1", 0, bus_type="2", gift={"bus_type": "0"})
    source.sales(
        json.dumps(make_sale("A_1", 0)),
        nested_sale,
        make_sale("C_1", 0, cid1=293),
        make_sale("D_1", 0),
    )
    assert collect_sorted_rows(
        job("scope_text_mismatch"), "record_id", "by_text", "by_fields"
    ) == [
        (1, False, True),
        (2, True, False),
        (3, True, False),
    ]


def test_consumer_group_starts_at_last_commit_or_latest_offset(source, job):
    source.sales("a", "b", "c")
    add_commits(source, (0, "g", 0, 3), (0, "g", 0, 2), (0, "h", 9, 1))
    assert collect_sorted_rows(
        job("feed_start_positions").drop("topic", "partition_no")
    ) == [
        ("earliest", 1, 3, at(1)),
        ("group:g", 2, 2, at(2)),
        ("group:h", 4, 0, None),
        ("latest", 4, 0, None),
    ]


def test_consumer_lag_uses_end_offset_at_commit_time(source, job):
    source.sales("a", "b", "c")
    add_commits(source, (0, "g", 0, 1), (2, "g", 0, 9), (3, "g", 0, 2))
    assert collect_sorted_rows(
        job("consumer_group_lag"),
        "commit_id",
        "end_offset",
        "offsets_behind",
        "rewound",
    ) == [
        (0, None, None, False),
        (1, 3, 0, False),
        (2, 4, 2, True),
    ]
