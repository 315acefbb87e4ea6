"""Tests for streaming jobs across multiple batches, restarts and failures."""

import json
import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import (
    assert_matches_spec,
    read_state_sub_order_ids,
    collect_sorted_rows,
)
from tests.made_up import (
    HOUR,
    at,
    make_change,
    make_command,
    make_header_payment,
    make_line_payment,
    make_line_status_change,
    opening,
    make_sale,
    timestamp_string_at,
)
from tillstream import Settings, read_table
from tillstream.jobs import JOBS
from tillstream.sources.tables import FEEDS
from tillstream.streaming import runner
from tillstream.streaming.handover import StageQueue


@pytest.fixture
def resume(spark, source, output):
    return lambda name: JOBS[name](spark, source.path, output)


@pytest.fixture
def resume_with_crashes(resume, monkeypatch):
    """Like ``resume``, but each stage crashes once, after writing its second batch and before checkpointing it."""
    original_deliver = runner._deliver
    write_counts = Counter()

    def deliver_with_crash(stage, batch_df, batch_id):
        def write_then_crash(*args):
            stage.deliver(*args)
            write_counts[stage.name] += 1
            if write_counts[stage.name] == 2:
                raise OSError("lost power")

        original_deliver(replace(stage, deliver=write_then_crash), batch_df, batch_id)

    def run_with_retries(name):
        while True:
            try:
                return resume(name)
            except StreamingQueryException as error:
                if "lost power" not in str(error):
                    raise

    monkeypatch.setattr(runner, "_deliver", deliver_with_crash)
    yield run_with_retries
    assert min(write_counts.values()) > 2


def deliveries(seed: int) -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into three batches in arrival order, with lookup changes in arbitrary order.

    The last command of each batch is replayed at the start of the next.
    """
    tables = awkward.generate_tables(seed)
    commands = sorted(
        tables["store_commands"], key=lambda row: (row["issued_at"], row["seq"])
    )
    batch_size = len(commands) // 3 + 1
    boundaries = [at(-1), at(5), at(72 * HOUR + 5), at(999 * HOUR)]
    batches = [
        {
            feed: [
                row
                for row in tables[feed]
                if boundaries[n] <= row["arrived_at"] < boundaries[n + 1]
            ]
            for feed in FEEDS
        }
        | {
            "store_commands": commands[
                max(n * batch_size - 1, 0) : (n + 1) * batch_size
            ]
        }
        | {"lookup_changes": tables["lookup_changes"][n::3]}
        for n in range(3)
    ]
    return [tables | batches[0], *batches[1:]]


@pytest.mark.parametrize(
    "name",
    [
        "hourly_sales_stream",
        "buyer_hourly_sales_stream",
        "hourly_top_items_stream",
        "change_log_landing_stream",
        "order_lines_mirror_stream",
        "lookup_merge_stream",
        "whole_orders_stream",
        "sub_order_dedup_stream",
        "hourly_net_sales_stream",
        "keyed_counter_stream",
        "keyed_leaderboard_stream",
        "keyed_live_sets_stream",
    ],
)
def test_result_is_independent_of_batch_boundaries_and_crashes(
    source, resume_with_crashes, name
):
    for tables in deliveries(seed=5):
        for table, rows in tables.items():
            source.add(table, rows)
        assert_matches_spec(resume_with_crashes(name), source, name)


def test_main_jobs_process_lines_exactly_once_despite_crashes(
    source, resume_with_crashes
):
    for count, order_id in enumerate("ABC", start=1):
        source.headers(make_header_payment(order_id, 0))
        source.lines(make_line_payment(f"{order_id}_1", 0), make_line_payment("A_1", 1))
        assert collect_sorted_rows(
            resume_with_crashes("orders_to_hourly_sales_stream")
        ) == [("2024030810", count, Decimal(30 * count), 2 * count)]


def test_failed_upsert_fails_hourly_stream(source, output, resume):
    source.sales(make_sale("A_1", 0))
    Path(output).mkdir()
    Path(output, "hourly_sales").write_text("a file where the table should be")
    with pytest.raises(Exception, match="hourly_sales"):
        resume("hourly_sales_stream")


def test_closed_hour_is_published_once_and_evicted_from_state(
    spark, source, output, resume
):
    source.sales(make_sale("A_1", 0), make_sale("B_1", 1.5 * HOUR - 1))
    assert collect_sorted_rows(resume("hourly_sales_closed_stream")) == []
    source.sales(make_sale("A_2", 1), make_sale("B_2", 1.5 * HOUR))
    assert collect_sorted_rows(resume("hourly_sales_closed_stream")) == [
        ("2024030810", 1, Decimal(20), 2)
    ]
    source.sales(make_sale("too late_1", 2), make_sale("C_1", 9 * HOUR))
    closed_hours_df = resume("hourly_sales_closed_stream")
    assert collect_sorted_rows(closed_hours_df, "pay_hour", "total_sale") == [
        ("2024030810", 20),
        ("2024030811", 20),
    ]
    state_dfs = [
        spark.read.load(
            f"{output}/checkpoints/closed_hours", "statestore", operatorId=n
        )
        for n in (0, 1)
    ]
    assert [
        row
        for state_df in state_dfs
        for row in collect_sorted_rows(state_df, "key.pay_hour")
    ] == [("2024030819",)]


def test_refund_and_out_of_order_payment_update_net_sales(source, resume):
    paid_amount = Decimal("27.50")
    source.lines(make_line_payment("A_1", HOUR))
    assert collect_sorted_rows(resume("hourly_net_sales_stream")) == [
        (at(HOUR), 1, 0, 0, paid_amount)
    ]
    source.lines(make_line_status_change("A_1", 99 * HOUR, "7"))
    assert collect_sorted_rows(resume("hourly_net_sales_stream")) == [
        (at(HOUR), 1, 1, paid_amount, 0)
    ]
    source.lines(make_line_payment("A_1", 0))
    assert collect_sorted_rows(resume("hourly_net_sales_stream")) == [
        (at(0), 1, 1, paid_amount, 0)
    ]


def test_sketches_persist_across_restart(source, resume):
    source.sales(make_sale("A_1", 0, consumer_id=""), make_sale("B_1", 0))
    assert collect_sorted_rows(resume("hourly_orders_approx_stream")) == [
        ("2024030810", 20, 2, 0)
    ]
    source.sales(
        make_sale("A_2", 0, consumer_id="7"), make_sale("C_1", 0, consumer_id="7")
    )
    assert collect_sorted_rows(resume("hourly_orders_approx_stream")) == [
        ("2024030810", 40, 3, 1)
    ]


def test_payment_rates_allow_30_minutes_of_lateness(source, resume):
    source.lines(
        make_line_payment("A_1", 0, item_id="late"),
        make_line_payment("B_1", 1800, item_id="newest"),
    )
    resume("payment_rate_sliding_stream")
    source.lines(
        make_line_payment("C_1", 0, item_id="late"),
        make_line_payment("D_1", -10, item_id="too late"),
    )
    rates_df = resume("payment_rate_sliding_stream")
    assert (
        collect_sorted_rows(rates_df, "item_id", "payments")
        == [("late", 2)] * 3 + [("newest", 1)] * 3
    )


def test_window_panes_join_payments_across_restart(source, resume):
    source.headers(make_header_payment("A", 0))
    assert collect_sorted_rows(resume("window_join_panes_stream")) == []
    source.lines(make_line_payment("A_1", 1))
    for _ in range(2):
        assert collect_sorted_rows(
            resume("window_join_panes_stream"), "window_start"
        ) == [(at(-2),), (at(0),)]


def test_unmatched_line_is_reported_only_after_allowed_lateness(source, resume):
    source.lines(
        make_line_payment("lost_1", 0),
        make_line_payment("slow_1", 0),
        make_line_payment("now_1", 1700),
    )
    source.headers(make_header_payment("now", 1700))
    assert collect_sorted_rows(resume("unmatched_paid_lines_stream")) == []
    source.headers(make_header_payment("slow", 1), make_header_payment("later", 1830))
    source.lines(make_line_payment("later_1", 1830))
    assert collect_sorted_rows(
        resume("unmatched_paid_lines_stream"), "sub_order_id"
    ) == [("lost_1",)]


def test_unpaid_order_is_reported_once_after_timeout_and_allowed_lateness(
    source, resume
):
    source.headers(
        *[opening(order_id, 0) for order_id in ("never", "slow news", "paid late")],
        opening("young", 3500),
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == []
    source.headers(
        make_header_payment("slow news", 1800),
        make_header_payment("paid late", 1801),
        opening("never", 3000),
        make_header_payment("young", 3700),
    )
    expected = [("never", "9", at(0)), ("paid late", "9", at(0))]
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == expected
    source.headers(
        opening("never", 0), opening("young", 3500), opening("tomorrow", 24 * HOUR)
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == expected


def test_order_reinserted_days_later_raises_no_new_alert(source, resume):
    source.headers(
        opening("paid", 0),
        make_header_payment("paid", 10),
        opening("never", 0),
        make_header_payment("X", 2 * HOUR),
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == [
        ("never", "9", at(0))
    ]
    source.headers(
        opening("paid", 80 * HOUR),
        opening("never", 80 * HOUR),
        make_header_payment("X", 90 * HOUR),
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == [
        ("never", "9", at(0))
    ]


def test_timeout_uses_earliest_insert_regardless_of_arrival_order(source, resume):
    source.headers(
        opening("paid", 100),
        opening("too slow", 100),
        make_header_payment("too slow", 1890),
    )
    resume("unpaid_order_timeouts_stream")
    source.headers(
        opening("paid", 50),
        opening("too slow", 50),
        make_header_payment("paid", 1000),
        opening("X", 2 * HOUR),
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == [
        ("too slow", "9", at(50))
    ]


def test_handles_pre_epoch_timestamps(source, resume):
    pre_epoch_offset = -60 * 365 * 24 * HOUR
    source.headers(
        opening("A", pre_epoch_offset),
        make_header_payment("A", pre_epoch_offset + 24 * HOUR),
    )
    assert collect_sorted_rows(resume("unpaid_order_timeouts_stream")) == [
        ("A", "9", at(pre_epoch_offset))
    ]


def test_window_fires_on_close_and_refires_in_full_for_late_payment(
    spark, source, output, resume
):
    def run_and_collect_firings(*lines, latest_header_seconds: int) -> list[tuple]:
        source.headers(
            make_header_payment("A", 0),
            make_header_payment("other", latest_header_seconds),
        )
        source.lines(*lines, make_line_payment("X_1", 4000))
        resume("window_refire_stream")
        firings_df = spark.read.schema(
            "firing_no long, cause string, sub_order_id string"
        ).parquet(f"{output}/firings")
        return collect_sorted_rows(firings_df.drop("delivery"))

    assert (
        run_and_collect_firings(make_line_payment("A_1", 4), latest_header_seconds=4)
        == []
    )
    assert run_and_collect_firings(latest_header_seconds=1804) == [
        (0, "on_time", "A_1")
    ]
    expected = [(0, "on_time", "A_1"), (1, "late", "A_1"), (1, "late", "A_2")]
    assert (
        run_and_collect_firings(
            make_line_payment("A_2", 4),
            make_line_payment("A_1", 4),
            latest_header_seconds=1805,
        )
        == expected
    )
    assert (
        run_and_collect_firings(
            make_line_payment("A_dropped", 4), latest_header_seconds=1805
        )
        == expected
    )
    state_df = spark.read.load(
        f"{output}/checkpoints/firings", "statestore", stateVarName="late_firings"
    )
    assert state_df.where(
        f"key.start <= {at(0).replace(tzinfo=UTC).timestamp()}"
    ).isEmpty()


def test_windows_share_state_but_fire_independently(spark, source, output, resume):
    order_ids = [f"order{n}" for n in range(900)]
    source.headers(
        *[make_header_payment(order_id, 2) for order_id in order_ids],
        make_header_payment("clock", 6),
    )
    source.lines(
        *[make_line_payment(f"{order_id}_1", 2) for order_id in order_ids],
        make_line_payment("tick_1", 6),
    )
    columns = ("window_start", "firing_no", "sub_order_id")
    expected = [
        (at(start), 0, f"{order_id}_1") for start in (-2, 0) for order_id in order_ids
    ]
    assert collect_sorted_rows(resume("window_refire_stream"), *columns) == sorted(
        expected
    )
    state_df = spark.read.load(
        f"{output}/checkpoints/firings", "statestore", stateVarName="payments"
    )
    assert state_df.select("key").distinct().count() <= 16

    source.headers(make_header_payment("clock", 7))
    source.lines(
        *[make_line_payment(f"{order_id}_2", 3) for order_id in order_ids[1:]],
        make_line_payment("tick_1", 7),
    )
    expected += [
        (at(0), 1, f"{order_id}_{line_no}")
        for order_id in order_ids[1:]
        for line_no in (1, 2)
    ]
    expected += [
        (at(2), 0, f"{order_id}_{line_no}")
        for order_id in order_ids[1:]
        for line_no in (1, 2)
    ] + [(at(2), 0, "order0_1")]
    assert collect_sorted_rows(resume("window_refire_stream"), *columns) == sorted(
        expected
    )

    source.headers(make_header_payment("clock", 2 * HOUR))
    source.lines(
        make_line_payment("order1_3", 4),
        make_line_payment("order2_2", 3),
        make_line_payment("tick_1", 2 * HOUR),
    )
    expected += [
        (at(start), firing_no, f"order1_{line_no}")
        for start, firing_no in ((0, 2), (2, 1))
        for line_no in (1, 2, 3)
    ]
    assert collect_sorted_rows(resume("window_refire_stream"), *columns) == sorted(
        expected
    )
    state_df = spark.read.load(
        f"{output}/checkpoints/firings", "statestore", stateVarName="payments"
    )
    assert state_df.count() == 2


def test_duplicates_do_not_extend_sub_order_ttl(spark, source, output, resume):
    source.sales(
        (0, make_sale("B_1", 0)),
        *[(hour * HOUR, make_sale("A_1", 0)) for hour in (0, 71, 73, 144)],
    )
    deduplicated_df = resume("sub_order_dedup_stream").where("sub_order_id = 'A_1'")
    assert collect_sorted_rows(deduplicated_df, "pass_no", "arrived_at") == [
        (1, at(0)),
        (2, at(73 * HOUR)),
    ]
    assert read_state_sub_order_ids(spark, f"{output}/checkpoints/passed_sales") == [
        "A_1"
    ]


def test_sub_order_state_expires_exactly_at_ttl_and_is_evicted_by_next_batch(
    spark, source, output, resume
):
    def run_dedup(*arrivals: tuple[float, str]) -> list[tuple]:
        source.sales(
            *[(second, make_sale(sub_order_id, 0)) for second, sub_order_id in arrivals]
        )
        return collect_sorted_rows(
            resume("sub_order_dedup_stream"), "sub_order_id", "pass_no"
        )

    initial_rows = run_dedup((0, "A_1"), (0, "B_1"), (72 * HOUR - 1, "C_1"))
    assert run_dedup((1, "A_1"), (72 * HOUR - 0.5, "A_1")) == initial_rows
    assert run_dedup((72 * HOUR, "A_1"), (80 * HOUR, "C_1")) == sorted(
        [*initial_rows, ("A_1", 2)]
    )
    assert read_state_sub_order_ids(spark, f"{output}/checkpoints/passed_sales") == [
        "A_1",
        "C_1",
    ]


def test_replayed_commands_are_skipped(spark, source, output, resume):
    for _ in range(2):
        source.add(
            "store_commands",
            [{"seq": n, **make_command(n, "incr", amount=10**n)} for n in range(2)],
        )
        assert collect_sorted_rows(resume("keyed_counter_stream"), "total") == [(11,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/skipped_commands"), "seq"
    ) == [(0,), (1,)]


def test_whole_orders_are_published_on_change_and_tombstoned_on_delete(
    spark, source, output, resume
):
    def run_and_read_latest_messages() -> dict[str, list[str] | None]:
        resume("whole_orders_stream")
        messages = collect_sorted_rows(
            spark.read.parquet(str(max(Path(output).glob("order_messages/*")))),
            "key",
            "value",
        )
        return {
            key: value and [line["sub_order_id"] for line in json.loads(value)["lines"]]
            for key, value in messages
        }

    source.lines(make_line_payment("A_2", 0), make_line_payment("A_1", 0), "heartbeat")
    source.headers(opening("B", 0), opening("C", 0), opening("D", 0))
    assert run_and_read_latest_messages() == {"B": [], "C": [], "D": []}
    source.headers(
        opening("A", 999 * HOUR), opening("C", 0), opening("D", -1, shop_id="older")
    )
    assert run_and_read_latest_messages() == {"A": ["A_1", "A_2"]}
    source.lines(make_line_payment("A_1", 1, order_id="B"))
    source.headers(
        make_change("DELETE", 1, order_id="C"),
        make_change("DELETE", 1, order_id="never published"),
    )
    assert run_and_read_latest_messages() == {"A": ["A_2"], "B": ["A_1"], "C": None}
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/order_changes_quarantine"), "payload"
    ) == [("heartbeat",)]


def test_whole_orders_are_aggregated_once_and_quarantine_scans_only_rejects(
    source, resume, scanned_for, written_plans
):
    source.headers(opening("A", 0))
    source.lines(*[make_line_payment(f"A_{n}", 0) for n in range(40)], "heartbeat")
    assert resume("whole_orders_stream").count() == 40
    assert scanned_for["order_changes_quarantine"] == 1
    written_plans.clear()
    source.lines(make_line_payment("A_40", 1))
    assert resume("whole_orders_stream").count() == 41
    assert "".join(written_plans).count("partial_collect_list") == 1


def test_edge_case_changes_publish_only_modified_orders(spark, source, output, resume):
    source.headers(
        *[opening(order_id, 0) for order_id in "AABCDE"], opening(None, 0), None, ""
    )
    source.lines(
        *[make_line_payment(f"{order_id}_1", 0) for order_id in "AABEF"],
        make_line_payment("", 0, order_id="A"),
    )
    resume("whole_orders_stream")
    source.headers(opening("A", 0), make_change("DELETE", 1, order_id="E"))
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("F_1", 1),
        make_change("DELETE", 1, order_id="C", sub_order_id="B_1"),
        *[
            make_change("DELETE", 1, order_id=order_id, sub_order_id=f"{order_id}_1")
            for order_id in "DE"
        ],
    )
    assert_matches_spec(resume("whole_orders_stream"), source, "whole_orders_stream")
    messages = collect_sorted_rows(
        spark.read.parquet(str(max(Path(output).glob("order_messages/*")))),
        "key",
        "value",
    )
    assert [(key, value and json.loads(value)["lines"]) for key, value in messages] == [
        ("B", []),
        ("E", None),
    ]
    assert spark.read.parquet(f"{output}/order_changes_quarantine").count() == 4


def test_counters_persist_across_restart_until_expired_or_deleted(source, resume):
    keys = ("deleted", "idle", "renewed", "restarted")
    source.commands(*[make_command(0, "incr", key, amount=1, ttl=60) for key in keys])
    resume("keyed_counter_stream")
    source.commands(
        make_command(1, "del", "deleted"),
        make_command(60, "incr", "renewed", amount=2, ttl=1),
        make_command(61, "incr", "restarted", amount=2),
    )
    counters_df = resume("keyed_counter_stream")
    assert collect_sorted_rows(counters_df, "store_key", "total", "expires_at") == [
        ("renewed", 3, at(61)),
        ("restarted", 2, None),
    ]


def test_demoted_member_is_replaced_and_deleted_leaderboard_is_removed(source, resume):
    source.commands(
        *[make_command(n, "zadd", "r", f"m{n:02d}", amount=n) for n in range(11)]
    )
    source.commands(make_command(20, "zincr", "s", "x", amount=1))
    assert ("m00",) not in collect_sorted_rows(
        resume("keyed_leaderboard_stream"), "member_key"
    )
    source.commands(
        make_command(30, "zincr", "r", "m10", amount=-99), make_command(31, "del", "s")
    )
    leaderboard_df = resume("keyed_leaderboard_stream")
    assert collect_sorted_rows(leaderboard_df, "place", "member_key") == [
        (10 - n, f"m{n:02d}") for n in reversed(range(10))
    ]


def test_sets_are_evicted_when_expired_or_empty(spark, source, output, resume):
    keys = ("idle", "emptied", "renewed")
    source.commands(
        *[
            make_command(0, "sadd", key, member, ttl=60)
            for key in keys
            for member in "ab"
        ]
    )
    resume("keyed_live_sets_stream")
    source.commands(
        make_command(1, "srem", "emptied", "a"),
        make_command(2, "srem", "emptied", "b"),
        make_command(3, "sadd", "emptied", "c"),
        make_command(60, "sadd", "renewed", "a", ttl=40),
        make_command(100, "del", "other"),
    )
    assert collect_sorted_rows(resume("keyed_live_sets_stream")) == [
        ("emptied", 1, None),
        ("renewed", 2, at(100)),
    ]
    assert collect_sorted_rows(read_table(spark, f"{output}/members")) == [
        ("emptied", "c"),
        ("renewed", "a"),
        ("renewed", "b"),
    ]


def test_main_jobs_can_run_and_resume_independently(spark, source, output):
    def run_stages(*stages: str):
        return collect_sorted_rows(
            JOBS["orders_to_hourly_sales_stream"](
                spark, source.path, output, Settings(stages=stages)
            )
        )

    for order_id in "AB":
        source.headers(make_header_payment(order_id, 0))
        source.lines(make_line_payment(f"{order_id}_1", 0))
        assert run_stages("changes", "join", "publish") == []
    assert (
        run_stages("sales", "hours")
        == run_stages()
        == [("2024030810", 2, Decimal(60), 4)]
    )
    with pytest.raises(ValueError, match="the stages of this job"):
        run_stages("hourz")


def test_run_deletes_its_own_queued_batches_once_consumed(spark, source, output):
    def run_and_list_queued_batches(*stages: str) -> list[str]:
        JOBS["orders_to_hourly_sales_stream"](
            spark, source.path, output, Settings(stages=stages)
        )
        return [
            str(batch_dir.relative_to(output))
            for batch_dir in Path(output).glob("handover/*/*")
        ]

    source.headers(make_header_payment("A", 0))
    source.lines(make_line_payment("A_1", 0))
    assert run_and_list_queued_batches() == []
    source.lines(make_line_payment("A_2", 0))
    queued_batches = run_and_list_queued_batches("changes")
    assert queued_batches == ["handover/payments/delivery=00000001"]
    source.lines(make_line_payment("A_3", 0))
    assert run_and_list_queued_batches() == queued_batches
    assert collect_sorted_rows(
        read_table(spark, f"{output}/hourly_sales"), "total_sale"
    ) == [(90,)]


def test_consumed_batch_is_retained_until_producer_commits(
    spark, source, output, resume, monkeypatch
):
    original_deliver = runner._deliver
    original_note_read = StageQueue.note_read
    batch_read = threading.Event()

    def crash_after_read(stage, batch_df, batch_id):
        original_deliver(stage, batch_df, batch_id)
        if stage.name == "sales":
            assert batch_read.wait(60)
            raise OSError("lost power")

    def signal_read(queue, progress):
        original_note_read(queue, progress)
        batch_read.set()

    source.sales(make_sale("A_1", 0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(runner, "_deliver", crash_after_read)
        patch.setattr(StageQueue, "note_read", signal_read)
        JOBS["hourly_sales_stream"](
            spark, source.path, output, Settings(trigger_seconds=1)
        )
    assert collect_sorted_rows(resume("hourly_sales_stream")) == [
        ("2024030810", 1, Decimal(10), 1)
    ]


def test_main_jobs_keep_running_with_processing_time_trigger(spark, source, output):
    def read_order_count() -> int:
        try:
            return read_table(spark, f"{output}/hourly_sales").first().total_order_num
        except FileNotFoundError:
            return 0

    def wait_for_orders(count: int) -> None:
        deadline = time.monotonic() + 120
        while read_order_count() != count:
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)

    job_args = (spark, source.path, output, Settings(trigger_seconds=1))
    job_thread = threading.Thread(
        target=JOBS["orders_to_hourly_sales_stream"], args=job_args
    )
    job_thread.start()
    try:
        for count, order_id in enumerate("AB", start=1):
            source.headers(make_header_payment(order_id, 0))
            source.lines(make_line_payment(f"{order_id}_1", 0))
            wait_for_orders(count)
    finally:
        spark.streams.active[0].stop()
        job_thread.join(60)
    assert not spark.streams.active


def test_paid_lines_restart_joins_across_runs_without_duplicates(
    spark, source, output, job
):
    source.headers(
        (0, make_header_payment("A", 0)),
        (99, make_header_payment("B", 99)),
        (100, make_header_payment("A", 100)),
        "[]",
    )
    source.lines(
        (0, make_line_payment("A_1", 0)),
        (100, make_line_payment("B_1", 100)),
        (100, make_line_payment("A_1", 100)),
    )
    lines_df = job(
        "paid_lines_restart", output=output, stop_at=timestamp_string_at(100)
    )
    assert collect_sorted_rows(lines_df, "sub_order_id", "run_no", "pay_time") == [
        ("A_1", 1, timestamp_string_at(0)),
        ("B_1", 2, timestamp_string_at(99)),
    ]
    assert spark.read.text(f"{output}/paid_line_messages").count() == 2
    assert spark.read.parquet(f"{output}/changes_quarantine").count() == 1


def test_hourly_sales_restart_overwrites_stored_hours_and_counts_orders_once(
    spark, source, output, job
):
    stored_totals = [
        {"pay_hour": hour, "total_order_num": 9, "item_buy_num": 9}
        for hour in ("2024030809", "2024030810")
    ]
    source.add("stored_hour_totals", stored_totals)
    source.sales(
        (99, make_sale("A_1", 0)),
        (100, make_sale("A_2", 0)),
        (101, make_sale("B_1", 0)),
    )
    hourly_df = job(
        "hourly_sales_restart", output=output, stop_at=timestamp_string_at(100)
    )
    assert collect_sorted_rows(hourly_df.drop("total_sale")) == [
        (1, "2024030809", 9, 9),
        (1, "2024030810", 1, 1),
        (2, "2024030809", 9, 9),
        (2, "2024030810", 2, 3),
    ]
    upserted_df = read_table(spark, f"{output}/hourly_sales").where(
        "create_time IS NOT NULL"
    )
    assert collect_sorted_rows(upserted_df, "pay_hour") == [("2024030810",)]


def test_department_sales_count_distinct_sub_orders_and_orders(source, resume):
    source.sales(
        make_sale("A_1", 0, dept_id="7"),
        make_sale("A_2", 0, deptId="7"),
        make_sale("A_1", 0, dept_id="8"),
        make_sale("A_3", 0),
    )
    assert collect_sorted_rows(
        resume("dept_hourly_sales_stream"), "dept_id", "sub_orders", "total_order_num"
    ) == [
        ("-1", 1, 1),
        ("7", 2, 1),
    ]
