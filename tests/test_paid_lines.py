"""Tests for the paid-line jobs against hand-computed results."""

import json
import logging
import re
import time
from decimal import Decimal

import pytest

from tests.compare import (
    assert_matches_spec,
    read_state_sub_order_ids,
    collect_sorted_rows,
)
from tests.made_up import (
    at,
    make_change,
    make_header_payment,
    make_line_payment,
    opening,
    make_sale,
    timestamp_string_at,
)
from tillstream import Settings, read_table
from tillstream.plans.hourly_sales import orders_to_hourly_sales
from tillstream.plans.join_audits import window_join_pairs
from tillstream.plans.paid_lines import (
    paid_line_changes,
    paid_lines_backfill,
    paid_lines_recovered,
    paid_lines_repair_defaults,
    paid_order_changes,
)
from tillstream.sources.sales import MESSAGE_FIELDS
from tillstream.sources.tables import CHANGE_FEEDS
from tillstream.streaming.lookups import lookup_merge_stream
from tillstream.streaming.paid_lines import paid_lines_from_commits, paid_lines_stream


def ids(df, column="sub_order_id") -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def add_payment(source, sub_order_id: str, second: int, **line_fields) -> None:
    source.headers(make_header_payment(sub_order_id.partition("_")[0], second))
    source.lines(make_line_payment(sub_order_id, second, **line_fields))


@pytest.fixture
def resume(spark, source, output):
    """Return a function that runs the stream on data added since its last run."""
    return lambda **settings: paid_lines_stream(
        spark, source.path, output, Settings(**settings)
    )


def test_paid_order_changes_selects_only_payment_events(spark, source):
    source.headers(
        make_header_payment("filled in", 0),
        make_header_payment("new value ignored", 0, pay_time=""),
        opening("inserted paid", 0, pay_time="soon"),
        opening("inserted unpaid", 0),
        opening("inserted null", 0, pay_time=None),
        make_change(
            "UPDATE", 0, {"pay_time": None}, order_id="was null", pay_time="now"
        ),
        make_change(
            "UPDATE", 0, {"pay_time": "then"}, order_id="corrected", pay_time="now"
        ),
        make_change("UPDATE", 0, order_id="no old values", pay_time="now"),
        make_change("DELETE", 0, {"pay_time": ""}, order_id="deleted", pay_time="now"),
    )
    payments_df = paid_order_changes(spark, source.path)
    assert ids(payments_df, "order_id") == [
        "filled in",
        "inserted paid",
        "new value ignored",
    ]


def test_paid_line_changes_selects_only_payment_events(spark, source):
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("A_2", 0, sub_order_status=4, original_sub_order_id=None)
        | {"updata": {"sub_order_status": None}},
        json.dumps(make_line_payment("A_3", 0), indent=1),
        json.dumps(make_line_payment("A_4", 0))
        .replace("_status", "\\u005fstatus")
        .replace('"4"', '"\\u0034"'),
        {
            "updata": {"sub_order_status": "4"},
            "tp": "UPDATE",
            "data": make_line_payment("A_5", 0)["data"],
        },
        make_line_payment("A_shipped", 0, sub_order_status="5")
        | {"updata": {"sub_order_status": "4"}},
        make_line_payment("A_split", 0, original_sub_order_id="A_1"),
        make_line_payment("A_other", 0, sub_order_status="40"),
        make_line_payment("A_untouched", 0) | {"updata": {}},
        make_line_payment("A_inserted", 0) | {"tp": "INSERT"},
    )
    assert ids(paid_line_changes(spark, source.path)) == [
        "A_1",
        "A_2",
        "A_3",
        "A_4",
        "A_5",
    ]


def test_four_second_gap_joins_only_when_starting_on_even_second(spark, source):
    source.headers(make_header_payment("even", 0), make_header_payment("odd", 1))
    source.lines(*[make_line_payment("even_1", gap) for gap in range(6)])
    source.lines(*[make_line_payment("odd_1", 1 + gap) for gap in range(6)])
    assert collect_sorted_rows(
        window_join_pairs(spark, source.path),
        "order_id",
        "gap_seconds",
        "shared_windows",
    ) == [
        *[
            ("even", gap, shared_windows)
            for gap, shared_windows in enumerate([3, 2, 2, 1, 1])
        ],
        *[
            ("odd", gap, shared_windows)
            for gap, shared_windows in enumerate([2, 2, 1, 1])
        ],
    ]


def test_enrichment_applies_lookups_and_falls_back_to_defaults(spark, source):
    add_payment(source, "A_1", 0)
    add_payment(source, "B_1", 0, item_id=None, barcode="unlisted", total_price="N/A")
    source.lookups(
        {
            "t_detail_expand_orderA_1": "1.50",
            "t_product_detail_newB11": "5",
            "t_item_new11": "91",
            "t_item_bc11": "",
            "bas_dapt_buyer_relation5": "23_Food",
            "bas_dapt_buyer_relation-1": "0_Other_None_X",
        }
    )
    lines_df = paid_lines_backfill(spark, source.path)
    assert collect_sorted_rows(
        lines_df,
        "sub_order_id",
        "deal_price",
        "buyer",
        "dept_id",
        "buyer_group_name",
        "cid1",
        "brand_id",
    ) == [
        ("A_1", Decimal("26.00"), "5", "23", "-1", "91", "-1"),
        ("B_1", Decimal("-2.50"), "-1", "0", "None", "-1", "-1"),
    ]


def test_batch_rerun_overwrites_output_tables(spark, source, output):
    add_payment(source, "A_1", 0)
    add_payment(source, "B_1", 0, buy_count="two")
    source.lines("heartbeat")
    for _ in range(2):
        hourly_sales_df = orders_to_hourly_sales(spark, source.path, output)
    assert collect_sorted_rows(hourly_sales_df) == [("2024030810", 1, Decimal(30), 2)]
    lines_df = read_table(spark, f"{output}/paid_lines")
    assert (lines_df.columns, ids(lines_df)) == (list(MESSAGE_FIELDS), ["A_1", "B_1"])
    assert collect_sorted_rows(
        read_table(spark, f"{output}/quarantine"), "reason", "payload"
    ) == [("not_json_object", "heartbeat")]
    assert ids(read_table(spark, f"{output}/unusable_paid_lines"), "reason") == [
        "bad_buy_count"
    ]


@pytest.mark.parametrize("job", [paid_lines_backfill, paid_lines_stream])
def test_duplicate_payments_do_not_cause_join_explosion(spark, source, job):
    source.headers(*[make_header_payment("A", 0)] * 40_000)
    source.lines(*[make_line_payment("A_1", 1)] * 40_000)
    assert ids(job(spark, source.path)) == ["A_1"]


def test_stream_writes_compact_json_and_quarantines_malformed_records(
    spark, source, output, resume
):
    add_payment(source, "A_1", 0)
    source.headers("[]")
    resume()
    [message] = ids(spark.read.text(f"{output}/paid_line_messages"), "value")
    fields = json.loads(message)
    assert message == json.dumps(fields, separators=(",", ":"))
    assert list(fields) == list(MESSAGE_FIELDS) and len(fields) == 25
    assert (fields["buy_count"], fields["deal_price"], fields["shop_type"]) == (
        "2",
        "27.50",
        None,
    )
    assert ids(spark.read.parquet(f"{output}/changes_quarantine"), "payload") == ["[]"]


def test_stream_restores_join_and_deduplication_state_on_resume(source, resume):
    add_payment(source, "first_1", 0)
    source.headers(make_header_payment("waiting", -1800))
    assert ids(resume()) == ["first_1"]

    source.lookups({"t_item_new11": "91"})
    source.lines(make_line_payment("waiting_1", -1799))
    add_payment(source, "first_1", 600)
    add_payment(source, "late_1", -28 * 60)
    add_payment(source, "too late_1", -150 * 60)
    assert collect_sorted_rows(resume(), "sub_order_id", "cid1") == [
        ("first_1", "-1"),
        ("late_1", "91"),
        ("waiting_1", "91"),
    ]


def test_payments_dropped_by_watermark_are_logged(source, resume, caplog):
    caplog.set_level(logging.WARNING, "tillstream")
    add_payment(source, "A_1", 30)
    resume()
    assert not caplog.messages
    source.lines(make_line_payment("B_1", -3600), make_line_payment("B_2", -3600))
    resume()
    assert caplog.messages == [
        "stage join, delivery 2: the watermark dropped 2 late rows"
    ]


def test_stream_uses_lookup_corrections_merged_since_last_micro_batch(
    spark, source, tmp_path, resume
):
    source.lookups({"t_item_new11": "91"})
    corrections = {
        "A_1": [],
        "B_1": [{"op": "set", "lookup_value": "92"}],
        "C_1": [{"op": "del"}],
    }
    for change_id, (sub_order_id, rows) in enumerate(corrections.items()):
        base_fields = {
            "change_id": change_id,
            "changed_at": at(change_id),
            "lookup_key": "t_item_new11",
        }
        source.add("lookup_changes", [base_fields | row for row in rows])
        lookup_merge_stream(spark, source.path, f"{tmp_path}/lookups")
        add_payment(source, sub_order_id, 0)
        lines_df = resume(lookup_table=f"{tmp_path}/lookups/live_lookups")
    assert collect_sorted_rows(lines_df, "sub_order_id", "cid1") == [
        ("A_1", "91"),
        ("B_1", "92"),
        ("C_1", "-1"),
    ]


def test_join_evicts_state_older_than_watermark(spark, source, output, resume):
    add_payment(source, "old_1", 30)
    add_payment(source, "new_1", 1900)
    resume()
    for side in ("left", "right"):
        state_df = spark.read.load(
            f"{output}/checkpoints/join", "statestore", joinSide=side
        )
        assert set(ids(state_df, "value.order_id")) == {"new"}


def test_backlog_is_fully_joined_and_only_boundary_rows_enter_state(
    spark, source, output, resume
):
    for start, end in ((0, 3000), (3000, 6000)):
        source.headers(
            *[make_header_payment(f"o{second}", second) for second in range(start, end)]
        )
        gaps = [(second, gap) for second in range(start, end) for gap in (-5, -4, 0, 4)]
        source.lines(
            *[
                make_line_payment(f"o{second + gap}_{gap}", second)
                for second, gap in gaps
            ]
        )
        assert_matches_spec(resume(), source, "paid_lines_stream")
    for batch_id, interior_order_id, boundary_order_id in (
        (0, "o600", "o1200"),
        (2, "o3600", "o4200"),
    ):
        state_df = spark.read.load(
            f"{output}/checkpoints/join",
            "statestore",
            joinSide="left",
            batchId=batch_id,
        )
        assert {interior_order_id, boundary_order_id} & set(
            ids(state_df, "value.order_id")
        ) == {boundary_order_id}


def test_backlog_is_not_rescanned_by_steps_that_need_few_rows(
    source, resume, scanned_for, written_plans, caplog
):
    seconds = [*range(40), 9000]
    source.headers(
        *[make_header_payment(f"A{second}", second) for second in seconds], "heartbeat"
    )
    source.lines(*[make_line_payment(f"A{second}_1", second) for second in seconds])
    with caplog.at_level(logging.INFO, "tillstream.streaming.runner"):
        assert resume().count() == 41
    assert scanned_for["changes_quarantine"] == 1
    [progress_plan] = [plan for plan in written_plans if "max(after" in plan]
    assert "FileScan" not in progress_plan
    # The 40 finalized pairs are read once; the two pending payments at most once by each of the three branches.
    assert (
        int(re.search(r"stage join, delivery 0: read (\d+) rows", caplog.text)[1]) <= 46
    )


@pytest.mark.parametrize(("stop_second", "run_no"), [(0, 2), (99, 1)])
def test_restart_simulation_with_empty_run_scans_messages_once(
    source, job, written_plans, stop_second, run_no
):
    source.headers(
        *[make_header_payment("A", 0)] * 2, make_header_payment(None, 0), None, ""
    )
    source.lines(
        *[make_line_payment("A_1", 0)] * 2, make_line_payment("", 0, order_id="A")
    )
    lines_df = job("paid_lines_restart", stop_at=timestamp_string_at(stop_second))
    assert collect_sorted_rows(lines_df, "sub_order_id", "run_no") == [("A_1", run_no)]
    assert written_plans[-1].count("FileScan text") == 1


def test_stream_handles_first_micro_batch_with_only_malformed_records(source, resume):
    source.lines("heartbeat")
    assert ids(resume()) == []
    add_payment(source, "A_1", 0)
    add_payment(source, "B_1", 9000)
    assert ids(resume()) == ["A_1", "B_1"]


def test_restart_simulation_splits_staged_input_into_files_for_parallelism(
    spark, source, output, job
):
    source.headers(*[(0, "heartbeat")] * 60_000)
    job("paid_lines_restart", output=output)
    rows_per_file_df = (
        spark.read.parquet(f"{output}/inbox/order_header_feed.parquet")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert ids(rows_per_file_df, "count") == [10_000, 50_000]


def test_stream_rejects_changed_join_salts_on_resume(resume):
    resume()
    resume(lateness_seconds=60)
    with pytest.raises(ValueError, match="join_salts"):
        resume(join_salts=16)


def test_unreadable_lookups_fail_micro_batch_without_data_loss(source, resume):
    add_payment(source, "A_1", 10, store_code="first delivery")
    lookup_path = source.folder / "lookup_entries.parquet"
    offline_path = lookup_path.rename(source.folder / "offline")
    with pytest.raises(Exception, match="lookup_entries"):
        resume()
    offline_path.rename(lookup_path)
    add_payment(source, "A_1", 0, store_code="second delivery")
    assert ids(resume(), "store_code") == ["first delivery"]


def test_sub_order_is_republished_once_deduplication_ttl_expires(
    spark, source, output, resume
):
    add_payment(source, "A_1", 0)
    add_payment(source, "B_1", 0)
    resume(memory_seconds=2)
    time.sleep(3)
    add_payment(source, "A_1", 0)
    assert ids(resume(memory_seconds=2)) == ["A_1", "A_1", "B_1"]
    assert read_state_sub_order_ids(spark, f"{output}/checkpoints/publish") == ["A_1"]


def test_dropped_duplicate_does_not_extend_deduplication_ttl(source, resume):
    add_payment(source, "A_1", 0)
    resume()
    published_at = time.monotonic()
    add_payment(source, "A_1", 0)
    assert ids(resume()) == ["A_1"]
    add_payment(source, "A_1", 0)
    resume(stages=("changes", "join"))
    assert ids(
        resume(stages=("publish",), memory_seconds=int(time.monotonic() - published_at))
    ) == ["A_1", "A_1"]


def test_checkpoint_takes_precedence_over_later_offset_commits(spark, source, output):
    def commit_offsets(commit_no: int, offset: int) -> None:
        base_fields = {
            "group_name": "order_join",
            "partition_no": 0,
            "next_offset": offset,
            "committed_at": at(commit_no),
        }
        rows = [
            {"commit_id": 2 * commit_no + n, "topic": topic, **base_fields}
            for n, topic in enumerate(CHANGE_FEEDS)
        ]
        source.add("consumer_commits", rows)

    add_payment(source, "A_1", 0)
    add_payment(source, "B_1", 0)
    commit_offsets(1, offset=2)
    assert ids(paid_lines_from_commits(spark, source.path, output)) == ["B_1"]
    add_payment(source, "C_1", 0)
    commit_offsets(2, offset=99)
    assert ids(paid_lines_from_commits(spark, source.path, output)) == ["B_1", "C_1"]


def test_starting_at_latest_offsets_skips_backlog(source, resume):
    add_payment(source, "A_1", 0)
    assert ids(resume(start="latest")) == []
    add_payment(source, "B_1", 0)
    assert ids(resume(start="latest")) == ["B_1"]


def test_unmatched_line_is_recovered_with_nearest_header(spark, source):
    source.headers(
        make_header_payment("A", 0, shop_id="earlier"),
        make_header_payment("A", 100, shop_id="later"),
    )
    source.lines(
        make_line_payment("A_joined", 2),
        make_line_payment("A_midway", 50),
        make_line_payment("A_past midway", 51),
        make_line_payment("A_joined later", 20),
        make_line_payment("A_joined later", 100),
        make_line_payment("B_no header", 0),
    )
    assert collect_sorted_rows(
        paid_lines_recovered(spark, source.path),
        "sub_order_id",
        "shop_id",
        "gap_seconds",
    ) == [
        ("A_midway", "earlier", 50),
        ("A_past midway", "later", -49),
    ]


def test_repairs_are_written_as_complete_messages(spark, source, output):
    source.sales(make_sale("A_1", 0, cid1="-1"), make_sale("B_1", 0, cid1="7"))
    source.lookups({"t_item_new11": "91"})
    paid_lines_repair_defaults(spark, source.path, output)
    [fields] = map(json.loads, ids(read_table(spark, f"{output}/corrections"), "value"))
    assert (list(fields), fields["sub_order_id"], fields["cid1"]) == (
        list(MESSAGE_FIELDS),
        "A_1",
        "91",
    )
