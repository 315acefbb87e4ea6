"""Tests for lookup entries and their corrections against hand-computed results."""

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import at, make_header_payment, make_line_payment
from tillstream import read_table


def add_lookup_corrections(source, *changes: tuple[int, str, str, str | None]) -> None:
    rows = [
        {
            "change_id": change_id,
            "changed_at": at(second),
            "op": op,
            "lookup_key": key,
            "lookup_value": value,
        }
        for change_id, (second, op, key, value) in enumerate(changes)
    ]
    source.add("lookup_changes", rows + rows[:1])


def test_each_dimension_is_written_as_typed_table(spark, source, output, job):
    source.lookups(
        {
            "t_detail_expand_orderA": "bad",
            "t_product_detail_new": "",
            "bas_dapt_buyer_relation5": "1__g_more",
            "t_item_new1": "91",
            "t_item_bc1": "b",
            "T_ITEM_BC2": "x",
            "item_name_cache1": "Tea",
        }
    )
    assert collect_sorted_rows(
        job("lookup_dimensions", output=output).drop("raw_value")
    ) == [
        ("adjustment", "A", 0, None, None, None),
        ("brand", "1", None, "b", None, None),
        ("buyer", "", None, "-1", None, None),
        ("category", "1", None, "91", None, None),
        ("department", "5", None, "1", "-1", "g"),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{output}/brand"), "lookup_id", "code"
    ) == [("1", "b")]


def test_merge_is_idempotent_and_atomic(spark, source, output, job):
    source.lookups({"kept": "1", "deleted": "1", "emptied": "1"})
    add_lookup_corrections(
        source,
        (2, "set", "emptied", None),
        (1, "set", "emptied", "2"),
        (0, "del", "deleted", None),
    )
    expected = [("emptied", None, at(2)), ("kept", "1", None)]
    for _ in range(2):
        assert collect_sorted_rows(job("lookup_merge", output=output)) == expected
    (source.folder / "lookup_changes.parquet" / "broken.parquet").write_text(
        "deliberately corrupted for this test"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        job("lookup_merge", output=output)
    assert (
        collect_sorted_rows(read_table(spark, f"{output}/lookup_entries")) == expected
    )


def test_history_adds_version_only_when_value_changes(spark, source, output, job):
    source.lookups({"k": "a"})
    add_lookup_corrections(
        source,
        (1, "set", "k", "a"),
        (2, "set", "k", "overruled"),
        (2, "set", "k", None),
        (3, "set", "k", None),
        (4, "del", "k", None),
        (5, "set", "k", ""),
        (6, "SET", "k", "ignored"),
    )
    job("lookup_history", output=output)
    assert collect_sorted_rows(
        read_table(spark, f"{output}/lookup_history").drop("lookup_key")
    ) == [
        (1, None, at(2), "a"),
        (2, at(2), at(4), None),
        (3, at(5), None, ""),
    ]


def test_line_is_enriched_as_of_later_of_header_and_line_arrival(
    spark, source, output, job
):
    source.headers((10, make_header_payment("A", 0)))
    source.lines((5, make_line_payment("A_1", 0)), (11, make_line_payment("A_2", 0)))
    source.lookups({"t_item_new11": "91", "t_item_bc11": "b"})
    add_lookup_corrections(
        source, (10, "set", "t_item_new11", "92"), (11, "del", "t_item_bc11", None)
    )
    assert collect_sorted_rows(
        job("paid_lines_live_lookups", output=output),
        "looked_up_at",
        "cid1",
        "brand_id",
    ) == [
        (at(10), "92", "b"),
        (at(11), "92", "-1"),
    ]
    assert read_table(spark, f"{output}/paid_lines").count() == 2


def test_misses_are_counted_once_per_sub_order_and_dimension(source, job):
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("A_1", 1),
        make_line_payment("A_2", 0, item_id=None, total_price=""),
    )
    source.lookups(
        {"t_item_new11": "", "t_item_bc11": "b", "bas_dapt_buyer_relation-1": "too few"}
    )
    assert collect_sorted_rows(job("lookup_miss_report")) == [
        ("brand", "", 1, 0),
        ("buyer", "B11", 2, 30),
        ("category", "", 1, 0),
        ("category", "11", 1, 30),
    ]


def test_trace_reports_lookup_key_raw_value_and_result(source, job):
    source.headers(make_header_payment("A", 0))
    source.lines(make_line_payment("A_1", 0))
    source.lookups(
        {
            "t_detail_expand_orderA_1": "1.5",
            "bas_dapt_buyer_relation-1": "0_Other",
            "t_item_bc11": "",
        }
    )
    assert collect_sorted_rows(
        job("paid_line_lookup_trace"), "lookup_key", "lookup_value", "result"
    ) == [
        ("bas_dapt_buyer_relation-1", "0_Other", "0_Other_-1"),
        ("t_detail_expand_orderA_1", "1.5", "1.50"),
        ("t_item_bc11", "", "-1"),
        ("t_item_new11", None, "-1"),
        ("t_product_detail_newB11", None, "-1"),
    ]


def test_funnel_classifies_paid_lines_by_first_failed_check(source, job):
    source.headers(
        make_header_payment("A", 0), make_header_payment("B", 0, pay_time="soon")
    )
    source.lines(
        make_line_payment("A_1", 0),
        make_line_payment("A_2", 0, buy_count=""),
        make_line_payment("A_3", 0, item_id="12"),
        make_line_payment("B_1", 0, buy_count=""),
        make_line_payment("C_1", 0),
        make_line_payment("C_1", 0),
    )
    source.lookups({"t_item_new12": "293"})
    outcomes = (
        "bad_buy_count",
        "bad_pay_time",
        "counted",
        "no_header_in_window",
        "out_of_scope",
    )
    assert collect_sorted_rows(job("paid_line_funnel").drop("paid_date")) == [
        (outcome, 1, 30) for outcome in outcomes
    ]
