"""Tests for the key-value store jobs against hand-computed results."""

from tests.compare import collect_sorted_rows
from tests.made_up import at, make_command


def test_latest_value_uses_last_write_and_excludes_deleted_keys(source, job):
    source.commands(
        make_command(5, "set", "a", text="late"),
        make_command(1, "set", "a", text="early"),
        make_command(0, "set", "b", text="x"),
        make_command(1, "del", "b"),
        make_command(2, "setnx", "b", text="ignored"),
        make_command(0, "del", "c"),
        make_command(0, "set", "c", text=""),
        make_command(0, "set", "A", text="other"),
        make_command(9, "set", "a"),
        make_command(0, "set", None, text="no key"),
    )
    assert collect_sorted_rows(job("keyed_latest_value")) == [
        ("A", "other", 8, at(0)),
        ("a", "late", 1, at(5)),
        ("c", "", 7, at(0)),
    ]


def test_counter_resets_after_delete_and_deduplicates_commands(source, job):
    source.commands(
        make_command(0, "incr", amount=5),
        make_command(1, "del"),
        make_command(2, "incr", amount=1.5),
        make_command(2, "incr", amount=1.5),
        make_command(4, "incr", amount=-3),
        make_command(5, "incr"),
        make_command(0, "incr", "gone", amount=1),
        make_command(0, "del", "gone"),
    )
    source.add("store_commands", [{"seq": 3, **make_command(2, "incr", amount=1.5)}])
    assert collect_sorted_rows(job("keyed_counter")) == [("k", 0, 3, at(4))]


def test_counter_expires_only_after_deadline_and_ttl_can_be_shortened(source, job):
    writes = [(0, 10), (10, None), (11, 100), (12, 1), (14, None)]
    source.commands(
        *[
            make_command(second, "incr", amount=2**n, ttl=ttl)
            for n, (second, ttl) in enumerate(writes)
        ]
    )
    source.commands(make_command(15, "del"), make_command(16, "incr", amount=32))
    assert collect_sorted_rows(job("keyed_idle_expiry").drop("store_key")) == [
        (1, at(0), at(10), 2, 3, at(10)),
        (3, at(11), at(12), 2, 12, at(13)),
        (5, at(14), at(14), 1, 16, None),
        (7, at(16), at(16), 1, 32, None),
    ]


def test_set_membership_starts_at_first_add_after_last_removal(source, job):
    operations = [
        ("sadd", "old"),
        ("del", None),
        ("sadd", ""),
        ("sadd", ""),
        ("sadd", "a"),
        ("srem", "a"),
        ("sadd", "a"),
    ]
    source.commands(
        *[
            make_command(second, op, member=member)
            for second, (op, member) in enumerate(operations)
        ]
    )
    source.commands(make_command(9, "srem", member="absent"))
    assert collect_sorted_rows(job("keyed_member_set")) == [
        ("k", "", at(2), 2),
        ("k", "a", at(6), 2),
    ]


def test_field_map_keeps_latest_value_and_allows_empty_strings(source, job):
    source.commands(
        make_command(0, "hset", member="old", text="1"),
        make_command(1, "del"),
        make_command(2, "hset", member="", text=""),
        make_command(3, "hset", member="f", text="1"),
        make_command(4, "hset", member="f", text="2"),
        make_command(5, "hset", member="g", text="1"),
        make_command(6, "hdel", member="g"),
    )
    assert collect_sorted_rows(job("keyed_field_map")) == [
        ("k", "", "", at(2), 2),
        ("k", "f", "2", at(4), 2),
    ]


def test_field_counter_sums_increments_since_last_delete(source, job):
    source.commands(
        make_command(0, "hincr", member="f", amount=9),
        make_command(1, "del"),
        make_command(2, "hincr", member="f", amount=1),
        make_command(3, "hincr", member="g", amount=5),
        make_command(4, "hdel", member="g"),
        make_command(5, "hincr", member="g", amount=-0.5),
        make_command(6, "hincr", member="f", amount=-1),
        make_command(7, "hincr", amount=1),
    )
    assert collect_sorted_rows(job("keyed_field_counter")) == [
        ("k", "f", 0, 2),
        ("k", "g", -0.5, 1),
    ]


def test_member_score_is_overwritten_by_zadd_and_incremented_by_zincr(source, job):
    source.commands(
        make_command(0, "zadd", member="old", amount=1),
        make_command(1, "del"),
        make_command(2, "zincr", member="a", amount=5),
        make_command(3, "zadd", member="a", amount=2),
        make_command(4, "zincr", member="a", amount=-2),
        make_command(5, "zincr", member="b", amount=0.25),
    )
    assert collect_sorted_rows(job("keyed_member_score")) == [
        ("k", "a", 0, at(4)),
        ("k", "b", 0.25, at(5)),
    ]


def test_point_reads_see_only_earlier_unconditional_writes(source, job):
    source.commands(
        make_command(0, "get"),
        make_command(0, "set", text=""),
        make_command(0, "get"),
        make_command(1, "hset", member="f", text="1"),
        make_command(2, "hget", member="f"),
        make_command(2, "hget", member="g"),
        make_command(3, "del"),
        make_command(4, "hget", member="f"),
        make_command(5, "setnx", text="x"),
        make_command(6, "get"),
    )
    miss_result = (False, None, None)
    assert collect_sorted_rows(job("keyed_point_reads").drop("store_key", "op")) == [
        (1, *miss_result),
        (3, True, "", 2),
        (5, True, "1", 4),
        (6, *miss_result),
        (8, *miss_result),
        (10, *miss_result),
    ]
