"""Test the full store replay against a dict-based reference that applies commands sequentially."""

import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward import store_commands
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_command
from tillstream import read_table
from tillstream.operators.slicing import MIN_SLICE_ROWS_CONF
from tillstream.operators.store import KEY_TYPE_BY_OP
from tillstream.plans.keyed_store import (
    keyed_conditional_write,
    keyed_store_replay,
    keyed_store_snapshot,
)
from tillstream.session import configured
from tillstream.sources.commands import ARGUMENTS

CENT = Decimal("0.01")


def is_amount(text: str) -> bool:
    return (
        bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text))
        and abs(Decimal(text)) < 10**15
    )


class ReferenceStore:
    def __init__(self):
        self.keys: dict[str, dict] = {}

    def reply(
        self, issued_at, store_key, op, member_key, text_value, amount, ttl_seconds, seq
    ) -> str | None:
        if (
            store_key in self.keys
            and (self.keys[store_key]["until"] or issued_at) < issued_at
        ):
            del self.keys[store_key]
        entry = self.keys.get(store_key)
        expires_at = (
            None if ttl_seconds is None else issued_at + timedelta(seconds=ttl_seconds)
        )
        member = member_key if "member_key" in ARGUMENTS[op] else None
        if op == "del":
            return "1" if self.keys.pop(store_key, None) else "0"
        if op.startswith("set"):
            if (op == "setnx" and entry) or (op == "setxx" and not entry):
                return "-1"
            self.keys[store_key] = {
                "kind": "value",
                "until": expires_at,
                "members": {None: text_value},
            }
            return "OK"
        if entry and entry["kind"] != KEY_TYPE_BY_OP[op]:
            return "WRONGTYPE"
        members = entry["members"] if entry else {}
        member_exists = member in members
        if op in ("get", "hget"):
            return members.get(member)
        if op in ("srem", "hdel"):
            members.pop(member, None)
            if not members:
                self.keys.pop(store_key, None)
            return str(int(member_exists))

        self.keys[store_key] = {
            "kind": KEY_TYPE_BY_OP[op],
            "until": expires_at or (entry and entry["until"]),
            "members": members,
        }
        if op.endswith("incr"):
            if not is_amount(members.get(member, "0")):
                return "NOT_A_NUMBER"
            members[member] = (
                f"{Decimal(members.get(member, 0)).quantize(CENT, ROUND_HALF_UP) + amount:.2f}"
            )
            return members[member]
        members[member] = (
            text_value if op == "hset" else f"{amount:.2f}" if op == "zadd" else None
        )
        return str(int(not member_exists))

    def contents(self, as_of) -> list[tuple]:
        return [
            (key, entry["kind"], member, value, entry["until"])
            for key, entry in self.keys.items()
            for member, value in entry["members"].items()
            if (entry["until"] or as_of) >= as_of
        ]


def is_command(row: dict) -> bool:
    return row["op"] in ARGUMENTS and all(
        row[name] is not None for name in ("store_key", *ARGUMENTS[row["op"]])
    )


def assert_matches_reference_store(replies_df, output: str, rows: list[dict]) -> None:
    commands = {(row["issued_at"], row["seq"]): row for row in filter(is_command, rows)}
    store = ReferenceStore()
    expected = [
        (seq, store.reply(**commands[issued_at, seq]))
        for issued_at, seq in sorted(commands)
    ]
    assert_same_rows(collect_sorted_rows(replies_df, "seq", "reply"), expected)
    assert_same_rows(
        collect_sorted_rows(read_table(replies_df.sparkSession, f"{output}/store")),
        store.contents(max(commands)[0]),
    )


@pytest.fixture
def plays(monkeypatch, spark) -> list[list[str]]:
    """Record the input columns of each ``mapInArrow`` call."""
    input_columns, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, *args):
        input_columns.append(df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return input_columns


def test_replies_and_contents_match_reference_store(spark, source, output, slicing):
    rows = store_commands(Random(7), 1200)
    source.add("store_commands", rows)
    assert_matches_reference_store(
        keyed_store_replay(spark, source.path, output), output, rows
    )


def test_sample_log_with_key_type_changes_matches_reference_store(
    spark, data_dir, output
):
    rows = pq.read_table(
        data_dir / "sf0.01" / "mixed_store_commands.parquet"
    ).to_pylist()
    replies_df = keyed_store_replay(
        spark, str(data_dir / "sf0.01"), output, log="mixed_store_commands"
    )
    assert_matches_reference_store(replies_df, output, rows)


def test_key_can_change_type_after_its_collection_is_emptied(spark, source):
    source.commands(
        make_command(0, "sadd", member="a", ttl=5),
        make_command(1, "srem", member="a"),
        make_command(2, "hset", member="f", text="1"),
        make_command(3, "hdel", member="f"),
        make_command(4, "incr", amount=2),
        make_command(99, "incr", amount=0.5),
    )
    assert collect_sorted_rows(keyed_store_snapshot(spark, source.path)) == [
        ("k", "value", None, "2.50", None)
    ]


def test_repeated_member_and_key_type_changes_use_one_python_pass(spark, source, plays):
    ops = ("sadd", "srem", "hset", "hdel") * 9
    source.commands(
        *[
            make_command(second, op, member="a", text="1", ttl=5)
            for second, op in enumerate(ops)
        ]
    )
    source.commands(make_command(36, "sadd", member="stays"))
    source.commands(
        *[
            make_command(second, op, member="b")
            for second in range(50, 70)
            for op in ("sadd", "srem")
        ]
    )
    assert collect_sorted_rows(keyed_store_snapshot(spark, source.path)) == [
        ("k", "set", "stays", None, None)
    ]
    [columns] = plays
    assert not {"text_value", "amount"} & set(columns)


def test_max_score_can_be_incremented_without_overflow(spark, source):
    max_score = "9999999999999999.99"
    source.commands(
        make_command(0, "zadd", member="a", amount=max_score),
        make_command(1, "zincr", member="a", amount=0.01),
    )
    assert collect_sorted_rows(keyed_store_snapshot(spark, source.path), "value") == [
        ("10000000000000000.00",)
    ]


@pytest.mark.parametrize("partitions", [1, 2, 6])
def test_unreleased_lock_uses_bounded_python_passes_regardless_of_slice_count(
    spark, source, plays, partitions
):
    source.commands(
        *[
            make_command(second, "setnx", text=str(second), ttl=6)
            for second in range(200)
        ]
    )
    with configured(
        spark,
        {MIN_SLICE_ROWS_CONF: "3", "spark.sql.shuffle.partitions": str(partitions)},
    ):
        assert collect_sorted_rows(
            keyed_conditional_write(spark, source.path), "seq", "reply", "value_after"
        ) == [
            (second + 1, "-1" if second % 7 else "OK", str(second - second % 7))
            for second in range(200)
        ]
    assert len(plays) <= 6 and not any("text_value" in columns for columns in plays)


@pytest.mark.parametrize("job", [keyed_store_replay, keyed_store_snapshot])
def test_empty_log_returns_no_rows(spark, source, job):
    assert collect_sorted_rows(job(spark, source.path)) == []
