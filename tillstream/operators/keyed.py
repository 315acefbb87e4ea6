"""Reconstruction of a key-value store's state from its command log, for all keys at once.

Each function takes the output of ``filter_valid_commands`` for one value type, plus ``del``. Duplicate rows count
once, and TTLs are ignored unless a function says otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_money
from tillstream.functions.sketches import distinct_sketch
from tillstream.operators.ranking import last_per
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    last_non_null,
    previous_non_null,
    running_count,
)
from tillstream.sources.commands import COMMAND_ORDER
from tillstream.storage import materialize

MEMBER_KEY_COLUMNS = ["store_key", "member_key"]


def build_key_timeline(commands: DataFrame) -> Timeline:
    """Build a timeline of each key's deduplicated commands in the order they were issued."""
    return Timeline.of(commands, ["store_key"], COMMAND_ORDER, like=commands).distinct()


def get_latest_values(commands: DataFrame) -> DataFrame:
    """Return the latest ``set`` for each key, excluding keys deleted afterwards."""
    latest = last_per(commands, ["store_key"], COMMAND_ORDER).where("op = 'set'")
    return latest.selectExpr(
        "store_key", "text_value", "seq", "issued_at AS written_at"
    )


def aggregate_counters(commands: DataFrame) -> DataFrame:
    """Return the ``total`` of each key's ``incr`` commands since its last ``del``."""
    return (
        _filter_after_last_delete(commands)
        .rows.groupBy("store_key")
        .agg(*_increment_aggregates(), _last_write_time("last_written_at"))
    )


def get_set_members(commands: DataFrame) -> DataFrame:
    """Return the members left after ``sadd`` and ``srem``, with each one's membership start time and set size."""
    additions = _filter_after_last_removal(_filter_after_last_delete(commands), "srem")
    return _with_member_count(
        additions.groupBy(*MEMBER_KEY_COLUMNS).agg(
            F.min("issued_at").alias("member_since")
        ),
        "set_size",
    )


def build_distinct_sketches(commands: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of the members in each key's ``pfadd`` commands, and count those commands."""
    additions = _filter_after_last_delete(commands).rows.groupBy("store_key")
    return additions.agg(
        F.count("*").alias("additions"), distinct_sketch("member_key").alias("sketch")
    )


def get_field_values(commands: DataFrame) -> DataFrame:
    """Return the fields left after ``hset`` and ``hdel``, with each one's latest value and its key's field count."""
    latest = last_per(
        _filter_after_last_delete(commands).rows, MEMBER_KEY_COLUMNS, COMMAND_ORDER
    ).where("op = 'hset'")
    return _with_member_count(
        latest.selectExpr(*MEMBER_KEY_COLUMNS, "text_value", "issued_at AS written_at"),
        "field_count",
    )


def aggregate_field_counters(commands: DataFrame) -> DataFrame:
    """Return the ``total`` of each field's ``hincr`` commands since its last ``hdel``."""
    return (
        _filter_after_last_removal(_filter_after_last_delete(commands), "hdel")
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(*_increment_aggregates())
    )


def compute_member_scores(commands: DataFrame) -> DataFrame:
    """Return each member's score (its latest ``zadd`` plus subsequent ``zincr`` commands) and latest ``seq``."""
    effective_commands = (
        _filter_after_last_delete(commands)
        .scan(within=["member_key"], overwritten=next_non_null(_when_op(True, "zadd")))
        .where("overwritten IS NULL")
    )
    last_seq = F.max_by("seq", F.struct(*COMMAND_ORDER)).alias("seq")
    return effective_commands.rows.groupBy(*MEMBER_KEY_COLUMNS).agg(
        sum_money("amount").alias("score"), _last_write_time("updated_at"), last_seq
    )


def compute_counter_lifetimes(commands: DataFrame) -> DataFrame:
    """Return one row per counter lifetime, which ends at a ``del`` or when the most recently set TTL expires.

    ``deadline`` is the expiry time a command requests. A lifetime starts at an ``incr`` that is the key's first,
    follows a ``del``, or is the first command after the current deadline. Whether an ``incr`` sets a deadline does
    not depend on which lifetime it belongs to, so no row-by-row replay is needed.
    """
    updates_deadline = F.expr("op = 'del' OR deadline IS NOT NULL")
    deadline_update = F.when(
        updates_deadline,
        F.struct(_when_op(F.col("deadline"), "incr").alias("deadline")),
    )
    starts_lifetime = F.expr(
        "before IS NULL OR before.op = 'del' OR (issued_at > standing.deadline"
        " AND (before.issued_at <= standing.deadline OR before.deadline IS NOT NULL))"
    )
    unexpired_deadline = F.expr(
        "if(issued_at <= standing.deadline, standing.deadline, NULL)"
    )
    increments = (
        build_key_timeline(commands)
        .scan(
            standing=previous_non_null(deadline_update),
            before=previous_non_null(F.struct("op", "issued_at", "deadline")),
        )
        .where("op = 'incr'")
        .scan(first_seq=last_non_null(F.when(starts_lifetime, F.col("seq"))))
    )
    total, count = _increment_aggregates()
    return increments.rows.groupBy("store_key", "first_seq").agg(
        F.min("issued_at").alias("started_at"),
        _last_write_time("last_written_at"),
        count,
        total,
        F.max_by(
            F.coalesce("deadline", unexpired_deadline), F.struct(*COMMAND_ORDER)
        ).alias("expires_at"),
    )


def resolve_point_reads(commands: DataFrame) -> DataFrame:
    """Resolve each ``get`` and ``hget`` against the preceding ``set``, ``hset``, ``hdel`` and ``del`` commands."""
    write = _when_op(F.struct("text_value", "seq"), "set", "hset", "hdel")
    # A plain value is treated as a field with a null name. The running delete count identifies each key lifetime.
    reads = (
        build_key_timeline(commands)
        .scan(life=running_count(F.col("op") == "del"))
        .scan(within=["life", "member_key"], write=last_non_null(write))
        .where("op IN ('get', 'hget')")
    )
    return reads.rows.selectExpr(
        "seq",
        "store_key",
        "op",
        "write.text_value IS NOT NULL AS found",
        "write.text_value",
        "nvl2(write.text_value, write.seq, NULL) AS written_seq",
    )


def _when_op(value: Column | bool, *ops: str) -> Column:
    return F.when(F.col("op").isin(*ops), value)


def _filter_after_last_delete(commands: DataFrame) -> Timeline:
    """Keep only the commands after each key's last ``del``."""
    return (
        build_key_timeline(commands)
        .scan(deleted=next_non_null(_when_op(True, "del")))
        .where("op != 'del' AND deleted IS NULL")
    )


def _filter_after_last_removal(commands: Timeline, removal_op: str) -> DataFrame:
    """Keep only the commands after each member's last ``removal_op``."""
    flagged = commands.scan(
        within=["member_key"], removed=next_non_null(_when_op(True, removal_op))
    )
    return flagged.where((F.col("op") != removal_op) & F.isnull("removed")).rows


def _increment_aggregates() -> tuple[Column, Column]:
    return sum_money("amount").alias("total"), F.count("*").alias("increments")


def _last_write_time(output_col: str) -> Column:
    return F.max("issued_at").alias(output_col)


def _with_member_count(members: DataFrame, output_col: str) -> DataFrame:
    """Add each key's member count to its rows, using a join so that adaptive query execution can split hot keys."""
    members = materialize(members)
    return members.join(
        materialize(members.groupBy("store_key").agg(F.count("*").alias(output_col))),
        "store_key",
    )
