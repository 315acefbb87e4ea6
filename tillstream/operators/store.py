"""Replay key-value commands whose effect depends on store state: conditional writes, expiry and type conflicts.

Only a key's existence, type and expiry must be computed row by row. Values, members and sizes are then derived
with window functions over each *generation* of a key (the ``life`` column), which lasts until the key is
deleted, is overwritten or expires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import parse_amount
from tillstream.operators.fold import StateMachine, fold
from tillstream.operators.keyed import build_key_timeline
from tillstream.operators.ranking import last_per
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    last_non_null,
    previous_non_null,
    running_count,
    running_sum,
)
from tillstream.sources.commands import COMMAND_ORDER
from tillstream.storage import materialize, release_materialized

REPLY_OK = "OK"
REPLY_REJECTED = "-1"
REPLY_WRONG_TYPE = "WRONGTYPE"
NOT_A_NUMBER = "NOT_A_NUMBER"

# The key type that each operation applies to. del applies to any type.
KEY_TYPE_BY_OP = {
    "set": "value",
    "setnx": "value",
    "setxx": "value",
    "get": "value",
    "incr": "value",
    "sadd": "set",
    "srem": "set",
    "pfadd": "distinct",
    "hset": "map",
    "hget": "map",
    "hdel": "map",
    "hincr": "map",
    "zadd": "ranking",
    "zincr": "ranking",
}
OVERWRITE_OPS = ("set", "setnx", "setxx")
INCREMENT_OPS = ("incr", "hincr", "zincr")
READ_OPS = ("get", "hget")
REMOVE_OPS = ("srem", "hdel")

# Commands that restore earlier state have no timestamp or seq. They sort first, so they fall in INITIAL_GENERATION.
REPLAY_ORDER = (*COMMAND_ORDER, "member_key")
INITIAL_GENERATION = -(2**63)
_NO_EXPIRY = 2**63 - 1


def _update_key_state(
    state: tuple, op: str, now: int | None, until: int | None, turn: int, undone_in: int
) -> tuple:
    """Return a key's state after a command, including whether the command applied and whether the key was cleared.

    A collection is deleted when its last member is removed. To detect this without holding members in state, each
    write carries the position (``turn``) of the removal that undoes it, and the key tracks the latest such position.
    """
    key_type, expiry, empty_position = state[:3]
    cleared = now is not None and expiry is not None and now > expiry
    if cleared:
        key_type = expiry = empty_position = None

    if op == "del":
        return None, None, None, key_type is not None, True
    if op in OVERWRITE_OPS:
        if op == "set" or (key_type is None) == (op == "setnx"):
            return "value", until, _NO_EXPIRY, True, True
    elif op in READ_OPS or op in REMOVE_OPS:
        if key_type == KEY_TYPE_BY_OP[op]:
            return (
                (None, None, None, True, cleared)
                if turn == empty_position
                else (key_type, expiry, empty_position, True, cleared)
            )
    elif key_type in (None, KEY_TYPE_BY_OP[op]):
        return (
            KEY_TYPE_BY_OP[op],
            expiry if until is None else until,
            max(empty_position or 0, undone_in),
            True,
            cleared,
        )
    return key_type, expiry, empty_position, False, cleared


_KEY_STATE_MACHINE = StateMachine(
    _update_key_state,
    inputs=("op", "now", "until", "turn", "undone_in"),
    state="kind string, expiry long, empty_in long, applied boolean, cleared boolean",
    initial=(None, None, None, False, False),
)


def evaluate_conditional_writes(commands: DataFrame) -> DataFrame:
    """Return the ``reply`` to each ``setnx`` and ``setxx``, and the key's value after the command."""
    key_states = _compute_key_states(
        build_key_timeline(commands.drop("text_value")).derive(
            turn=F.lit(0), undone_in=F.lit(_NO_EXPIRY)
        )
    )
    writes = key_states.scan(
        holder=last_non_null(F.expr("if(applied, seq, NULL)"))
    ).where("op IN ('setnx', 'setxx')")
    values = commands.selectExpr("seq AS holder", "text_value").distinct()
    return writes.rows.join(values, "holder", "left").select(
        "seq",
        "store_key",
        "op",
        F.when(F.col("applied"), REPLY_OK).otherwise(REPLY_REJECTED).alias("reply"),
        F.expr("nvl2(kind, text_value, NULL)").alias("value_after"),
    )


def replay_commands(commands: DataFrame) -> DataFrame:
    """Compute each distinct command's effect on its key. Text values and amounts do not affect it and are dropped.

    ``applied`` indicates whether it took effect, and ``kind`` and ``expiry`` describe the key afterwards. ``life`` is
    the seq at which the key was last cleared, ``size`` is its member count and ``growth`` is the change in that count.
    """
    projected = commands.select("store_key", *REPLAY_ORDER, "op", "deadline")
    next_removals = {
        op: next_non_null(F.when(F.col("op") == op, F.col("turn"))) for op in REMOVE_OPS
    }
    removal_position = F.expr(
        "CASE WHEN op = 'sadd' THEN srem WHEN op IN ('hset', 'hincr') THEN hdel END"
    )
    with_next_removal = (
        Timeline.of(projected, ["store_key"], REPLAY_ORDER, like=projected)
        .distinct()
        .scan(turn=running_count())
        .scan(within=["member_key"], **next_removals)
        .derive(undone_in=F.coalesce(removal_position, F.lit(_NO_EXPIRY)))
    )
    key_states = _compute_key_states(with_next_removal).scan(
        life=last_non_null(F.expr("if(cleared, seq, NULL)"))
    )
    with_member_counts = _count_members(
        key_states.derive(life=F.coalesce("life", F.lit(INITIAL_GENERATION)))
    )
    effect_columns = ["applied", "kind", "expiry", "life", "growth", "size"]
    return materialize(
        with_member_counts.rows.select(
            "store_key", *REPLAY_ORDER, "op", *effect_columns
        )
    )


def replay_commands_with_values(commands: DataFrame) -> DataFrame:
    """Run ``replay_commands`` and add the string ``value`` of the key, field or score that each command targets.

    Incrementing a non-numeric value leaves it unchanged and sets ``not_a_number``.
    """
    replayed = replay_commands(commands)
    arguments = commands.select("seq", "text_value", "amount").distinct()
    op = F.col("op")
    is_reset = F.col("applied") & op.isin(*OVERWRITE_OPS, "hset", "zadd", *REMOVE_OPS)
    text = F.coalesce("text_value", F.col("amount").cast("string"))
    number = F.coalesce("amount", parse_amount(F.col("text_value")))
    written_value = F.when(
        is_reset, F.struct(text.alias("text"), number.alias("number"))
    )
    increment = F.when(F.col("applied") & op.isin(*INCREMENT_OPS), F.col("amount"))
    base_value = F.when(F.isnull("written.text"), 0).otherwise(F.col("written.number"))
    running_totals = (
        Timeline.of(
            replayed.join(arguments, "seq"), ["store_key"], COMMAND_ORDER, like=replayed
        )
        .scan(
            within=["life", "member_key"],
            written=last_non_null(written_value),
            resets=running_count(is_reset),
        )
        .scan(within=["life", "member_key", "resets"], added=running_sum(increment))
    )
    replayed_with_values = running_totals.rows.withColumns(
        {
            "value": F.when(
                F.col("applied"),
                F.coalesce(
                    (base_value + F.col("added")).cast("string"), "written.text"
                ),
            ),
            "not_a_number": increment.isNotNull() & base_value.isNull(),
        }
    )
    replayed_with_values = materialize(
        replayed_with_values.drop("written", "resets", "added", "text_value", "amount")
    )
    release_materialized(replayed)
    return replayed_with_values


def build_replies(replayed_with_values: DataFrame) -> DataFrame:
    """Return the ``reply`` to each command, and the key's type, size and expiry after it.

    Reads and increments reply with the value. Member commands and ``del`` reply with the number of members
    or keys added or removed.
    """
    op, applied = F.col("op"), F.col("applied")
    reply = (
        F.when(op == "del", applied.cast("int").cast("string"))
        .when(
            op.isin(*OVERWRITE_OPS), F.when(applied, REPLY_OK).otherwise(REPLY_REJECTED)
        )
        .when(~applied & F.isnotnull("kind"), REPLY_WRONG_TYPE)
        .when(F.col("not_a_number"), NOT_A_NUMBER)
        .when(op.isin(*READ_OPS, *INCREMENT_OPS), F.col("value"))
        .otherwise(F.abs("growth").cast("string"))
    )
    return replayed_with_values.select(
        "seq",
        "issued_at",
        "store_key",
        "op",
        "member_key",
        reply.alias("reply"),
        F.col("kind").alias("kind_after"),
        F.expr("nvl2(kind, size, 0)").alias("size_after"),
        F.timestamp_micros("expiry").alias("expires_at"),
    )


def get_live_keys(replayed: DataFrame, as_of_micros: int | None) -> DataFrame:
    """Return the final ``kind``, ``expiry``, ``life`` and ``size`` of each key still live at ``as_of_micros``."""
    states = replayed.select(
        "store_key", *REPLAY_ORDER, "kind", "expiry", "life", "size"
    )
    latest_states = last_per(states, ["store_key"], REPLAY_ORDER)
    return latest_states.where(
        F.isnotnull("kind") & (F.isnull("expiry") | (F.col("expiry") >= as_of_micros))
    ).drop(*REPLAY_ORDER)


def get_latest_live_writes(replayed: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Return the latest write and key expiry for each remaining member of the keys from ``get_live_keys``."""
    changes = replayed.where(
        F.col("applied") & ~F.col("op").isin("del", *READ_OPS)
    ).drop("expiry")
    latest_writes = last_per(
        changes, ["store_key", "life", "member_key"], COMMAND_ORDER
    ).where(_is_write())
    return latest_writes.join(
        live_keys.select("store_key", "life", "expiry"), ["store_key", "life"]
    )


def contents(replayed_with_values: DataFrame) -> DataFrame:
    """Return a snapshot of the store as of the last command, with one row per value, member or field."""
    as_of_micros = replayed_with_values.agg(F.max(F.unix_micros("issued_at"))).first()[
        0
    ]
    live_keys = materialize(get_live_keys(replayed_with_values, as_of_micros))
    expires_at = F.timestamp_micros("expiry").alias("expires_at")
    return get_latest_live_writes(replayed_with_values, live_keys).select(
        "store_key", "kind", "member_key", "value", expires_at
    )


def _compute_key_states(commands: Timeline) -> Timeline:
    return fold(
        commands.derive(
            now=F.unix_micros("issued_at"), until=F.unix_micros("deadline")
        ),
        _KEY_STATE_MACHINE,
    )


def _count_members(key_states: Timeline) -> Timeline:
    is_removal = F.col("applied") & F.col("op").isin(*REMOVE_OPS)
    is_member = F.when(is_removal, 0).when(_is_write(), 1)
    return (
        key_states.scan(
            within=["life", "member_key"], was_member=previous_non_null(is_member)
        )
        .derive(growth=F.zeroifnull(is_member - F.zeroifnull("was_member")))
        .scan(within=["life"], size=running_sum("growth"))
    )


def _is_write() -> Column:
    """Check whether a replayed command wrote a value or a member."""
    return F.col("applied") & ~F.col("op").isin("del", *READ_OPS, *REMOVE_OPS)
