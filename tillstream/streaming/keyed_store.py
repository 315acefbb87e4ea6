"""Counters, leaderboards and sets maintained from a stream of commands that arrive in issue order.

State is stored in tables keyed by store key and member, so a large leaderboard or set is distributed across tasks.
Each micro-batch reads the buckets of the keys it references, converts the stored rows into restore commands, and
replays them with its own commands using the batch operators. ``delivery`` is the micro-batch ID.

A command that is not newer than every command in earlier micro-batches is a duplicate or is out of order. It is
appended to the ``skipped_commands`` log instead of being applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators import store
from tillstream.operators.keyed import (
    MEMBER_KEY_COLUMNS,
    compute_counter_lifetimes,
    compute_member_scores,
)
from tillstream.operators.ranking import last_per, top_per
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.commands import COMMAND_ORDER
from tillstream.storage import materialize
from tillstream.streaming.feeds import open_commands
from tillstream.streaming.memory import ProgressTracker, BatchSpan
from tillstream.streaming.runner import Stage, run

__all__ = ["keyed_counter_stream", "keyed_leaderboard_stream", "keyed_live_sets_stream"]

_COUNTERS_SCHEMA = "store_key string, total decimal(28,2), last_written_at timestamp, expires_at timestamp, seq long"
_SCORES_SCHEMA = "store_key string, member_key string, score decimal(28,2), updated_at timestamp, seq long"
_LEADERBOARDS_SCHEMA = (
    "store_key string, place int, member_key string, score decimal(28,2)"
)
_SETS_SCHEMA = "store_key string, set_size long, expires_at timestamp"
_MEMBERS_SCHEMA = "store_key string, member_key string"


def keyed_counter_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the total and expiry time of every live counter, such as a rate limit, in the ``counters`` table.

    Expiry works as in ``keyed_idle_expiry``, using the latest command's timestamp as the current time. Deleted and
    expired counters are removed.
    """
    out = Output(spark, output)
    counters = out.table("counters", _COUNTERS_SCHEMA, ["store_key"])
    expiry_index = _ExpiryIndex(out)

    def apply_commands(
        commands: DataFrame, batch_span: BatchSpan, delivery: int
    ) -> None:
        keys = commands.select("store_key").unionByName(
            expiry_index.passed(batch_span, delivery)
        )
        restore_commands = materialize(
            counters.read(matching=keys, before=delivery)
        ).selectExpr(
            "store_key",
            "'incr' AS op",
            "total AS amount",
            "last_written_at AS issued_at",
            "seq",
            "expires_at AS deadline",
        )
        all_commands = union_all([restore_commands, commands])
        latest_lifetimes = last_per(
            compute_counter_lifetimes(all_commands),
            ["store_key"],
            ["started_at", "first_seq"],
        )
        not_deleted = last_per(all_commands, ["store_key"], COMMAND_ORDER).where(
            "op = 'incr'"
        )
        is_unexpired = F.isnull("expires_at") | (
            F.unix_micros("expires_at") >= batch_span.after
        )
        live_counters = materialize(
            latest_lifetimes.join(not_deleted, "store_key").where(is_unexpired)
        )
        counters.upsert(live_counters, delivery, delete=restore_commands)
        expiry_index.add(live_counters, batch_span, delivery)

    _run_command_stream(
        "counters",
        open_commands(source, out, settings, "incr", "del"),
        out,
        settings,
        apply_commands,
    )
    return counters.read().drop("seq")


def keyed_leaderboard_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """Maintain each leaderboard's highest-scoring members in the ``leaderboards`` table.

    Scores can decrease, so the ``scores`` table stores every member and changed leaderboards are recomputed from it.
    """
    out = Output(spark, output)
    scores = out.table("scores", _SCORES_SCHEMA, MEMBER_KEY_COLUMNS)
    leaderboards = out.table(
        "leaderboards", _LEADERBOARDS_SCHEMA, ["store_key", "place"]
    )

    def apply_commands(
        commands: DataFrame, batch_span: BatchSpan, delivery: int
    ) -> None:
        restore_commands = scores.read(
            matching=commands.select(*MEMBER_KEY_COLUMNS), before=delivery
        ).selectExpr(
            *MEMBER_KEY_COLUMNS,
            "'zadd' AS op",
            "score AS amount",
            "updated_at AS issued_at",
            "seq"
        )
        deleted_keys = commands.where("op = 'del'").select("store_key")
        updated_scores = compute_member_scores(
            materialize(union_all([restore_commands, commands]))
        )
        scores.upsert(
            updated_scores,
            delivery,
            delete=scores.read(matching=deleted_keys, before=delivery),
        )

        candidates = scores.read(matching=commands.select("store_key"))
        top_members = top_per(
            candidates, ["store_key"], [F.desc("score"), "member_key"], places
        )
        leaderboards.upsert(
            top_members,
            delivery,
            delete=leaderboards.read(matching=deleted_keys, before=delivery),
        )

    _run_command_stream(
        "leaderboards",
        open_commands(source, out, settings, "zadd", "zincr", "del"),
        out,
        settings,
        apply_commands,
    )
    return leaderboards.read()


def keyed_live_sets_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the exact size and expiry time of every non-empty set in the ``sets`` table.

    The latest command's timestamp is used as the current time. A set that is deleted, becomes empty or expires
    is removed, together with its rows in the ``members`` table.
    """
    out = Output(spark, output)
    sets = out.table("sets", _SETS_SCHEMA, ["store_key"])
    members = out.table("members", _MEMBERS_SCHEMA, MEMBER_KEY_COLUMNS)
    expiry_index = _ExpiryIndex(out)

    def apply_commands(
        commands: DataFrame, batch_span: BatchSpan, delivery: int
    ) -> None:
        keys = commands.select("store_key").unionByName(
            expiry_index.passed(batch_span, delivery)
        )
        referenced_members = materialize(
            members.read(matching=commands.select(*MEMBER_KEY_COLUMNS), before=delivery)
        )
        affected_sets = materialize(
            _with_unreferenced_member_count(
                sets.read(matching=keys, before=delivery), referenced_members
            )
        )

        replayed = store.replay_commands(
            union_all(
                [_build_restore_commands(affected_sets, referenced_members), commands]
            )
        )
        # A set retains its unreferenced members only if it has not been cleared since it was restored.
        restored_sets = affected_sets.withColumn(
            "life", F.lit(store.INITIAL_GENERATION)
        )
        live_sets = materialize(
            store.get_live_keys(replayed, batch_span.after).join(
                restored_sets, ["store_key", "life"], "left"
            )
        )
        set_sizes = live_sets.selectExpr(
            "store_key",
            "size + if(unnamed > 0, unnamed - 1, 0) AS set_size",
            "timestamp_micros(expiry) AS expires_at",
        )
        cleared_keys = affected_sets.select("store_key").join(
            live_sets.where("unnamed IS NOT NULL"), "store_key", "left_anti"
        )

        members_to_delete = referenced_members.unionByName(
            members.read(matching=cleared_keys, before=delivery)
        )
        live_members = store.get_latest_live_writes(replayed, live_sets).where(
            "member_key IS NOT NULL"
        )
        members.upsert(live_members, delivery, delete=members_to_delete)
        sets.upsert(set_sizes, delivery, delete=cleared_keys)
        expiry_index.add(set_sizes, batch_span, delivery)

    _run_command_stream(
        "sets",
        open_commands(source, out, settings, "sadd", "srem", "del"),
        out,
        settings,
        apply_commands,
    )
    return sets.read()


def _run_command_stream(
    name: str,
    commands: DataFrame,
    out: Output,
    settings: Settings,
    apply_commands: Callable[[DataFrame, BatchSpan, int], None],
) -> None:
    """Apply each micro-batch's new commands and log the rest as skipped."""
    progress = ProgressTracker(out, COMMAND_ORDER)
    skipped_log = out.log("skipped_commands", commands.schema)

    def process_batch(batch_df: DataFrame, delivery: int) -> None:
        batch_span = progress.advance(batch_df, delivery)
        skipped_log.append(batch_df.where(~batch_span.new), delivery)
        apply_commands(batch_df.where(batch_span.new), batch_span, delivery)

    run(out, settings, Stage(name, commands, process_batch))


class _ExpiryIndex:
    """Index of keys sorted by current and past expiry times, for finding possibly expired keys without a full scan."""

    def __init__(self, out: Output):
        self.table = out.table(
            "deadlines", "expiry long, store_key string", ["expiry", "store_key"]
        )

    def passed(self, batch_span: BatchSpan, delivery: int) -> DataFrame:
        expires_in_batch = (F.col("expiry") >= batch_span.before) & (
            F.col("expiry") < batch_span.after
        )
        return (
            self.table.read(before=delivery).where(expires_in_batch).select("store_key")
        )

    def add(self, keys: DataFrame, batch_span: BatchSpan, delivery: int) -> None:
        index_entries = keys.withColumn("expiry", F.unix_micros("expires_at"))
        self.table.upsert(
            index_entries, delivery, keep=F.col("expiry") >= batch_span.after
        )


def _with_unreferenced_member_count(
    sets: DataFrame, referenced_members: DataFrame
) -> DataFrame:
    """Add each stored set's count of members that are not in ``referenced_members``."""
    return sets.join(
        referenced_members.groupBy("store_key").count(), "store_key", "left"
    ).selectExpr("store_key", "expires_at", "set_size - coalesce(count, 0) AS unnamed")


def _build_restore_commands(
    sets: DataFrame, referenced_members: DataFrame
) -> DataFrame:
    """Build ``sadd`` commands that restore the stored sets.

    Unreferenced members are represented by a single null placeholder, which no command can remove individually.
    """
    restored_members = union_all(
        [referenced_members.join(sets, "store_key"), sets.where("unnamed > 0")]
    )
    return restored_members.selectExpr(
        *MEMBER_KEY_COLUMNS, "'sadd' AS op", "expires_at AS deadline"
    )
