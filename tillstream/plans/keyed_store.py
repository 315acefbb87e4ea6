"""Reconstruct a key-value store's state and replies from its command log.

Commands are applied in ``issued_at``, ``seq`` order regardless of storage order, and duplicate log rows count
once. Most jobs process a single data type plus deletes. ``keyed_store_replay`` handles all data types and TTLs
together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import in_range
from tillstream.operators import keyed, store
from tillstream.sinks.output import Output
from tillstream.sources.commands import ARGUMENTS, COMMAND_LOG, read_commands
from tillstream.storage import release_materialized

__all__ = [
    "keyed_latest_value",
    "keyed_conditional_write",
    "keyed_counter",
    "keyed_idle_expiry",
    "keyed_member_set",
    "keyed_approx_distinct",
    "keyed_field_map",
    "keyed_field_counter",
    "keyed_member_score",
    "keyed_score_range_count",
    "keyed_point_reads",
    "keyed_store_replay",
    "keyed_store_snapshot",
]

_SCORE_RANGES = ("[10,100]", "(10,100)", "(-inf,10)", "(100,+inf)", "(-inf,+inf)")


def keyed_latest_value(spark: SparkSession, source: str) -> DataFrame:
    """Return each key's current value, where the last write wins and a delete removes the key.

    Returns one row per key whose last ``set`` or ``del`` is a ``set``, with that command's value, seq and timestamp.
    Conditional writes and TTLs are ignored.
    """
    return keyed.get_latest_values(read_commands(spark, source, "set", "del"))


def keyed_conditional_write(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every set-if-absent and set-if-present write, as used for expiring locks and sessions.

    Returns one row per ``setnx`` and ``setxx``, with the reply "OK" or "-1" and the key's resulting value. An
    accepted write replaces the value and the expiry time, and a rejected one changes neither. A key still exists
    exactly at its expiry time, and is absent after that or after a ``del``.
    """
    return store.evaluate_conditional_writes(
        read_commands(spark, source, *store.OVERWRITE_OPS, "del")
    )


def keyed_counter(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact total of every integer or decimal counter.

    Returns one row per key with an ``incr`` since its last ``del``, with the sum, count and latest timestamp of
    those increments. TTLs are ignored; ``keyed_idle_expiry`` applies them.
    """
    return keyed.aggregate_counters(read_commands(spark, source, "incr", "del"))


def keyed_idle_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Compute each counter's lifetimes, where writes refresh the TTL and an idle timeout resets the counter.

    Returns one row per lifetime, ended or active, identified by the seq of its first ``incr``. An ``incr`` with a TTL
    replaces the expiry time, even with an earlier one, and one without leaves it unchanged. A lifetime ends on ``del``
    or expiry, and the next ``incr`` restarts from 0.
    """
    return keyed.compute_counter_lifetimes(read_commands(spark, source, "incr", "del"))


def keyed_member_set(spark: SparkSession, source: str) -> DataFrame:
    """Return each set's members and exact cardinality after all additions and removals.

    Returns one row per key and member remaining after ``sadd``, ``srem`` and ``del``, so no set has to fit in a single
    row. ``member_since`` is when the member last went from absent to present. TTLs are ignored.
    """
    return keyed.get_set_members(read_commands(spark, source, "sadd", "srem", "del"))


def keyed_approx_distinct(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each key's distinct member count with a HyperLogLog sketch, and save the sketches to ``key_sketches``.

    Returns one row per key with a ``pfadd`` since its last ``del``. ``additions`` is the exact count of those commands.
    The estimate has a standard error of 0.8%, and stored sketches can be merged across keys with ``hll_union_agg``.
    """
    sketches = keyed.build_distinct_sketches(
        read_commands(spark, source, "pfadd", "del")
    )
    estimates = sketches.withColumn("approx_members", F.hll_sketch_estimate("sketch"))
    return Output(spark, output).save("key_sketches", estimates).drop("sketch")


def keyed_field_map(spark: SparkSession, source: str) -> DataFrame:
    """Return each key's field map, such as a shopping cart, as one row per field.

    A field has the value and timestamp of its latest ``hset``, unless a later ``hdel`` of the field or ``del`` of the
    key removed it. ``field_count`` is the number of fields for the key. TTLs are ignored.
    """
    return keyed.get_field_values(read_commands(spark, source, "hset", "hdel", "del"))


def keyed_field_counter(spark: SparkSession, source: str) -> DataFrame:
    """Compute the total of every per-field counter, such as an item's stock movements per store.

    Returns one row per key and field with an ``hincr`` since the last ``hdel`` of the field or ``del`` of the key,
    with the exact sum and count of those increments. TTLs are ignored.
    """
    return keyed.aggregate_field_counters(
        read_commands(spark, source, "hincr", "hdel", "del")
    )


def keyed_member_score(spark: SparkSession, source: str) -> DataFrame:
    """Compute the score of every sorted set member, where ``zadd`` overwrites and ``zincr`` increments.

    Returns one row per key and member written since the key's last ``del``, with the timestamp of its latest command.
    A member without a ``zadd`` starts from 0. TTLs are ignored.
    """
    return keyed.compute_member_scores(
        read_commands(spark, source, "zadd", "zincr", "del")
    ).drop("seq")


def keyed_score_range_count(
    spark: SparkSession, source: str, ranges: Sequence[str] = _SCORE_RANGES
) -> DataFrame:
    """Count each sorted set's members in each score range.

    Returns one row per sorted set and range, including zero counts, based on ``keyed_member_score``. A square bracket
    marks an inclusive bound and a parenthesis an exclusive one. Bounds may be infinite.
    """
    counts = [
        F.struct(F.lit(interval), F.count_if(in_range(F.col("score"), interval)))
        for interval in ranges
    ]
    return (
        keyed_member_score(spark, source)
        .groupBy("store_key")
        .agg(F.array(*counts).alias("counts"))
        .select("store_key", F.inline("counts").alias("score_range", "members"))
    )


def keyed_point_reads(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every logged read to the point-in-time value of its key or field.

    Returns one row per ``get`` and ``hget``. On a hit, ``written_seq`` identifies the ``set`` or ``hset`` that wrote
    the value, which helps trace what an application read. Conditional writes and TTLs are ignored.
    """
    return keyed.resolve_point_reads(
        read_commands(spark, source, "get", "hget", "set", "hset", "hdel", "del")
    )


def keyed_store_replay(
    spark: SparkSession, source: str, output: str | None = None, log: str = COMMAND_LOG
) -> DataFrame:
    """Rebuild the full store and the reply to every command, handling all data types and expiry together.

    Overwrites the ``replies`` table, which is returned, and the ``store`` table, which has one row per value, member
    or field that is live as of the last command. ``log`` selects the command table when there are several stores.
    """
    sink = Output(spark, output)
    replayed_commands = _replay_command_log(spark, source, log)
    sink.save("store", store.contents(replayed_commands))
    replies = sink.save("replies", store.build_replies(replayed_commands))
    release_materialized(replayed_commands)
    return replies


def keyed_store_snapshot(
    spark: SparkSession, source: str, log: str = COMMAND_LOG
) -> DataFrame:
    """Return every live value, member and field as of the last command, with its key's data type and expiry time.

    This is the final state that ``keyed_store_replay`` writes, without the replies. Use it to load a new store
    or to reconcile against the running one.
    """
    return store.contents(_replay_command_log(spark, source, log))


def _replay_command_log(spark: SparkSession, source: str, log: str) -> DataFrame:
    return store.replay_commands_with_values(
        read_commands(spark, source, *ARGUMENTS, log=log)
    )
