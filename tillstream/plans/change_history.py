"""Reconstruct the current state and history of orders and order lines from the CDC feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.text import is_empty, join_sorted_distinct
from tillstream.functions.times import parse_time, seconds_between, utc_date
from tillstream.operators.graphs import resolve_roots
from tillstream.operators.lines import get_current_rows
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_count,
)
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.changes import (
    CHANGE_ORDER,
    data_field,
    data_fields,
    decode_changes,
    decode_whole_changes,
    read_changes,
)
from tillstream.sources.tables import CHANGE_FEEDS, HEADER_FEED, LINE_FEED, read_feed
from tillstream.sources.validation import (
    select_wanted_and_malformed,
    filter_valid_records,
)
from tillstream.storage import materialize

__all__ = [
    "orders_mirror",
    "order_state_mismatches",
    "line_status_history",
    "line_status_backlog",
    "lost_change_audit",
    "sub_order_lineage",
]

_ORDER_FIELDS = (
    "consumer_id",
    "shop_id",
    "order_type",
    "channel_id",
    "buyer_province",
    "buyer_city",
)


def orders_mirror(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the current orders table by applying its change events, including deletes.

    The latest ``modify_time`` wins, so a late or replayed change cannot overwrite a newer one. Overwrites the
    ``orders`` and ``quarantine`` tables.
    """
    sink = Output(spark, output)
    paid_at = parse_time(data_field("pay_time")).alias("paid_at")
    decoded = decode_changes(
        read_feed(spark, source, HEADER_FEED), "pay_time", *_ORDER_FIELDS
    )
    changes = sink.quarantine(
        select_wanted_and_malformed(
            decoded,
            ["tp", "order_id", "modified_at", paid_at, *data_fields(*_ORDER_FIELDS)],
        )
    )
    orders = get_current_rows(changes, "order_id")
    return sink.save(
        "orders",
        orders.select(
            "order_id", *_ORDER_FIELDS, "paid_at", "modified_at", "record_id"
        ),
    )


def order_state_mismatches(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders whose current header and lines are inconsistent, which suggests that a feed lost a change.

    ``problem`` is "no_header", "no_lines", "paid_line_of_unpaid_order" or "open_line_of_paid_order". If
    ``changed_at`` is very recent, the mismatch may only be due to lag in the other feed.
    """
    status = data_field("sub_order_status")
    headers = get_current_rows(
        read_changes(spark, source, HEADER_FEED, fields=["pay_time"]), "order_id"
    ).select(
        "order_id",
        (~is_empty(data_field("pay_time"))).alias("paid"),
        F.col("modified_at").alias("header_changed_at"),
    )
    lines = get_current_rows(
        read_changes(spark, source, LINE_FEED, fields=["sub_order_status"]),
        "sub_order_id",
    )
    line_counts = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(status == settings.open_status).alias("open_lines"),
        F.count_if(status == settings.paid_status).alias("paid_lines"),
        F.max("modified_at").alias("line_changed_at"),
    )
    problem = (
        F.when(F.isnull("paid"), "no_header")
        .when(F.isnull("lines"), "no_lines")
        .when(F.expr("paid_lines > 0 AND NOT paid"), "paid_line_of_unpaid_order")
        .when(F.expr("open_lines > 0 AND paid"), "open_line_of_paid_order")
    )
    return (
        headers.join(line_counts, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            *[
                F.zeroifnull(name).alias(name)
                for name in ("lines", "open_lines", "paid_lines")
            ],
            F.greatest("header_changed_at", "line_changed_at").alias("changed_at"),
        )
        .where("problem IS NOT NULL")
    )


def line_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each line's status history to measure how long lines stay open, paid or shipped.

    Returns one row per run of consecutive changes with the same status, numbered from 1 in ``period_no``. A period
    ends at the transition to ``next_status``, which is "deleted" for a delete; ``ended_at`` is null for the current
    period. Changes without a status are skipped.
    """
    # Treat a delete as a null status, so it closes a period without opening a new one.
    changes = (
        read_changes(spark, source, LINE_FEED, fields=["sub_order_status"])
        .where("tp = 'DELETE' OR data.sub_order_status != ''")
        .selectExpr(
            "sub_order_id",
            *CHANGE_ORDER,
            "if(tp = 'DELETE', NULL, data.sub_order_status) AS status",
        )
    )
    periods = (
        Timeline.of(changes, ["sub_order_id"], CHANGE_ORDER)
        .scan(before=previous_non_null(F.struct("status")))
        .where("status IS DISTINCT FROM before.status")
        .scan(
            period_no=running_count(F.isnotnull("status")),
            ended_at=next_non_null("modified_at"),
            next_status=next_non_null(F.expr("coalesce(status, 'deleted')")),
        )
        .where("status IS NOT NULL")
    )
    return periods.rows.select(
        "sub_order_id",
        F.col("period_no").cast("int"),
        F.col("status").alias("sub_order_status"),
        F.col("modified_at").alias("started_at"),
        "ended_at",
        "next_status",
        seconds_between("modified_at", "ended_at").alias("seconds_held"),
    )


def line_status_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines in each status at the end of each day, such as those paid but not yet shipped.

    Returns one row per status and day with a transition into or out of that status, based on ``line_status_history``.
    """
    transitions = line_status_history(spark, source).unpivot(
        "sub_order_status", ["started_at", "ended_at"], "move", "time"
    )
    # Each window partition has at most one row per calendar day.
    cumulative_window = Window.partitionBy("sub_order_status").orderBy("status_date")
    return (
        transitions.where("time IS NOT NULL")
        .groupBy(utc_date("time").alias("status_date"), "sub_order_status")
        .agg(
            F.expr("count_if(move = 'started_at') AS lines_in"),
            F.expr("count_if(move = 'ended_at') AS lines_out"),
        )
        .withColumn(
            "backlog",
            F.sum(F.col("lines_in") - F.col("lines_out")).over(cumulative_window),
        )
    )


def lost_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """Detect lost or out-of-order changes by comparing each change with the previous one for the same row.

    ``problem`` is "no_insert" (update or delete of a missing row), "second_insert" (insert of an existing row) or
    "old_value_differs" (an update's old values do not match the previous row state). Duplicate messages are ignored.
    """
    # To reduce shuffle size, represent rows by hashes of their non-null field names and entries, and payloads by digest.
    non_null_entries = (
        "map_entries(map_filter(data, (name, value) -> value IS NOT NULL))"
    )
    changes = filter_valid_records(
        decode_whole_changes(read_feed(spark, source, *CHANGE_FEEDS))
    ).selectExpr(
        "topic",
        "coalesce(sub_order_id, order_id) AS row_id",
        *CHANGE_ORDER,
        "tp",
        "updata",
        "unhex(sha2(payload, 256)) AS digest",
        f"flatten(transform({non_null_entries}, field -> array(xxhash64(field.key), xxhash64(field.key, field.value)))) AS held",
    )
    timeline = (
        Timeline.of(changes, ["row_id", "topic"], CHANGE_ORDER)
        .scan(within=["modified_at", "digest"], copy_no=running_count())
        .where("copy_no = 1")
        .scan(tp_before=previous_non_null("tp"), held_before=previous_non_null("held"))
    )
    row_existed = F.expr("coalesce(tp_before != 'DELETE', false)")
    # xxhash64 skips nulls, so a null old value hashes the name alone and checks whether the field had any value.
    in_previous_row = "array_contains(held_before, xxhash64(name, updata[name]))"
    differing_fields = F.expr(
        f"filter(map_keys(updata), name -> {in_previous_row} = isnull(updata[name]))"
    )
    problem = (
        F.when(F.col("tp") == "INSERT", F.when(row_existed, "second_insert"))
        .when(~row_existed, "no_insert")
        .when(
            (F.col("tp") == "UPDATE") & (F.size(differing_fields) > 0),
            "old_value_differs",
        )
    )
    field_names = F.when(
        F.col("problem") == "old_value_differs", join_sorted_distinct(differing_fields)
    )
    return (
        timeline.rows.withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .select(
            "topic",
            "record_id",
            "row_id",
            "problem",
            field_names.alias("differing_fields"),
        )
    )


def sub_order_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace every split or exchanged line back to its original line.

    A line's parent is the ``original_sub_order_id`` of its latest change. Returns one row per line with a parent,
    including its root and depth. ``outcome`` is "resolved" if the chain ends at a known line, "dangling" if it ends
    at an unknown id, and "loop", with null root and depth, if it contains a cycle.
    """
    changes = read_changes(spark, source, LINE_FEED, fields=["original_sub_order_id"])
    parent_id = F.max_by(data_field("original_sub_order_id"), F.struct(*CHANGE_ORDER))
    lines = materialize(
        changes.groupBy("sub_order_id").agg(parent_id).toDF("node", "target")
    )
    known_lines = lines.selectExpr("node AS root", "true AS known")
    return (
        resolve_roots(lines.where("target != ''"))
        .join(known_lines, "root", "left")
        .selectExpr(
            "node AS sub_order_id",
            "root AS root_sub_order_id",
            "int(depth) AS depth",
            "CASE WHEN root IS NULL THEN 'loop' WHEN known THEN 'resolved' ELSE 'dangling' END AS outcome",
        )
    )
