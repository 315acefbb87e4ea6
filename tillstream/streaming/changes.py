"""Ingest the CDC streams into a typed change log and a mirror of the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import parse_amount, parse_count
from tillstream.functions.text import join_sorted_distinct
from tillstream.operators.ranking import last_per
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.changes import (
    CHANGE_ORDER,
    data_field,
    data_fields,
    decode_changes,
    decode_whole_changes,
)
from tillstream.sources.tables import CHANGE_FEEDS, LINE_FEED
from tillstream.sources.validation import (
    select_accepted_records,
    select_wanted_and_malformed,
)
from tillstream.streaming.feeds import build_ingest_stage, open_feeds
from tillstream.streaming.runner import run

__all__ = ["change_log_landing_stream", "order_lines_mirror_stream"]


def change_log_landing_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode both CDC streams into the typed, replayable ``change_log``.

    Writes one row per valid change, including late and duplicate ones. Malformed records go to
    ``change_log_quarantine``. ``changed_fields`` lists the keys of ``updata``. The log stores the full ``data`` and
    ``updata`` maps so downstream jobs need not parse the JSON again. Returns the log without those two maps.
    """
    out = Output(spark, output)
    summary_columns = [
        "tp",
        "es",
        "order_id",
        "sub_order_id",
        "modified_at",
        "changed_fields",
    ]
    decoded = decode_whole_changes(open_feeds(source, out, settings, *CHANGE_FEEDS))
    parsed = select_wanted_and_malformed(
        decoded.withColumn(
            "changed_fields", join_sorted_distinct(F.map_keys("updata"))
        ),
        [*summary_columns, "data", "updata"],
    )
    log = out.log("change_log", select_accepted_records(parsed).schema)
    run(
        out,
        settings,
        build_ingest_stage("change_log", parsed, source, out, settings, log.append),
    )
    return log.read().select("topic", "record_id", *summary_columns)


def order_lines_mirror_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each line's latest change into the ``order_lines`` table and return the non-deleted lines.

    Deleted lines are kept as tombstones (``tp`` is DELETE), so an older, late-arriving change cannot restore them.
    """
    out = Output(spark, output)
    columns = [
        "tp",
        "sub_order_id",
        "order_id",
        "modified_at",
        *data_fields("item_id", "sub_order_status"),
        parse_count(data_field("buy_count")).alias("buy_count"),
        parse_amount(data_field("total_price")).alias("total_price"),
    ]
    records = open_feeds(source, out, settings, LINE_FEED)
    parsed = select_wanted_and_malformed(
        decode_changes(
            records, "item_id", "sub_order_status", "buy_count", "total_price"
        ),
        columns,
    )
    table = out.table(
        "order_lines",
        select_accepted_records(parsed).drop("topic").schema,
        ["sub_order_id"],
        newest_by=CHANGE_ORDER,
    )

    def upsert_latest_changes(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(last_per(batch_df, ["sub_order_id"], CHANGE_ORDER), batch_id)

    run(
        out,
        settings,
        build_ingest_stage(
            "order_lines", parsed, source, out, settings, upsert_latest_changes
        ),
    )
    return (
        table.read()
        .where("tp != 'DELETE'")
        .select(
            "sub_order_id",
            "order_id",
            "item_id",
            "sub_order_status",
            "buy_count",
            "total_price",
            "modified_at",
            "record_id",
        )
    )
