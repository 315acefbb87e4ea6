"""Batch jobs that build enriched paid lines from order change records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.text import UNKNOWN, or_default
from tillstream.operators.enrichment import (
    LOOKED_UP_FIELDS,
    parse_department_fields,
    enrich,
    serialize_enriched_line,
    to_message_fields,
)
from tillstream.operators.lookups import LookupsAsOf, load_current_lookups
from tillstream.operators.payments import (
    header_payments,
    select_line_payments,
    extract_payments,
    parse_payments_with_malformed,
)
from tillstream.operators.ranking import first_per
from tillstream.operators.sales import deduplicate_sales
from tillstream.operators.window_join import join_paid_lines, with_nearest_header
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.changes import CHANGE_ORDER
from tillstream.sources.lookups import read_corrections, read_entries
from tillstream.sources.sales import LINE_FIELDS, read_sales
from tillstream.sources.tables import CHANGE_FEEDS, HEADER_FEED, LINE_FEED, read_feed
from tillstream.storage import materialize

__all__ = [
    "paid_order_changes",
    "paid_line_changes",
    "paid_lines_backfill",
    "paid_lines_live_lookups",
    "paid_lines_recovered",
    "paid_lines_repair_defaults",
]


def read_payments(
    spark: SparkSession, source: str, settings: Settings, *topics: str
) -> DataFrame:
    """Read the payment events from the given stored change feeds."""
    return extract_payments(read_feed(spark, source, *topics), settings)


def paid_order_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the change records in which an order transitions to paid.

    One row per update that sets a ``pay_time`` that was ``""``, and per order inserted as already paid. Redelivered
    messages are not deduplicated. This is the header side of the paid-line join.
    """
    headers = header_payments(read_payments(spark, source, DEFAULTS, HEADER_FEED))
    return headers.select(
        "record_id",
        "tp",
        "order_id",
        "consumer_id",
        "shop_id",
        "pay_time",
        "modified_at",
    )


def paid_line_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the change records in which an original line transitions to paid, with its price after discount.

    One row per update that moves a line to the paid status, unless the line came from a split or an exchange. Both
    prices are line totals; an invalid amount counts as 0 and an invalid unit count is null. This is the line side of
    the paid-line join.
    """
    lines = select_line_payments(read_payments(spark, source, settings, LINE_FEED))
    return lines.select(
        "record_id",
        "order_id",
        "sub_order_id",
        "item_id",
        "modified_at",
        "buy_count",
        "total_price",
        "deal_price",
    )


def paid_lines_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild every enriched paid line from the stored change feeds.

    A line counts as paid when its payment and its order's fall in the same sliding window. Redeliveries and repeat
    payments are deduplicated by sub-order. Overwrites the tables ``paid_lines`` and ``quarantine``.
    """
    out = Output(spark, output)
    payments = out.quarantine(
        parse_payments_with_malformed(read_feed(spark, source, *CHANGE_FEEDS), settings)
    )
    lines = enrich(
        join_paid_lines(payments, settings),
        load_current_lookups(spark, source, settings),
    )
    return out.save("paid_lines", to_message_fields(lines)).select(*LINE_FIELDS)


def paid_lines_live_lookups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the paid lines using point-in-time lookups as of each line's join time.

    This reproduces the values the live job used, whereas a plain backfill applies one snapshot of the lookups to all
    history. Overwrites the tables ``paid_lines`` and ``quarantine``.
    """
    out = Output(spark, output)
    payments = out.quarantine(
        parse_payments_with_malformed(read_feed(spark, source, *CHANGE_FEEDS), settings)
    )
    lookups = LookupsAsOf(
        read_entries(spark, source),
        read_corrections(spark, source),
        "sub_order_id",
        "joined_at",
    )
    lines = enrich(join_paid_lines(payments, settings), lookups).withColumnRenamed(
        "joined_at", "looked_up_at"
    )
    saved = out.save("paid_lines", to_message_fields(lines, "looked_up_at"))
    return saved.select("sub_order_id", "looked_up_at", "deal_price", *LOOKED_UP_FIELDS)


def paid_lines_recovered(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the paid lines that the window join dropped because their order's payment fell outside the window.

    Each unmatched sub-order's first payment is joined to its order's nearest header payment, ``gap_seconds`` earlier,
    and enriched as usual. The result does not overlap with the backfill. Overwrites the table ``recovered_lines``,
    whose column ``value`` is the JSON message.
    """
    payments = materialize(read_payments(spark, source, settings, *CHANGE_FEEDS))
    first_payments = first_per(
        select_line_payments(payments), ["sub_order_id"], CHANGE_ORDER
    )
    unmatched = first_payments.join(
        join_paid_lines(payments, settings), "sub_order_id", "left_anti"
    )
    lines = enrich(
        with_nearest_header(unmatched, header_payments(payments)),
        load_current_lookups(spark, source, settings),
    )
    recovered = lines.select(*LINE_FIELDS, "gap_seconds", serialize_enriched_line())
    return Output(spark, output).save("recovered_lines", recovered).drop("value")


def paid_lines_repair_defaults(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry the lookups for fields published with the default "-1", and publish the lines that change.

    Resolved fields keep their published values, even if the lookups now differ, except that the department is
    refreshed when the buyer is repaired. Overwrites the table ``corrections``, whose column ``value`` is the JSON
    message.
    """
    passthrough_fields = [
        name for name in LINE_FIELDS if name not in ("sub_order_id", *LOOKED_UP_FIELDS)
    ]
    published = F.struct(
        *[or_default(name).alias(name) for name in LOOKED_UP_FIELDS]
    ).alias("published")
    lines = deduplicate_sales(
        read_sales(spark, source, *LINE_FIELDS), *passthrough_fields, published
    )

    def fill_unknown(name: str, lookup_column: str) -> Column:
        return F.coalesce(
            F.nullif(f"published.{name}", F.lit(UNKNOWN)), or_default(lookup_column)
        )

    lookups = load_current_lookups(spark, source, settings)
    lines = lookups.attach(
        lines, buyer="barcode", category="item_id", brand="item_id"
    ).withColumns(
        {
            "buyer": fill_unknown("buyer", "buyer_value"),
            "cid1": fill_unknown("cid1", "category_value"),
            "brand_id": fill_unknown("brand_id", "brand_value"),
        }
    )
    is_dept_stale = (F.col("buyer") != F.col("published.buyer")) | (
        F.col("published.dept_id") == UNKNOWN
    )
    lines = lookups.attach(lines, department="buyer").withColumns(
        {
            name: F.when(is_dept_stale, value).otherwise(F.col(f"published.{name}"))
            for name, value in parse_department_fields("department_value").items()
        }
    )

    changed_count = sum(
        (F.col(name) != F.col(f"published.{name}")).cast("int")
        for name in LOOKED_UP_FIELDS
    )
    repaired = lines.withColumn("changed_fields", changed_count).where(
        "changed_fields > 0"
    )
    corrections = repaired.select(
        "sub_order_id",
        "record_id",
        *LOOKED_UP_FIELDS,
        "changed_fields",
        serialize_enriched_line(),
    )
    return Output(spark, output).save("corrections", corrections).drop("value")
