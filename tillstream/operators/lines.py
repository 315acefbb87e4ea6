"""Current state and outcomes of orders and order lines, derived from their change records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import parse_amount_or_zero
from tillstream.operators.payments import LINE_PAYMENT_FIELDS, is_line_payment
from tillstream.operators.ranking import last_per
from tillstream.settings import Settings
from tillstream.sources.changes import CHANGE_ORDER, data_field, decode_changes
from tillstream.sources.validation import select_accepted_records


def get_current_rows(changes: DataFrame, key_col: str) -> DataFrame:
    """Return the latest change per key, excluding deleted rows. Late or replayed changes never override newer ones."""
    return last_per(changes, [key_col], CHANGE_ORDER).where("tp != 'DELETE'")


def extract_line_events(records: DataFrame, settings: Settings) -> DataFrame:
    """Extract the ``payment``, if any, and the resulting ``state`` of each change in the raw line records.

    Both structs start with the ``CHANGE_ORDER`` columns, so they sort in change order.
    """
    payment = F.struct(
        *CHANGE_ORDER,
        data_field("item_id").alias("item_id"),
        parse_amount_or_zero(data_field("total_price")).alias("gross"),
        parse_amount_or_zero(data_field("minus_value")).alias("discount"),
    )
    is_refunded = data_field("sub_order_status").eqNullSafe(settings.refunded_status)
    return select_accepted_records(
        decode_changes(
            records, *LINE_PAYMENT_FIELDS, "item_id", "total_price", "minus_value"
        )
    ).select(
        "sub_order_id",
        F.when(is_line_payment(settings), payment).alias("payment"),
        F.struct(*CHANGE_ORDER, is_refunded.alias("refunded")).alias("state"),
    )


def outcome_aggregates() -> list[Column]:
    """Return aggregates for a line's first ``payment`` and latest ``state``.

    Their results can be merged with further events in any order.
    """
    return [F.min("payment").alias("payment"), F.max("state").alias("state")]


def aggregate_line_outcomes(events: DataFrame) -> DataFrame:
    return events.groupBy("sub_order_id").agg(*outcome_aggregates())
