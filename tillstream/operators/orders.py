"""Extract order creation and first payment events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import add_seconds
from tillstream.operators.payments import HEADER_PAYMENT_FIELDS, is_header_payment
from tillstream.settings import Settings
from tillstream.sources.changes import CHANGE_ORDER, data_field, decode_changes
from tillstream.sources.validation import select_accepted_records


def extract_order_events(records: DataFrame, *fields: str) -> DataFrame:
    """Extract creation and payment events from raw header records. An order inserted as paid counts as both.

    ``opening`` holds an insert's ``CHANGE_ORDER`` columns and its ``fields``; ``paid_at`` is the payment timestamp.
    """
    changes = select_accepted_records(
        decode_changes(records, *HEADER_PAYMENT_FIELDS, *fields)
    )
    creation_event = F.struct(
        *CHANGE_ORDER, *[data_field(name).alias(name) for name in fields]
    )
    return changes.where((F.col("tp") == "INSERT") | is_header_payment()).select(
        "order_id",
        F.when(F.col("tp") == "INSERT", creation_event).alias("opening"),
        F.when(is_header_payment(), F.col("modified_at")).alias("paid_at"),
    )


def get_first_events(events: DataFrame) -> DataFrame:
    """Return one row per order with its earliest ``opening`` and ``paid_at``, either of which may be null."""
    return events.groupBy("order_id").agg(
        F.min("opening").alias("opening"), F.min("paid_at").alias("paid_at")
    )


def is_paid_in_time(settings: Settings) -> Column:
    """Check whether a ``get_first_events`` row was paid by its creation time plus the timeout. Never null."""
    deadline = add_seconds("opening.modified_at", settings.payment_timeout_seconds)
    return (F.col("paid_at") <= deadline).eqNullSafe(True)
