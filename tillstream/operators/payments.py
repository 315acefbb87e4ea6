"""Detect payment events in the header and line change feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import MONEY, parse_amount_or_zero, parse_count
from tillstream.functions.payloads import has_field
from tillstream.functions.text import is_empty
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.changes import data_field, data_fields, decode_changes
from tillstream.sources.tables import HEADER_FEED, LINE_FEED
from tillstream.sources.validation import (
    select_accepted_records,
    select_wanted_and_malformed,
)

# String fields copied to a paid line from its order header and from the line record.
HEADER_TEXT_FIELDS = (
    "consumer_id",
    "pay_time",
    "buyer_province",
    "buyer_city",
    "order_type",
    "channel_id",
    "shop_id",
)
LINE_TEXT_FIELDS = ("item_id", "barcode", "bus_type", "store_code", "shop_type")

# Fields needed to classify a header or line change as a payment.
HEADER_PAYMENT_FIELDS = ("pay_time",)
LINE_PAYMENT_FIELDS = ("sub_order_status", "original_sub_order_id")

_LINE_NUMERIC_FIELDS = ("buy_count", "total_price", "minus_value")
_PARSED_FIELDS = (
    *HEADER_TEXT_FIELDS,
    *LINE_TEXT_FIELDS,
    *_LINE_NUMERIC_FIELDS,
    *LINE_PAYMENT_FIELDS,
)
_HEADER_ONLY_COLUMNS = ("tp", "es", *HEADER_TEXT_FIELDS)
_LINE_ONLY_COLUMNS = ("sub_order_id", *LINE_TEXT_FIELDS, *_LINE_NUMERIC_FIELDS)


def is_header_payment() -> Column:
    """Match updates that change ``pay_time`` from ``""``, and orders inserted as already paid."""
    return F.expr(
        "(tp = 'UPDATE' AND updata.pay_time = '') OR (tp = 'INSERT' AND data.pay_time != '')"
    )


def is_line_payment(settings: Settings = DEFAULTS) -> Column:
    """Match updates that move an original line (not a split or an exchange) to the paid status."""
    return (
        (F.col("tp") == "UPDATE")
        & has_field("updata", "sub_order_status")
        & (data_field("sub_order_status") == settings.paid_status)
        & is_empty(data_field("original_sub_order_id"))
    )


def is_payment(settings: Settings = DEFAULTS) -> Column:
    return F.when(F.col("topic") == HEADER_FEED, is_header_payment()).otherwise(
        is_line_payment(settings)
    )


def parse_payments_with_malformed(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse raw records from either change feed into flat payment rows, also retaining malformed records."""
    return select_wanted_and_malformed(
        decode_changes(records, *_PARSED_FIELDS), _flat_columns(), is_payment(settings)
    )


def flatten_change_records(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten all records to the ``parse_payments_with_malformed`` schema plus ``sub_order_status`` and ``is_payment``."""
    columns = [
        *_flat_columns(),
        data_field("sub_order_status"),
        is_payment(settings).alias("is_payment"),
    ]
    return select_wanted_and_malformed(
        decode_changes(records, *_PARSED_FIELDS), columns
    )


def _flat_columns() -> list[Column | str]:
    return [
        "tp",
        "es",
        "order_id",
        "sub_order_id",
        "modified_at",
        *data_fields(*HEADER_TEXT_FIELDS, *LINE_TEXT_FIELDS),
        parse_count(data_field("buy_count")).alias("buy_count"),
        parse_amount_or_zero(data_field("total_price")).alias("total_price"),
        parse_amount_or_zero(data_field("minus_value")).alias("minus_value"),
    ]


def extract_payments(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract payments from raw change records, for jobs without a quarantine. Event time is ``modified_at``.

    Most line changes are not payments, so they are filtered before parsing. A payload with no escape sequences
    cannot be a payment unless it contains the paid status other than as an old value.
    """
    payload = F.col("payload")
    new_status_pattern = r'"sub_order_status"(?<!"updata":\{"sub_order_status")'
    has_paid_status = payload.rlike(
        rf'{new_status_pattern}\s*:\s*"?\Q{settings.paid_status}\E'
    )
    candidates = records.where(
        (F.col("topic") == HEADER_FEED) | payload.contains("\\") | has_paid_status
    )
    return select_accepted_records(parse_payments_with_malformed(candidates, settings))


def header_payments(payments: DataFrame) -> DataFrame:
    """Select payments from the header feed and drop the line-only columns."""
    return payments.where(F.col("topic") == HEADER_FEED).drop(
        "topic", *_LINE_ONLY_COLUMNS
    )


def select_line_payments(payments: DataFrame) -> DataFrame:
    """Select payments from the line feed. ``deal_price`` is the line total after discount and may be negative."""
    lines = payments.where(F.col("topic") == LINE_FEED).drop(
        "topic", *_HEADER_ONLY_COLUMNS
    )
    return lines.withColumn(
        "deal_price", (F.col("total_price") - F.col("minus_value")).cast(MONEY)
    )
