"""Record validation and quarantine helpers.

Decoders keep every record and add a ``reason`` column: null if the record is valid, otherwise its first failed check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import is_empty

QUARANTINE_COLUMNS = (
    "topic",
    "record_id",
    "partition_no",
    "offset_no",
    "arrived_at",
    "reason",
    "payload",
)


def rejection_reason(**rejection_rules: Column) -> Column:
    """Return the name of the first matching rule. Empty and non-JSON-object payloads are always checked first."""
    reason = F.when(is_empty("payload"), "empty_payload").when(
        F.isnull("body"), "not_json_object"
    )
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    return reason


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records, dropping the ``reason`` column."""
    return decoded.where("reason IS NULL").drop("reason")


def select_accepted_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records, dropping the columns that only the quarantine table needs."""
    return filter_valid_records(decoded).drop("partition_no", "offset_no", "payload")


def select_quarantine_records(decoded: DataFrame) -> DataFrame:
    """Return the malformed records in the quarantine schema: record metadata, rejection reason and raw payload."""
    return decoded.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def select_wanted_and_malformed(
    decoded: DataFrame, columns: Sequence[Column | str], predicate: Column | None = None
) -> DataFrame:
    """Select the quarantine columns and ``columns`` from records that are malformed or match ``predicate``, if given.

    The result is small enough to materialize, so the JSON is parsed once for both the job and its quarantine table.
    """
    is_malformed = F.isnotnull("reason")
    filtered = decoded if predicate is None else decoded.where(is_malformed | predicate)
    return filtered.withColumn(
        "payload", F.when(is_malformed, F.col("payload"))
    ).select(*QUARANTINE_COLUMNS, *columns)
