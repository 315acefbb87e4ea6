"""The lookup table: several dimensions in one key-value table, each under its own key prefix."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.settings import Settings
from tillstream.sinks.table import read_table
from tillstream.sources.tables import read_input

ENTRIES_TABLE = "lookup_entries"

# Key prefix for each dimension. The ID is appended with no separator.
KEY_PREFIXES = {
    "adjustment": "t_detail_expand_order",
    "buyer": "t_product_detail_new",
    "department": "bas_dapt_buyer_relation",
    "category": "t_item_new",
    "brand": "t_item_bc",
    "item_name": "item_name_cache",
}

CORRECTION_ORDER = ("changed_at", "change_id")


def lookup_key(dimension: str, lookup_id: Column | str) -> Column:
    """Build the lookup key for an ID in a dimension. A null ID yields a null key."""
    return F.concat(F.lit(KEY_PREFIXES[dimension]), lookup_id)


def in_dimension(*dimensions: str) -> Column:
    """Check whether ``lookup_key`` belongs to any of the given dimensions."""
    return reduce(
        or_, [F.col("lookup_key").startswith(KEY_PREFIXES[dim]) for dim in dimensions]
    )


def pivot_dimensions(entries: DataFrame, *dimensions: str) -> DataFrame:
    """Pivot dimensions that share IDs into one row per ``lookup_id``, with a ``<dimension>_value`` column for each."""
    id_columns = [
        F.when(
            in_dimension(dim), F.substr("lookup_key", F.lit(len(KEY_PREFIXES[dim]) + 1))
        )
        for dim in dimensions
    ]
    value_columns = {
        f"{dim}_value": F.when(in_dimension(dim), F.col("lookup_value"))
        for dim in dimensions
    }
    df = entries.where(in_dimension(*dimensions)).withColumns(
        {"lookup_id": F.coalesce(*id_columns), **value_columns}
    )
    if len(dimensions) == 1:
        # Rows with the same key are exact duplicates, and distinct() avoids the sort that max() on strings requires.
        return df.select("lookup_id", *value_columns).distinct()
    return df.groupBy("lookup_id").agg(
        *[F.max(name).alias(name) for name in value_columns]
    )


def read_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read the bulk-loaded lookup entries."""
    return read_input(spark, source, ENTRIES_TABLE)


def read_current_entries(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Read the maintained lookup table if one is configured, otherwise the bulk-loaded entries."""
    if settings.lookup_table:
        return read_table(spark, settings.lookup_table).select(
            "lookup_key", "lookup_value"
        )
    return read_entries(spark, source)


def read_corrections(spark: SparkSession, source: str) -> DataFrame:
    return filter_valid_corrections(read_input(spark, source, "lookup_changes"))


def filter_valid_corrections(changelog: DataFrame) -> DataFrame:
    """Return the single-key set and delete operations. Deletes have ``present`` set to false and a null value."""
    is_set = F.col("op") == "set"
    return (
        changelog.where(F.col("op").isin("set", "del"))
        .withColumns(
            {"present": is_set, "lookup_value": F.when(is_set, F.col("lookup_value"))}
        )
        .drop("op")
    )
