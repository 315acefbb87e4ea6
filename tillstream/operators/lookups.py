"""Dimension lookups against the current snapshot of the key space, or as of each row's timestamp."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.ranking import last_per
from tillstream.operators.timeline import Timeline, last_non_null
from tillstream.settings import Settings
from tillstream.sources.lookups import (
    KEY_PREFIXES,
    pivot_dimensions,
    in_dimension,
    lookup_key,
    read_current_entries,
)
from tillstream.storage import materialize

# Session config: the maximum size, in bytes, of a dimension to broadcast.
MAX_BROADCAST_BYTES = "spark.tillstream.maxLookupBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = str(64 * 1024 * 1024)
_ROW_OVERHEAD_BYTES = 64


class Lookups(Protocol):
    def attach(self, df: DataFrame, **ids: str) -> DataFrame:
        """For each ``dimension=id_column``, add the raw value as ``<dimension>_value``, or null if unmatched."""


class CurrentLookups:
    """Lookups against a single snapshot of the key space.

    Dimension sizes are estimated up front, and small dimensions are broadcast. Larger ones, such as adjustments,
    which grow with order volume, are materialized and shuffle-joined so that adaptive execution splits skewed keys.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries
        self.max_broadcast = int(
            entries.sparkSession.conf.get(
                MAX_BROADCAST_BYTES, _DEFAULT_MAX_BROADCAST_BYTES
            )
        )
        row_bytes = (
            F.octet_length(F.concat_ws("", "lookup_key", "lookup_value"))
            + _ROW_OVERHEAD_BYTES
        )
        [sizes] = entries.agg(
            *[
                F.zeroifnull(F.sum(F.when(in_dimension(name), row_bytes)))
                for name in KEY_PREFIXES
            ]
        ).collect()
        self.bytes = dict(zip(KEY_PREFIXES, sizes))

    def attach(self, df: DataFrame, **ids: str) -> DataFrame:
        for id_column, dimensions in _group_dimensions_by_join_key(ids).items():
            lookup_df = pivot_dimensions(self.entries, *dimensions).withColumnRenamed(
                "lookup_id", id_column
            )
            lookup_df = (
                F.broadcast(lookup_df)
                if self._fit_broadcast(dimensions)
                else materialize(lookup_df)
            )
            df = df.join(lookup_df, id_column, "left")
        return df

    def _fit_broadcast(self, dimensions: list[str]) -> bool:
        return sum(self.bytes[name] for name in dimensions) <= self.max_broadcast


def load_current_lookups(
    spark: SparkSession, source: str, settings: Settings
) -> CurrentLookups:
    return CurrentLookups(read_current_entries(spark, source, settings))


def _group_dimensions_by_join_key(ids: dict[str, str]) -> dict[str, list[str]]:
    """Group dimensions by id column so that each group needs only one join."""
    return {
        column: [name for name in ids if ids[name] == column] for column in ids.values()
    }


def build_key_changelog(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union the bulk load with the corrections. Bulk entries become set operations with no timestamp and sort first."""
    return union_all([entries.withColumn("present", F.lit(True)), corrections])


def build_key_history(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each key's latest state per ``changed_at``, which is null for the bulk-loaded value."""
    return last_per(
        build_key_changelog(entries, corrections),
        ["lookup_key", "changed_at"],
        ["change_id"],
    ).drop("change_id")


class LookupsAsOf:
    """Point-in-time lookups as of each row's ``time_column``. Rows must be unique on ``row_id_column``.

    Lookup requests and key states are unioned into one timeline per key, so the cost for a frequently requested,
    frequently updated key is the sum of the two counts rather than their product.
    """

    def __init__(
        self,
        entries: DataFrame,
        corrections: DataFrame,
        row_id_column: str,
        time_column: str,
    ):
        self.states = build_key_history(entries, corrections).select(
            "lookup_key",
            F.col("changed_at").alias(time_column),
            F.struct("lookup_value").alias("state"),
        )
        self.row_id = row_id_column
        self.moment = time_column

    def attach(self, df: DataFrame, **ids: str) -> DataFrame:
        df = materialize(df)
        key_structs = [
            F.struct(F.lit(name), lookup_key(name, id_column))
            for name, id_column in ids.items()
        ]
        requests = df.select(
            self.row_id,
            self.moment,
            F.inline(F.array(*key_structs)).alias("dimension", "lookup_key"),
        )
        states = self.states.where(in_dimension(*ids))
        # State rows have a null row id, so they sort before requests with the same timestamp.
        events = union_all([states, requests.where("lookup_key IS NOT NULL")])
        resolved_values = (
            Timeline.of(events, ["lookup_key"], [self.moment, self.row_id])
            .scan(answer=last_non_null("state"))
            .rows.where("dimension IS NOT NULL")
            .groupBy(self.row_id)
            .agg(
                *[
                    F.max(
                        F.when(F.col("dimension") == name, F.col("answer.lookup_value"))
                    )
                    for name in ids
                ]
            )
            .toDF(self.row_id, *[f"{name}_value" for name in ids])
        )
        return df.join(resolved_values, self.row_id, "left")
