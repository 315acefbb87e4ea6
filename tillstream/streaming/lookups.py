"""Maintain lookup data and query it from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import empty_frame
from tillstream.operators.lookups import CurrentLookups, build_key_changelog
from tillstream.operators.ranking import last_per
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sinks.table import Table
from tillstream.sources.lookups import (
    CORRECTION_ORDER,
    ENTRIES_TABLE,
    in_dimension,
    lookup_key,
    read_entries,
)
from tillstream.sources.tables import SCHEMAS, get_size_and_fingerprint
from tillstream.storage import materialize
from tillstream.streaming.feeds import open_corrections
from tillstream.streaming.runner import Stage, run

__all__ = ["lookup_merge_stream"]

# Session config: the maximum total file size, in bytes, of a bulk load that a stream caches in executor memory.
MAX_CACHED_BYTES_CONF = "spark.tillstream.maxCachedLookupBytes"
_DEFAULT_MAX_CACHED_BYTES = str(8 * 1024 * 1024)


class LiveLookups:
    """Provide current lookups for each micro-batch, at a cost that scales with batch size rather than total keys.

    The bulk load is reloaded only when its files change. A small load is cached. A large load is copied to the
    ``lookups`` table, which is sorted by key so that a micro-batch reads only the pages around the keys it needs.
    A configured ``lookup_table`` already has this layout and is read directly.
    """

    def __init__(self, source: str, out: Output, settings: Settings):
        self.spark = out.spark
        self.source = source
        self.maintained = settings.lookup_table
        self._copy = out.table("lookups", SCHEMAS[ENTRIES_TABLE], ["lookup_key"])
        self._cached: dict[str, CurrentLookups] = {}

    def for_rows(self, batch_df: DataFrame, **ids: str) -> CurrentLookups:
        """Return lookups covering at least all departments and the batch's IDs for each ``dimension=id_column``."""
        if self.maintained:
            return _fetch_batch_lookups(
                Table.at(self.spark, self.maintained), batch_df, ids
            )
        size_bytes, fingerprint = get_size_and_fingerprint(
            self.spark, self.source, ENTRIES_TABLE
        )
        if size_bytes <= int(
            self.spark.conf.get(MAX_CACHED_BYTES_CONF, _DEFAULT_MAX_CACHED_BYTES)
        ):
            return self._cached.get(fingerprint) or self._cache(fingerprint)
        if self._copy.label() != fingerprint:
            self._copy.replace(
                read_entries(self.spark, self.source).distinct(), label=fingerprint
            )
        return _fetch_batch_lookups(self._copy, batch_df, ids)

    def _cache(self, fingerprint: str) -> CurrentLookups:
        for stale_lookups in self._cached.values():
            stale_lookups.entries.unpersist()
        # The fingerprint column prevents Spark from reusing this cache for later reads of the same path.
        entries = (
            read_entries(self.spark, self.source)
            .withColumn("fingerprint", F.lit(fingerprint))
            .persist()
        )
        self._cached = {fingerprint: CurrentLookups(entries)}
        return self._cached[fingerprint]


def _fetch_batch_lookups(
    table: Table, batch_df: DataFrame, ids: dict[str, str]
) -> CurrentLookups:
    keys = F.array(
        *[lookup_key(dimension, id_column) for dimension, id_column in ids.items()]
    )
    matched_entries = table.read(
        matching=batch_df.select(F.explode(keys).alias("lookup_key"))
    )
    return CurrentLookups(
        materialize(
            matched_entries.unionByName(table.read().where(in_dimension("department")))
        )
    )


def lookup_merge_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Initialize the ``live_lookups`` table from the bulk load and upsert streaming corrections into it.

    Set ``Settings.lookup_table`` to this table so the paid-line stream sees each correction in its next micro-batch.
    A deleted key remains as a tombstone, with ``present`` false and no value, so that an older, late-arriving
    correction cannot restore it. Returns the keys that are present.
    """
    out = Output(spark, output)
    corrections = open_corrections(source, out, settings)
    table = out.table(
        "live_lookups", corrections.schema, ["lookup_key"], newest_by=CORRECTION_ORDER
    )
    if not table.exists():
        table.replace(
            build_key_changelog(
                read_entries(spark, source).distinct(),
                empty_frame(spark, corrections.schema),
            )
        )

    def upsert_corrections(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(last_per(batch_df, ["lookup_key"], CORRECTION_ORDER), batch_id)

    run(out, settings, Stage("live_lookups", corrections, upsert_corrections))
    return (
        table.read().where("present").select("lookup_key", "lookup_value", "changed_at")
    )
