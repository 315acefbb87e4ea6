"""Merge-on-read upserts into plain Parquet, for clusters without a table format that supports MERGE.

Each write atomically adds a version folder whose metadata lists the folders in that snapshot. Upserts store only the
changed rows, and reads deduplicate to the latest row per key. Concurrent writers are not supported.

Keyed tables are hash-bucketed on the first key column and sorted by key. Key lookups therefore benefit from bucket
pruning and Parquet page skipping, and compaction can run on a few buckets at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate, pairwise
from math import ceil
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.frames import empty_frame, union_all
from tillstream.operators.ranking import last_per
from tillstream.storage import Folder, ScratchFolder, materialize

# Session config for the bucket count of a new keyed table. Defaults to the shuffle partition count, capped at 32.
TABLE_BUCKETS_CONF = "spark.tillstream.tableBuckets"
_DEFAULT_BUCKETS = 32

# Part count at which a bucket is eligible for compaction. A write compacts at most ceil(buckets / COMPACT_AT) buckets.
COMPACT_AT = 8

# Pruning limits: the key count at which pruning stops paying off, and the maximum number of ranges in the filter.
_MAX_PRUNING_KEYS = 200_000
_MAX_KEY_RANGES = 32

_BUCKET_COLUMN = "_bucket"
_METADATA_FILE = "_table.json"
_VERSION_FOLDER_PATTERN = re.compile(r"write-(\d+)")

# Maps each bucket subfolder to the versions holding its rows, newest first. Single-bucket tables have no subfolders.
_Parts = Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class _TableVersion:
    """Snapshot metadata for version ``number`` of a table."""

    number: int = 0
    delivery: int | None = None
    label: str | None = None
    buckets: int = 1
    parts: _Parts = field(default_factory=dict)

    def writes(self) -> set[int]:
        return {self.number}.union(*self.parts.values())


class Table:
    """A Parquet table with primary key ``keys``. A ``small`` table is neither bucketed nor sorted.

    The last write wins, unless ``newest_by`` is set: then the row with the greatest values in those columns wins,
    regardless of write order. Writes that pass a batch ID as ``delivery`` are skipped when that batch is replayed.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        small: bool = False,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.small = small
        self._written: dict[int, ScratchFolder] = {}

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path`` from its stored metadata."""
        folder = Folder(spark, path)
        if not (versions := _list_versions(folder)):
            raise FileNotFoundError(f"no table has been written to {path}")
        metadata = _read_metadata(folder, versions[0])
        return cls(
            folder,
            StructType.fromJson(metadata["schema"]),
            metadata["keys"],
            metadata["newest_by"],
        )

    def exists(self) -> bool:
        return bool(_list_versions(self.folder))

    def label(self) -> str | None:
        """Return the label set by the last ``replace``."""
        return self._version().label

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        ``matching`` filters the result and prunes the scan to the given keys. It must include the first key column,
        which must be a string, and may include others. ``before`` is a batch ID whose own write is excluded, so a
        replay reads the same snapshot as the first attempt.
        """
        version = self._version(before)
        if version.parts and matching is not None:
            keys_df = materialize(matching.dropna().distinct())
            df = self._scan_around(keys_df, version).join(
                keys_df, keys_df.columns, "left_semi"
            )
        else:
            df = self._scan(version.parts)
        if any(len(writes) > 1 for writes in version.parts.values()):
            df = self._newest(df)
        return df.where("_deleted IS NULL").select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        delivery: int | None = None,
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``partition_by`` is only supported for tables without keys."""
        current = self._version()
        self._write(
            df.select(*self.schema.names),
            current,
            replace(current, label=label, parts={}),
            delivery,
            partition_by,
        )

    def upsert(
        self,
        df: DataFrame,
        delivery: int | None = None,
        *,
        delete: DataFrame | None = None,
        keep: Column | None = None,
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``df``, which must be unique on the key.

        ``keep`` is a retention predicate: keys that fail it are not written, and stored ones are dropped on compaction.
        """
        current = self._version()
        to_compact = self._due_for_compaction(current)
        retained = {
            bucket: writes[len(to_compact.get(bucket, ())) :]
            for bucket, writes in current.parts.items()
        }
        retained = {bucket: writes for bucket, writes in retained.items() if writes}

        changes = [df.select(*self.schema.names)]
        if delete is not None:
            changes.append(delete.select(*self.keys, F.lit(True).alias("_deleted")))
        merged = union_all(
            [
                self._scan(to_compact),
                union_all(changes).withColumn("_write", F.lit(current.number + 1)),
            ]
        )
        if to_compact or delete is not None:
            # Keep a tombstone only while its bucket has older parts that could contain the deleted key.
            merged = self._newest(merged).where(
                F.isnull("_deleted") | self._subfolder(current).isin(*retained)
            )
        self._write(
            merged if keep is None else merged.where(keep),
            current,
            replace(current, parts=retained),
            delivery,
        )

    def _version(self, before: int | None = None) -> _TableVersion:
        for number in _list_versions(self.folder):
            version = _TableVersion(**_read_metadata(self.folder, number)["version"])
            if before is None or version.delivery != before:
                return version
        if self.small or not self.keys:
            return _TableVersion()
        conf = self.folder.spark.conf
        default_buckets = min(
            int(conf.get("spark.sql.shuffle.partitions")), _DEFAULT_BUCKETS
        )
        return _TableVersion(
            buckets=int(conf.get(TABLE_BUCKETS_CONF, str(default_buckets)))
        )

    def _bucket(self, version: _TableVersion) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), version.buckets)

    def _subfolder(self, version: _TableVersion) -> Column:
        return (
            F.concat(F.lit(f"{_BUCKET_COLUMN}="), self._bucket(version))
            if version.buckets > 1
            else F.lit("")
        )

    def _part(self, number: int, subfolder: str) -> Folder:
        return self.folder / _version_folder_name(number) / subfolder

    def _scan(self, parts: _Parts) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_write", "long")
            .add("_deleted", "boolean")
        )
        paths = [
            self._part(number, bucket).path
            for bucket, writes in parts.items()
            for number in writes
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def _scan_around(self, keys_df: DataFrame, version: _TableVersion) -> DataFrame:
        """Scan the buckets and key ranges that cover ``keys_df``. The result may include other keys."""
        key_buckets = (
            keys_df.select(self.keys[0], self._subfolder(version))
            .distinct()
            .limit(_MAX_PRUNING_KEYS)
            .toArrow()
        )
        if len(key_buckets) == _MAX_PRUNING_KEYS:
            return self._scan(version.parts)
        parts_to_scan = {
            bucket: version.parts.get(bucket, [])
            for bucket in key_buckets[1].unique().to_pylist()
        }
        predicates = [
            F.col(self.keys[0]).between(*bounds)
            for bounds in _compute_key_ranges(sorted(key_buckets[0].to_pylist()))
        ]
        return self._scan(parts_to_scan).where(reduce(or_, predicates, F.lit(False)))

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per(
            df, self.keys, [*self.newest_by, "_write", F.isnull("_deleted")]
        )

    def _due_for_compaction(self, version: _TableVersion) -> _Parts:
        """Select the newest parts of the most fragmented buckets, leaving old parts larger than all newer ones combined."""
        candidates = [
            bucket
            for bucket, writes in version.parts.items()
            if len(writes) >= COMPACT_AT
        ]
        candidates.sort(key=lambda bucket: len(version.parts[bucket]), reverse=True)
        to_compact = {}
        for bucket in candidates[: ceil(version.buckets / COMPACT_AT)]:
            sizes = [
                self._part(number, bucket).size() for number in version.parts[bucket]
            ]
            eligible_indices = [
                i
                for i, newer_size in enumerate(accumulate(sizes[:-1]), 1)
                if sizes[i] <= newer_size
            ]
            if eligible_indices:
                to_compact[bucket] = version.parts[bucket][: eligible_indices[-1] + 1]
        return to_compact

    def _write(
        self,
        df: DataFrame,
        current: _TableVersion,
        base: _TableVersion,
        delivery: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit the next version after ``current``, consisting of the parts in ``base`` plus ``df``."""
        if delivery is not None and delivery == current.delivery:
            return
        number = current.number + 1
        bucketed = current.buckets > 1
        if bucketed:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(current)).orderBy(
                _BUCKET_COLUMN, *self.keys
            )
            partition_by = [_BUCKET_COLUMN]
        with self.folder.adding(_version_folder_name(number)) as staging:
            df.write.partitionBy(*partition_by).parquet(staging.path)
            written_buckets = (
                [name for name in staging.names() if name.startswith(_BUCKET_COLUMN)]
                if bucketed
                else [""]
            )
            parts = {
                **base.parts,
                **{
                    bucket: [number, *base.parts.get(bucket, ())]
                    for bucket in written_buckets
                },
            }
            version = asdict(
                replace(base, number=number, delivery=delivery, parts=parts)
            )
            metadata = {
                "schema": self.schema.jsonValue(),
                "keys": self.keys,
                "newest_by": self.newest_by,
            }
            staging.write_text(
                _METADATA_FILE, json.dumps(metadata | {"version": version})
            )
        # Retain the previous snapshot for in-flight readers and batch replays.
        for superseded in self._written.keys() - current.writes():
            self._written.pop(superseded).remove()
        self._written[number] = staging


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``."""
    return Table.at(spark, path).read()


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders referenced by neither the current nor the previous table version.

    A run only cleans up its own writes. Folders left by earlier runs are listed here for the table owner to delete.
    """
    folder = Folder(spark, path)
    versions = _list_versions(folder)
    referenced = set().union(
        *[
            _TableVersion(**_read_metadata(folder, number)["version"]).writes()
            for number in versions[:2]
        ]
    )
    return [
        (folder / _version_folder_name(number)).path
        for number in versions
        if number not in referenced
    ]


def _version_folder_name(number: int) -> str:
    return f"write-{number:08d}"


def _list_versions(folder: Folder) -> list[int]:
    """Return the committed version numbers, newest first."""
    return sorted(
        (
            int(match[1])
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, folder.names())
            if match
        ),
        reverse=True,
    )


def _read_metadata(folder: Folder, number: int) -> dict:
    return json.loads((folder / _version_folder_name(number)).read_text(_METADATA_FILE))


def _compute_key_ranges(keys: Sequence[str]) -> list[tuple[str, str]]:
    """Group sorted keys into inclusive (min, max) ranges, splitting where adjacent keys share the shortest prefix."""
    split_points = sorted(
        range(1, len(keys)), key=lambda i: len(commonprefix(keys[i - 1 : i + 1]))
    )
    boundaries = sorted({0, *split_points[: _MAX_KEY_RANGES - 1], len(keys)})
    return [(keys[start], keys[end - 1]) for start, end in pairwise(boundaries)]
