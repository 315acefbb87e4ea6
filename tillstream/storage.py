"""Directory utilities for the cluster's shared file system, and scratch storage for intermediate results."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import configured, is_local, filter_unset_options

logger = logging.getLogger(__name__)


class Folder:
    """A path on any Spark-writable file system that supports atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file`` scheme, such as a local disk or network mount."""
        return self._files.getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def adding(self, name: str) -> Iterator[ScratchFolder]:
        """Yield a staging folder that is atomically renamed to ``name`` on success and removed on failure."""
        staging_folder = ScratchFolder(self, "_draft")
        try:
            yield staging_folder
            staging_folder.rename(self / name)
        except BaseException:
            staging_folder.remove()
            raise
        logger.info("wrote %s", staging_folder.path)


class ScratchFolder(Folder):
    """A uniquely named folder owned by this run. Only scratch folders support removal."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")

    def rename(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot publish {target.path}")
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._location)


_run_folders: dict[str, ScratchFolder] = {}
_scratch_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()

# Without this, Spark retains a finished query's shuffle files until the JVM runs garbage collection.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A write task skips sorting by partition as long as it needs fewer concurrent file writers than this.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        path := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return path
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def get_run_folder(spark: SparkSession) -> Folder:
    """This process's own folder under ``spark.checkpoint.dir``. It is removed when the process ends."""
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = ScratchFolder(
            Folder(spark, scratch_root), "tillstream"
        )
        _run_folders[scratch_root].remove_at_exit()
    return Folder(spark, _run_folders[scratch_root].path)


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """A new folder under ``spark.checkpoint.dir``, which lasts until the process or the scratch scope ends."""
    return ScratchFolder(_scratch_scope.get() or get_run_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove scratch folders created in the block on exit, so long-running streams do not accumulate them."""
    folder = create_scratch_folder(spark, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage. The result is also safe to join on a
    skewed key: Spark broadcasts it only if its files are small, and can otherwise split skewed partitions,
    which it cannot do for a join side that comes directly from an aggregation on that key.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with configured(spark, filter_unset_options(spark, _SHUFFLE_CLEANUP_OPTIONS)):
        df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_partitioned(df: DataFrame, condition: Column) -> DataFrame:
    """Materialize ``df`` partitioned by a selective ``condition``, so reads of matching rows can skip other files."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with configured(
        spark,
        filter_unset_options(
            spark, _SHUFFLE_CLEANUP_OPTIONS | _CONCURRENT_WRITER_OPTIONS
        ),
    ):
        df.withColumn("set_apart", condition).write.parquet(
            folder.path, partitionBy="set_apart"
        )
    materialized_df = spark.read.schema(df.schema).parquet(
        folder.path, recursiveFileLookup=True
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()
