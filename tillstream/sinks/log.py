"""Append-only streaming sink that can also be read as a streaming source."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.storage import Folder, ScratchFolder

_BATCH_FOLDER_PREFIX = "delivery="


class BatchLog:
    """A log with one folder per micro-batch. Appends are atomic and idempotent on replay."""

    def __init__(
        self, folder: Folder, schema: StructType | str, file_format: str = "parquet"
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        folder.create()

    def append(self, df: DataFrame, batch_id: int) -> ScratchFolder | None:
        """Write a batch and return its new folder, or None if the batch was already written."""
        if (self.folder / _batch_folder_name(batch_id)).exists():
            return None
        with self.folder.adding(_batch_folder_name(batch_id)) as staging:
            df.select(*self.schema.names).write.save(staging.path, self.file_format)
        return staging

    def deliveries(self) -> list[int]:
        """Return the batch IDs in the log, in ascending order."""
        return [
            int(name.removeprefix(_BATCH_FOLDER_PREFIX))
            for name in self.folder.names()
            if name.startswith(_BATCH_FOLDER_PREFIX)
        ]

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or the whole log if none are given."""
        paths = [
            (self.folder / _batch_folder_name(batch_id)).path for batch_id in batch_ids
        ] or self.folder.path
        return self.folder.spark.read.load(
            paths, self.file_format, self.schema, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return self.folder.spark.readStream.load(
            self.folder.path, self.file_format, self.schema, recursiveFileLookup=True
        )


def _batch_folder_name(batch_id: int) -> str:
    return f"{_BATCH_FOLDER_PREFIX}{batch_id:08d}"
