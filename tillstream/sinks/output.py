"""The root folder for all of a job's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.sinks.log import BatchLog
from tillstream.sinks.table import Table
from tillstream.sources.validation import (
    select_accepted_records,
    select_quarantine_records,
)
from tillstream.storage import Folder, materialize, create_scratch_folder


class Output:
    """Named tables and logs under ``path``, or under a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, path) if path else create_scratch_folder(spark, "output")
        )
        self.checkpoints = self.folder / "checkpoints"

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        small: bool = False,
    ) -> Table:
        return Table(self.folder / name, schema, keys, newest_by, small)

    def log(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> BatchLog:
        return BatchLog(self.folder / name, schema, file_format)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from it."""
        table = self.table(name, df.schema)
        table.replace(df, partition_by=partition_by)
        return table.read()

    def quarantine(self, decoded: DataFrame) -> DataFrame:
        """Write malformed records to the ``quarantine`` table and return the valid ones."""
        decoded = materialize(decoded)
        self.save("quarantine", select_quarantine_records(decoded).hint("rebalance"))
        return select_accepted_records(decoded)
