"""File-backed queue for passing rows between a job's streaming queries."""

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tillstream.sinks.output import Output
from tillstream.storage import ScratchFolder


class StageQueue:
    """A single-consumer log whose rows are tagged with the writer's batch ID in ``delivery_no``.

    A file source lists its entire folder on every trigger, so an unbounded log would progressively slow the reader.
    Batches written by this run are therefore removed once both queries have committed them. Until the writer commits,
    it may replay a batch, and only the existing folder prevents that batch from being written and read twice.
    """

    def __init__(self, out: Output, name: str, schema: StructType):
        self.name = name
        self.log = out.log(
            f"handover/{name}", StructType(list(schema)).add("delivery_no", "long")
        )
        self._own: deque[tuple[int, ScratchFolder]] = deque()
        self._written_up_to = self._read_up_to = -1

    def append(self, df: DataFrame, batch_id: int) -> None:
        if folder := self.log.append(
            df.withColumn("delivery_no", F.lit(batch_id).cast("long")), batch_id
        ):
            self._own.append((batch_id, folder))

    def stream(self) -> DataFrame:
        return self.tracked(self.log.stream())

    def tracked(self, df: DataFrame) -> DataFrame:
        """Add an observed metric for the highest batch ID read. This blocks predicate pushdown to Parquet."""
        return df.observe(self.name, F.max("delivery_no").alias("newest"))

    def note_written(self, progress: StreamingQueryProgress) -> None:
        """Record the writer's latest committed batch ID."""
        self._written_up_to = progress.batchId

    def note_read(self, progress: StreamingQueryProgress) -> None:
        """Update the read position from the observed metrics of a batch committed by the reader."""
        metrics = progress.observedMetrics.get(self.name)
        if metrics and metrics.newest is not None:
            self._read_up_to = metrics.newest

    def remove_finished(self) -> None:
        """Delete this run's batches that both the writer and the reader have committed.

        Call only from the reader's batch handler or after it has stopped, to avoid racing with its file listing.
        """
        while self._own and self._own[0][0] <= min(
            self._written_up_to, self._read_up_to
        ):
            _, folder = self._own.popleft()
            folder.remove()
