"""A fake Spark Kafka connector that needs no broker. Each topic is a text file with a single partition."""

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)


class TopicFiles(DataSource):
    """A data source that accepts the Kafka connector's options, with a directory as ``kafka.bootstrap.servers``."""

    def schema(self) -> str:
        return (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _TopicFileReader(
            self._topic("subscribe"), self.options["startingOffsets"]
        )

    def writer(self, schema, overwrite) -> DataSourceWriter:
        return _TopicFileWriter(self._topic("topic"))

    def _topic(self, option: str) -> Path:
        return Path(self.options["kafka.bootstrap.servers"], self.options[option])


class _TopicFileReader(DataSourceStreamReader):
    def __init__(self, topic: Path, start: str):
        self.topic = topic
        self.start = start

    def initialOffset(self) -> dict:
        return {
            "next": (
                0
                if self.start == "earliest"
                else json.loads(self.start)[self.topic.name]["0"]
            )
        }

    def latestOffset(self) -> dict:
        return {"next": len(self.topic.read_bytes().splitlines())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["next"], end["next"]))]

    def read(self, partition: InputPartition):
        values = self.topic.read_bytes().splitlines()
        for offset in partition.value:
            yield None, values[offset], 0, offset, datetime.fromtimestamp(offset, UTC)


class _TopicFileWriter(DataSourceWriter):
    def __init__(self, topic: Path):
        self.topic = topic

    def write(self, rows) -> WriterCommitMessage:
        """Append values to the topic file, or keys and values to a per-partition file if rows specify a partition."""
        for row in rows:
            has_partition = "partition" in row.asDict()
            with open(
                f"{self.topic}-{row.partition}" if has_partition else self.topic, "a"
            ) as file:
                print(
                    json.dumps([row.key, row.value]) if has_partition else row.value,
                    file=file,
                )
        return WriterCommitMessage()
