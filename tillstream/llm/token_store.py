"""Storage for a corpus as a single stream of token ids, encoded with directly addressable codes.

The stream holds the documents in ascending ``doc_id`` order, each followed by the end-of-document token. It is split
at document boundaries into segments of a few megabytes of text. A store is a folder with two tables:

``segments``
    One file per partition (``part``) and one row per segment: its ``offset`` in the partition, its documents, and
    its ``code``. The files are uncompressed Parquet, used only as a container for the codes; Spark's commit protocol
    makes them safe to write to any file system even when executors are added or lost.
``parts``
    The start offset of each partition in the stream.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.addressable import CODE_SCHEMA, AddressableCode
from tillstream.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    prepare_workers,
    iter_text_chunks,
)
from tillstream.llm.corpus import broadcast_if_small, select_document_texts
from tillstream.llm.tokenizer import Tokenizer
from tillstream.storage import Folder

_SEGMENT_SCHEMA = f"part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, code {CODE_SCHEMA}"
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 1024 * 1024),
}
# Bucketing positions and segments into fixed-size pages turns the range join into an equi-join.
_PAGE_TOKENS = 1 << 18


class TokenStore:
    """A token store in the folder ``path``, which must be accessible to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        prepare_workers(spark)

    def write(
        self, docs: DataFrame, tokenizer: Tokenizer, segment_bytes: int = CHUNK_BYTES
    ) -> None:
        """Encode ``docs`` into the store, which must not exist yet. It becomes readable once ``parts`` is written.

        Null or empty text produces only the end-of-document token, and empty input creates an empty store. Null or
        duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored. A document is never split
        across segments, regardless of its length.
        """
        schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for chunk in iter_text_chunks(batches, segment_bytes):
                encoded_docs = tokenizer.encode(chunk["text"])
                ids = np.concatenate(encoded_docs)
                segment = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(ids),
                    "doc_ids": chunk["doc_id"].to_pylist(),
                    "doc_tokens": list(map(len, encoded_docs)),
                    "code": asdict(AddressableCode.of(ids)),
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
                offset += len(ids)

        sorted_docs = (
            select_document_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        sorted_docs.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet((self.folder / "segments").path)
        # An unpartitioned window is safe here because there is only one row per file.
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        part_sizes = (
            self._stored_segments().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_offsets = part_sizes.select(
            "part",
            F.zeroifnull(F.sum("size").over(preceding_window)).alias("part_start"),
        )
        part_offsets.write.parquet((self.folder / "parts").path)

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode every document: ``doc_id``, ``start`` in the stream, ``n_tokens``, ``ids_crc32`` and its ``ids``.

        The checksum covers the ids as little-endian 32-bit integers, so stores can be compared without moving the ids.
        """
        columns = {
            "doc_id": "long",
            "start": "long",
            "n_tokens": "long",
            "ids_crc32": "long",
        }
        columns |= {"ids": "array<int>"} if with_ids else {}

        def decode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, code in _iter_segments(batches):
                ids, offsets = code.decode(), lengths_to_offsets(segment["doc_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"],
                        "start": segment["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": [
                            zlib.crc32(ids[start:end])
                            for start, end in pairwise(offsets)
                        ],
                        "ids": pa.ListArray.from_arrays(
                            offsets.astype(np.int32), ids.view(np.int32)
                        ),
                    }
                ).select(list(columns))

        return self._segments().mapInArrow(
            decode_partition, ", ".join(map(" ".join, columns.items()))
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct, in-range ``position`` without decoding any other tokens."""

        def fetch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment, code in _iter_segments(batches):
                token_positions = np.array(segment["positions"])
                yield pa.record_batch(
                    {
                        "position": token_positions,
                        "token_id": code.at(token_positions - segment["start"]).view(
                            "i4"
                        ),
                    }
                )

        segments = self._segments()
        pages = segments.selectExpr(
            "part", "start", "start + n_tokens AS end"
        ).selectExpr(
            "*",
            f"explode(sequence(start div {_PAGE_TOKENS}, (end - 1) div {_PAGE_TOKENS})) AS page",
        )
        requested_positions = positions.selectExpr(
            "bigint(position) AS position", f"position div {_PAGE_TOKENS} AS page"
        ).distinct()
        matched_positions = requested_positions.join(pages, "page").where(
            "position >= start AND position < end"
        )
        positions_by_segment = broadcast_if_small(
            matched_positions.groupBy("part", "start").agg(
                F.collect_list("position").alias("positions")
            )
        )
        # This collects at most one id per file. Filtering on the ids lets the scan skip the other files.
        part_ids = [
            row.part for row in positions_by_segment.select("part").distinct().collect()
        ]
        matched_segments = segments.where(F.col("part").isin(part_ids)).join(
            positions_by_segment, ["part", "start"]
        )
        return matched_segments.select("start", "positions", "code").mapInArrow(
            fetch_tokens, "position long, token_id int"
        )

    def _stored_segments(self) -> DataFrame:
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            (self.folder / "segments").path
        )

    def _segments(self) -> DataFrame:
        part_offsets = broadcast_if_small(
            self.spark.read.parquet((self.folder / "parts").path)
        )
        return (
            self._stored_segments()
            .join(part_offsets, "part")
            .withColumn("start", F.expr("part_start + offset"))
        )


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, AddressableCode]]:
    for batch in batches:
        for row in range(batch.num_rows):
            [segment] = batch.slice(row, 1).to_pylist()
            yield segment, AddressableCode.from_stored(segment["code"])
