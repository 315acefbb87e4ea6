"""Helpers for processing text in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstream.session import filter_unset_options
from tillstream.shipping import ship_package

CHUNK_BYTES = 4 * 1024 * 1024

# Without this limit, a batch of long texts takes tens of megabytes, both off-heap in the JVM and in the Python worker.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit the Arrow batch size, unless it is already configured."""
    ship_package(spark)
    for option, value in filter_unset_options(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(option, value)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each chunk's ``text`` exceeds ``chunk_bytes`` by at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_starts = np.unique(
            lengths_to_offsets(lengths)[:-1] // chunk_bytes, return_index=True
        )[1]
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    texts_df: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of ``texts_df``. It must return a dict of output columns keyed by name."""
    prepare_workers(texts_df.sparkSession)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch(transform(chunk))

    return texts_df.mapInArrow(transform_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offsets into that array."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return words.filter(is_non_empty), offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), offsets
    )
