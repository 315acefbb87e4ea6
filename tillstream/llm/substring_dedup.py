"""Exact substring deduplication using fixed-size blocks as anchors.

Any window of at least ``2b - 1`` words contains one of its document's non-overlapping ``b``-word blocks, so:

1. Only those blocks are indexed, giving one anchor per ``b`` words.
2. Every ``b``-word n-gram probes the index. Duplicate windows match each other's anchors, so the anchors alone
   locate the duplicates and a probe only needs to carry a hash.
3. Each matched anchor is extended left and right to every full window in which it is the first complete block. A
   candidate window is a duplicate if an earlier one has the same words. Duplicates are merged into maximal spans.

Candidates are grouped by 128-bit fingerprint rather than compared pairwise, so the cost stays linear however often a
passage occurs, and no match is missed when the same block appears in many different contexts.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.llm.batches import map_texts, lengths_to_offsets, split_words
from tillstream.llm.corpus import select_document_texts
from tillstream.session import configured, filter_unset_options
from tillstream.storage import materialize, release_materialized

_BLOCK_SCHEMA = "block long, doc_id long, word int"
_WINDOW_SCHEMA = "high long, low long, doc_id long, word int"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
# Any odd number can be the base of a polynomial hash modulo 2^64. This one is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# The join key is the block hash truncated to the bit length of the anchor count plus these extra bits. At most one
# probe in 4,096 is then a false positive, which only costs a few extra candidate windows.
_SPARE_BITS = 12
# A shuffled hash join avoids sorting the probes, provided every index partition is below this threshold.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


def dedup_substrings(
    docs: DataFrame,
    window_words: int = 20,
    passes: int = 2,
    single_spaced: bool = False,
) -> DataFrame:
    """Remove every window of words that also occurs in a lower ``doc_id`` or starts earlier in the same document.

    Returns, per ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the maximal ``repeats``
    (``start``, ``end``) as word offsets. Duplicates are detected on the original input. Each word is removed with its
    trailing whitespace; other whitespace is preserved unless ``single_spaced`` is set. The probes, one per word,
    are the largest shuffle, so they are split into ``passes`` disjoint hash buckets to reduce peak disk usage.

    Null text is treated as empty, long texts are searched in full, and texts shorter than a window keep every word.
    Null or duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input gives
    empty output.
    """
    texts = select_document_texts(docs)
    block_words = (window_words + 1) // 2
    # Extract candidates and remove duplicates in one query so that both reuse the same shuffle of the texts.
    texts_with_hits = texts.join(
        _group_bitmaps_by_document(
            _find_candidate_anchors(texts, block_words, passes), "hits"
        ),
        "doc_id",
        "left",
    )
    candidates = map_texts(
        texts_with_hits.dropna(),
        partial(_extract_candidate_windows, window_words, block_words),
        _WINDOW_SCHEMA,
    )
    originals = _positions_to_bitmaps(_get_first_occurrences(candidates, "high", "low"))
    annotated_texts = texts_with_hits.join(
        _group_bitmaps_by_document(originals, "originals"), "doc_id", "left"
    )
    return map_texts(
        annotated_texts,
        partial(_cut, window_words, block_words, single_spaced),
        _RESULT_SCHEMA,
    )


def _find_candidate_anchors(
    texts: DataFrame, block_words: int, passes: int
) -> DataFrame:
    """Return bitmaps of all anchors whose words also occur elsewhere, plus a few false positives."""
    spark = texts.sparkSession
    anchors = materialize(
        map_texts(texts, partial(_extract_anchors, block_words), _BLOCK_SCHEMA)
    )
    key = F.shiftrightunsigned(
        "block", max(0, 64 - _SPARE_BITS - anchors.count().bit_length())
    ).alias("key")
    # Anchors are denser than text, so partitioning by file size alone would need more memory per task.
    with configured(
        spark, {"spark.sql.files.minPartitionNum": str(len(anchors.inputFiles()) or 1)}
    ):
        index = materialize(
            anchors.groupBy(key, F.pmod("block", passes).alias("share")).count()
        )
    # Keys shared by several anchors are already matches and need no probing.
    duplicate_keys = index.where("count > 1").select("key")
    singleton_index = index.where("count = 1")
    with configured(spark, filter_unset_options(spark, _SHUFFLED_HASH_JOIN_CONF)):
        matched_keys = [
            materialize(
                _probe_index(texts, singleton_index, key, block_words, bucket, passes)
            )
            for bucket in range(passes)
        ]
        positions = anchors.select("doc_id", "word", key).join(
            union_all([duplicate_keys, *matched_keys]), "key", "left_semi"
        )
        hits = materialize(_positions_to_bitmaps(positions))
    release_materialized(anchors, index, *matched_keys)
    return hits


def _get_first_occurrences(places: DataFrame, *keys: str) -> DataFrame:
    """Return the lowest ``doc_id`` for each key, and a ``word`` offset at which the key occurs in that document."""
    return places.groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"), F.min_by("word", "doc_id").alias("word")
    )


def _probe_index(
    texts: DataFrame,
    index: DataFrame,
    key: Column,
    block_words: int,
    share: int,
    shares: int,
) -> DataFrame:
    """Return the index keys matched by probes in hash bucket ``share``, once per matching chunk."""
    probes = map_texts(
        texts, partial(_extract_probe_hashes, block_words, share, shares), "block long"
    ).select(key)
    return probes.join(index.where(F.col("share") == share), "key", "left_semi")


def _positions_to_bitmaps(places: DataFrame) -> DataFrame:
    """Pack each document's word offsets into bitmaps of 64 ``bits`` per ``cell``."""
    cells = places.groupBy("doc_id", F.expr("word div 64 AS cell"))
    return cells.agg(F.expr("bit_or(shiftleft(1L, word % 64)) AS bits"))


def _group_bitmaps_by_document(bitmaps: DataFrame, output_col: str) -> DataFrame:
    return (
        bitmaps.groupBy("doc_id")
        .agg(F.collect_list(F.struct("cell", "bits")).alias(output_col))
        .hint("merge")
    )


class _TokenizedChunk:
    """A chunk of documents flattened into one array of words. A *position* is an index into that array."""

    def __init__(self, chunk: pa.RecordBatch):
        self.chunk = chunk
        self.words, self.bounds = split_words(chunk["text"])
        self.row = np.repeat(np.arange(chunk.num_rows), np.diff(self.bounds))
        self.number = np.arange(len(self.words)) - self.bounds[self.row]

    def starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions at which ``width`` words fit within the document."""
        return self.number + width <= np.diff(self.bounds)[self.row]

    def rolling_hashes(
        self, width: int, seeds: Sequence[int] = (0,)
    ) -> list[np.ndarray]:
        """Compute, for each seed, a 64-bit rolling hash of the ``width`` words starting at each position."""
        encoded = self.words.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        powers, inverse_powers = (
            np.cumprod(
                np.full(len(encoded), pow(_HASH_BASE, exponent, 2**64), np.uint64)
            )
            for exponent in (1, -1)
        )
        hashes = []
        for seed in seeds:
            word_hashes = np.fromiter(
                (xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary), np.uint64
            )
            prefix_sums = np.cumsum(
                np.pad(word_hashes[encoded.indices.to_numpy()] * powers, (1, width - 1))
            )
            hashes.append(
                ((prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers).view(
                    np.int64
                )
            )
        return hashes

    def marked(self, column: str) -> np.ndarray:
        """Unpack the per-document bitmaps in ``column`` into a mask over all positions."""
        bitmaps = self.chunk[column]
        cells = bitmaps.flatten()
        rows = np.repeat(
            np.arange(len(bitmaps)),
            pc.list_value_length(bitmaps).fill_null(0).to_numpy(),
        )
        bits = np.unpackbits(
            cells.field("bits").to_numpy().view(np.uint8), bitorder="little"
        )
        cell, bit = np.nonzero(bits.reshape(-1, 64))
        mask = np.zeros(len(self.words), bool)
        mask[
            self.bounds[rows[cell]] + cells.field("cell").to_numpy()[cell] * 64 + bit
        ] = True
        return mask

    def extended_hits(self, window_words: int, block_words: int) -> np.ndarray:
        """Return a mask of the start positions of windows whose first complete block is a matched anchor."""
        return _expand_mask(self.marked("hits")[::-1], block_words)[::-1] & self.starts(
            window_words
        )

    def locate(self, places: np.ndarray) -> dict:
        doc_ids = self.chunk["doc_id"].to_numpy()
        return {
            "doc_id": doc_ids[self.row[places]],
            "word": self.number[places].astype(np.int32),
        }


def _extract_anchors(block_words: int, chunk: pa.RecordBatch) -> dict:
    tokenized = _TokenizedChunk(chunk)
    [block_hashes] = tokenized.rolling_hashes(block_words)
    positions = np.flatnonzero(
        tokenized.starts(block_words) & (tokenized.number % block_words == 0)
    )
    return {"block": block_hashes[positions], **tokenized.locate(positions)}


def _extract_probe_hashes(
    block_words: int, share: int, shares: int, chunk: pa.RecordBatch
) -> dict:
    """Return the distinct hashes of the chunk's non-anchor n-grams in hash bucket ``share``."""
    tokenized = _TokenizedChunk(chunk)
    [block_hashes] = tokenized.rolling_hashes(block_words)
    between_anchors = tokenized.starts(block_words) & (
        tokenized.number % block_words != 0
    )
    # return_counts makes NumPy deduplicate by sorting, which is many times faster than its hash table.
    hashes, _ = np.unique(
        block_hashes[between_anchors & (block_hashes % shares == share)],
        return_counts=True,
    )
    return {"block": hashes}


def _extract_candidate_windows(
    window_words: int, block_words: int, chunk: pa.RecordBatch
) -> dict:
    """Return the windows around matched anchors, with their fingerprints (``high``, ``low``).

    Only a window's first occurrence in the chunk is needed, so it produces one row per chunk however common it is.
    """
    tokenized = _TokenizedChunk(chunk.sort_by("doc_id"))
    positions = np.flatnonzero(tokenized.extended_hits(window_words, block_words))
    high, low = (
        hashes[positions]
        for hashes in tokenized.rolling_hashes(window_words, seeds=(1, 2))
    )
    windows = pa.table({"high": high, "low": low, "place": positions})
    first_occurrences = windows.group_by(["high", "low"], use_threads=False).aggregate(
        [("place", "min")]
    )
    high, low, positions = (
        first_occurrences[name].to_numpy() for name in ("high", "low", "place_min")
    )
    return {"high": high, "low": low, **tokenized.locate(positions)}


def _cut(
    window_words: int, block_words: int, single_spaced: bool, chunk: pa.RecordBatch
) -> dict:
    tokenized = _TokenizedChunk(chunk)
    is_duplicate = _expand_mask(
        tokenized.extended_hits(window_words, block_words)
        & ~tokenized.marked("originals"),
        window_words,
    )
    n_removed = np.bincount(tokenized.row[is_duplicate], minlength=chunk.num_rows)
    duplicate_spans = [[] for _ in range(chunk.num_rows)]
    for row in np.flatnonzero(n_removed):
        doc_mask = is_duplicate[tokenized.bounds[row] : tokenized.bounds[row + 1]]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        duplicate_spans[row] = list(zip(boundaries[::2], boundaries[1::2]))
    if single_spaced:
        remaining_words = pa.LargeListArray.from_arrays(
            tokenized.bounds - lengths_to_offsets(n_removed),
            tokenized.words.filter(~is_duplicate),
        )
        texts = pc.binary_join(remaining_words, " ")
    else:
        texts = pa.array(
            map(_remove_spans, chunk["text"].to_pylist(), duplicate_spans), pa.string()
        )
    return {
        "doc_id": chunk["doc_id"],
        "text": texts,
        "n_words": np.diff(tokenized.bounds),
        "n_removed": n_removed,
        "repeats": pa.array(
            duplicate_spans,
            pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        ),
    }


def _expand_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Expand each set position to cover the ``width`` positions starting at it."""
    counts = np.cumsum(np.pad(mask, (width, 0)))
    return counts[width:] > counts[:-width]


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    for start, end in spans:
        words[start:end] = [""] * (end - start)
    return text[: _WORD_AND_SPACE.search(text).start()] + "".join(words)
