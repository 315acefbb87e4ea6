"""Detect near-duplicate documents using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, at least one of their ``m`` segments differs in at most ``d // m``.
Each segment therefore has its own hash table. A fingerprint probes the buckets within that Hamming radius of each of
its segments, and the candidates are verified on all 64 bits. No pair within the distance is missed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import prepare_workers
from tillstream.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    select_document_texts,
    exclude_doc_ids,
)
from tillstream.llm.text import (
    WORD_PATTERN,
    ascii_lower,
    let,
    extract_matches,
    shingles_or_whole,
)
from tillstream.operators.graphs import connected_components
from tillstream.storage import materialize, release_materialized

_BITS = 64
# A bucket contains the fingerprints where ``fingerprint & mask`` equals ``key``.
_BUCKET_COLUMNS = ["mask", "key"]


@dataclass(frozen=True)
class SimHashConfig:
    """Documents are near-duplicates if the fingerprints of their shingles differ in at most ``max_distance`` bits.

    ``segments`` and ``crowd`` affect only performance. Two 32-bit segments keep buckets small for up to billions of
    documents. A bucket with more than ``crowd`` distinct fingerprints is re-indexed on the bits outside its segment
    to avoid comparing all of its pairs.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    crowd: int = 256


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text with too few words is a single shingle, and one with none has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            shingles_or_whole(words, shingle_words), lambda shingle: F.xxhash64(shingle)
        )

    prepare_workers(docs.sparkSession)
    hashed = select_document_texts(docs).select(
        "doc_id",
        let(extract_matches(ascii_lower("text"), WORD_PATTERN), hash_shingles).alias(
            "hashes"
        ),
    )
    return hashed.mapInArrow(_majority_vote_bits, "doc_id long, fingerprint long")


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are deduplicated before the search. Null and empty texts are treated as duplicates of each other.
    Long texts are not truncated, and a tied vote gives a 0 bit. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, config.shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("size")
        )
    )
    edges = find_similar_pairs(nodes.select("fingerprint"), config)
    roots = connected_components(
        edges.mapInArrow(_reduce_to_star_edges, "a long, b long")
    )
    node_roots = nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    node_roots = materialize(
        node_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = node_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("size").alias("members")
    )
    labels = node_roots.join(
        broadcast_if_small(components.where("members > 1")), "root"
    ).select("fingerprint", "component_id")
    labelled = fingerprints.join(broadcast_if_small(labels), "fingerprint", "left")
    release_materialized(nodes, roots, node_roots)
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_near_duplicates`` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, find_near_duplicates(docs, config).where("doc_id != component_id")
    )


def find_similar_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Given distinct fingerprints, return every pair (``a``, ``b``) within ``max_distance`` bits. Pairs may repeat."""
    unkeyed = fingerprints.selectExpr("fingerprint", "0L AS mask", "0L AS key")
    radius = config.max_distance // config.segments
    index = _refine_buckets(unkeyed, [0], config.segments, 0)
    # Hamming distance is symmetric, so only the fingerprint with the larger segment value needs to probe.
    probes = _refine_buckets(unkeyed, [0], config.segments, radius).where(
        "key <= fingerprint & mask"
    )
    hot_buckets = broadcast_if_small(
        index.groupBy(*_BUCKET_COLUMNS)
        .count()
        .where(F.col("count") > config.crowd)
        .drop("count")
    )
    if not hot_buckets.isEmpty():
        masks = [
            _build_bitmask(segment)
            for segment in _split_unmasked_bits(0, config.segments)
        ]

        def split_hot_buckets(df: DataFrame, probe_radius: int) -> DataFrame:
            refined = _refine_buckets(
                df.join(hot_buckets, _BUCKET_COLUMNS, "left_semi"),
                masks,
                config.segments,
                probe_radius,
            )
            return df.join(hot_buckets, _BUCKET_COLUMNS, "left_anti").unionByName(
                refined
            )

        index = split_hot_buckets(index, 0)
        probes = split_hot_buckets(probes, radius)
    candidates = probes.withColumnRenamed("fingerprint", "a").join(
        index.withColumnRenamed("fingerprint", "b"), _BUCKET_COLUMNS
    )
    return candidates.where(
        F.bit_count(F.expr("a ^ b")).between(1, config.max_distance)
    ).select("a", "b")


def _refine_buckets(
    df: DataFrame, masks: Sequence[int], n_segments: int, radius: int
) -> DataFrame:
    """Expand each row into sub-buckets, one per segment of its unmasked bits and value within Hamming ``radius``."""

    def build_hamming_balls(mask: int) -> Column:
        probe_exprs = [
            f"named_struct('segment', {_build_bitmask(segment)}L, 'flips', {_build_bitmask(flips)}L)"
            for segment in _split_unmasked_bits(mask, n_segments)
            for n_flips in range(radius + 1)
            for flips in combinations(segment, n_flips)
        ]
        return F.when(F.col("mask") == mask, F.expr(f"array({', '.join(probe_exprs)})"))

    return df.select(
        "*", F.inline(F.coalesce(*map(build_hamming_balls, masks)))
    ).selectExpr(
        "fingerprint",
        "mask | segment AS mask",
        "key | ((fingerprint & segment) ^ flips) AS key",
    )


def _split_unmasked_bits(mask: int, n_segments: int) -> list[list[int]]:
    bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments]
        for i in range(n_segments)
    ]


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _majority_vote_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_bytes = batch["hashes"].values.to_numpy().view(np.uint8).reshape(-1, 8)
        majority = np.empty((batch.num_rows, _BITS), bool)
        for row, (start, end) in enumerate(
            pairwise(batch["hashes"].offsets.to_pylist())
        ):
            majority[row] = (
                2 * np.unpackbits(hash_bytes[start:end], axis=1).sum(axis=0)
                > end - start
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": np.packbits(majority).view(np.int64),
            }
        )


def _reduce_to_star_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one edge per fingerprint before the shuffle, preserving its connected components."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})
