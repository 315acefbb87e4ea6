"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

Chunks are placed longest first, each in the open sequence, of any capacity, that it leaves with the least free space.
If no open sequence has room, a new one is opened at the length with the lowest cost per token that fits the chunk.
Finally, each sequence is shrunk to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.shipping import ship_package
from tillstream.storage import materialize

_PLACEMENT_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, doc_offset long, n_tokens long"
_SEQUENCES_PER_SHARD = 1 << 32


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in token equivalents.

    The cost is a fixed ``overhead``, plus the token count, plus a quadratic attention term that equals the token
    count at length ``attention_parity``. With the defaults, the cost per token is lowest at length 2,048.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 10_000,
) -> DataFrame:
    """Assign the documents in ``token_counts`` (``doc_id``, ``n_tokens``) to positions in training sequences.

    Each output row places ``n_tokens`` tokens of ``doc_id``, starting at ``doc_offset``, at ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. Only documents that exceed the maximum length are split, into chunks of
    that length plus a remainder. ``costs`` maps allowed lengths to their cost and defaults to ``sequence_costs()``.

    Chunks are hashed into shards that are packed independently, which wastes a fraction of a sequence per shard.
    The result is independent of the input partitioning, and ties are broken by lowest id. Rows with a null id or no
    tokens are dropped, and duplicate ids keep their largest token count. Other columns are ignored, and empty input
    produces empty output.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    ship_package(token_counts.sparkSession)
    max_length = max(costs)
    totals = token_counts.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total"
    )
    totals = (
        totals.where("doc_id IS NOT NULL AND total > 0")
        .groupBy("doc_id")
        .agg(F.max("total").alias("total"))
    )
    starts = totals.selectExpr(
        "*", f"explode(sequence(0, total - 1, {max_length})) AS doc_offset"
    )
    chunks = materialize(
        starts.selectExpr(
            "doc_id",
            "doc_offset",
            f"least(total - doc_offset, {max_length}) AS n_tokens",
        )
    )
    n_shards = max(1, ceil(chunks.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("doc_offset", "ascending"),
            ]
        )
        sequence_ids, offsets, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        base_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        return pa.table(
            {
                "sequence_id": [base_id + sequence_id for sequence_id in sequence_ids],
                "capacity": [capacities[sequence_id] for sequence_id in sequence_ids],
                "offset": offsets,
                **{name: shard[name] for name in ("doc_id", "doc_offset", "n_tokens")},
            }
        )

    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "doc_offset"), n_shards)
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def assemble_sequences(
    placements: DataFrame, documents: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build training sequences from ``pack_sequences`` placements and the documents' ``ids`` from a token store.

    Each row has one sequence's ``input_ids``, padded to capacity after the first ``n_tokens``, and the ``doc_ids``
    and ``offsets`` of its chunks. Attention should not cross these offsets.
    """
    chunk = F.expr(
        "struct(offset, doc_id, slice(ids, int(doc_offset) + 1, int(n_tokens)) AS ids)"
    )
    sequences = (
        placements.join(documents.select("doc_id", "ids"), "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(chunk)).alias("pieces"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    input_ids = f"concat(flatten(pieces.ids), array_repeat({pad_id}, int(capacity - n_tokens))) AS input_ids"
    return sequences.selectExpr(
        "sequence_id",
        input_ids,
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks in input order. Return each chunk's sequence id and offset, and each sequence's final capacity."""
    by_cost_per_token = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_sequences: list[tuple[int, int]] = []
    sequence_ids, offsets, used_tokens = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space = _first_fitting_length(by_cost_per_token, size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    return (
        sequence_ids,
        offsets,
        [_first_fitting_length(by_cost, n_tokens) for n_tokens in used_tokens],
    )


def _first_fitting_length(lengths: Sequence[int], size: int) -> int:
    return next(length for length in lengths if length >= size)
