from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_texts
from tests.llm.test_token_store import reference_token_ids
from tillstream.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
    sequence_costs,
)
from tillstream.llm.queries import packed_sequences

# Cost per token is lowest at sequence length 10.
COSTS = {4: 6, 10: 11, 20: 30}


def assert_valid_packing(placements, lengths: dict[int, int], allowed_lengths) -> None:
    """Assert that each token is placed once, without overlap, and each sequence has the smallest capacity that fits."""
    for _, sequence_rows in groupby(sorted(placements), key=lambda row: row[0]):
        used_tokens = 0
        for _, capacity, offset, _, _, n_tokens in sequence_rows:
            assert offset == used_tokens
            used_tokens += n_tokens
        assert capacity == min(
            length for length in allowed_lengths if length >= used_tokens
        )
    max_length = max(allowed_lengths)
    assert sorted(row[3:] for row in placements) == [
        (doc_id, start, min(max_length, length - start))
        for doc_id, length in sorted(lengths.items())
        for start in range(0, length, max_length)
    ]


def test_best_fit_picks_tightest_sequence_of_any_length_and_shrinks_capacity():
    assert pack_best_fit([14, 7, 5, 3, 2, 1], COSTS) == (
        [0, 1, 0, 1, 2, 0],
        [0, 0, 14, 7, 0, 19],
        [20, 10, 4],
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_brute_force(sizes):
    free_space, assignments = [], []
    for size in sizes:
        if not any(remaining >= size for remaining in free_space):
            free_space.append(10 if size <= 10 else 20)
        assignments.append(
            min(
                (remaining, sequence_id)
                for sequence_id, remaining in enumerate(free_space)
                if remaining >= size
            )[1]
        )
        free_space[assignments[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == assignments


def test_padding_is_under_one_percent_on_sample_data(spark, sample):
    lengths = {
        doc_id: len(ids)
        for doc_id, ids in reference_token_ids(read_sample_texts(sample)).items()
    }
    placements = collect_sorted_rows(packed_sequences(spark, sample))
    assert_valid_packing(placements, lengths, sequence_costs())
    assert sum(lengths.values()) > 0.99 * sum(
        capacity for _, capacity in {row[:2] for row in placements}
    )


def test_packs_edge_case_documents(spark, corpus):
    texts = dict(enumerate([generate_text(1, 30_000), *EDGE_CASE_TEXTS]))
    corpus.untidy_documents(texts)
    lengths = {doc_id: len(ids) for doc_id, ids in reference_token_ids(texts).items()}
    assert_valid_packing(
        collect_sorted_rows(packed_sequences(spark, corpus.path)),
        lengths,
        sequence_costs(),
    )


def test_sharded_packing_is_independent_of_partitioning(spark):
    lengths = {doc_id: 1 + doc_id % 45 for doc_id in range(300)}
    dirty_rows = [(None, 5), (900, None), (901, 0), (902, -1), (44, 45), (44, 2)]
    token_counts_df = spark.createDataFrame(
        [*lengths.items(), *dirty_rows], "doc_id int, n_tokens int"
    )
    placements = collect_sorted_rows(
        pack_sequences(token_counts_df, COSTS, pieces_per_shard=50)
    )
    assert_valid_packing(placements, lengths, COSTS)
    assert (
        collect_sorted_rows(
            pack_sequences(token_counts_df.repartition(3), COSTS, pieces_per_shard=50)
        )
        == placements
    )


def test_assembles_chunks_into_padded_sequences(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, sequence(1, 22)), (2, array(7)) AS (doc_id, ids)"
    )
    placements_df = pack_sequences(
        docs.selectExpr("doc_id", "size(ids) AS n_tokens"), COSTS
    )
    assert collect_sorted_rows(assemble_sequences(placements_df, docs, pad_id=-1)) == [
        (0, list(range(1, 21)), 20, [1], [0]),
        (1, [21, 22, 7, -1], 3, [1, 2], [0, 2]),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    corpus.documents([])
    assert collect_sorted_rows(packed_sequences(spark, corpus.path)) == []
