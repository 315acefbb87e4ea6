from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    word_ngrams,
    read_sample_texts,
    extract_words,
)
from tillstream.llm.queries import simhash_components
from tillstream.llm.simhash import (
    SimHashConfig,
    find_similar_pairs,
    drop_near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    words = extract_words(ascii_lower(text))
    ngrams = word_ngrams(words, min(3, len(words)))
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in ngrams],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in texts
    ]


def test_components_match_reference_on_sample_data(spark, sample):
    assert_same_rows(
        collect_sorted_rows(simhash_components(spark, sample)),
        reference_components(read_sample_texts(sample)),
    )


def test_components_match_reference_on_edge_cases_and_sliding_windows(
    spark, corpus, as_if_huge
):
    words = generate_text(1, 900).split()
    sliding_windows = [
        " ".join(words[start : start + 600]) for start in range(0, 300, 2)
    ]
    texts = dict(
        enumerate(
            [
                *sliding_windows,
                *EDGE_CASE_TEXTS,
                "two words",
                generate_text(2, 100_000),
            ],
            start=-3,
        )
    )
    corpus.untidy_documents(texts)
    assert_same_rows(
        collect_sorted_rows(simhash_components(spark, corpus.path)),
        reference_components(texts),
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(crowd=2),
        SimHashConfig(max_distance=5, crowd=40),
        SimHashConfig(segments=4, crowd=5),
    ],
)
def test_index_matches_brute_force_hamming_search(spark, settings):
    rng = Random(0)
    base_fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        rng.choice(base_fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(400)
    }
    to_signed = {value: value - 2**64 * (value >> 63) for value in fingerprints}
    pairs_df = find_similar_pairs(
        spark.createDataFrame(
            [(value,) for value in to_signed.values()], "fingerprint long"
        ),
        settings,
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= settings.max_distance
    ]
    assert set(map(frozenset, collect_sorted_rows(pairs_df))) == {
        frozenset((to_signed[a], to_signed[b])) for a, b in expected_pairs
    }


def test_keeps_one_document_from_large_duplicate_cluster(corpus):
    docs_df = corpus.documents(
        [
            (0, generate_text(1, 20)),
            *[(doc_id, generate_text(2, 20)) for doc_id in range(1, 20_000)],
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns,
        collect_sorted_rows(deduped_df, "doc_id", "fingerprint"),
    ) == (docs_df.columns, [(0, "extra"), (1, "extra")])


def test_empty_corpus_returns_no_rows(spark, corpus):
    corpus.documents([])
    assert collect_sorted_rows(simhash_components(spark, corpus.path)) == []
