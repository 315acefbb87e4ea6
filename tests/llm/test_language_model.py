import zlib
from collections import Counter
from dataclasses import replace
from math import log10
from random import Random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    read_sample_texts,
    extract_words,
)
from tillstream.llm import gru
from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.gru import END_SYMBOL, Gru
from tillstream.llm.language_model import TrainingConfig, train_language_model
from tillstream.llm.queries import language_model_scores

VOCAB_SIZE = 12


@pytest.fixture
def network() -> Gru:
    initial_network = Gru.from_counts(
        np.arange(VOCAB_SIZE)[::-1] ** 3, hidden=3, classes=5
    )
    return replace(
        initial_network,
        vector=np.random.default_rng(0).normal(0, 0.7, len(initial_network.vector)),
    )


def reference_log_likelihood(network: Gru, symbols) -> float:
    weights = network._views(network.vector)
    class_starts = network.class_starts
    state = np.zeros(network.hidden)
    previous_symbol = END_SYMBOL
    log_likelihood = 0.0
    for symbol in symbols:
        input_proj = weights.inputs[previous_symbol].reshape(3, -1)
        hidden_proj = (weights.recurrent @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (
            1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
        )
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        exp_logits = np.exp(weights.outputs @ state + weights.biases)
        class_id = np.searchsorted(class_starts, symbol, "right") - 1
        log_likelihood += np.log(
            exp_logits[VOCAB_SIZE + class_id] / exp_logits[VOCAB_SIZE:].sum()
        )
        log_likelihood += np.log(
            exp_logits[symbol]
            / exp_logits[class_starts[class_id] : class_starts[class_id + 1]].sum()
        )
        previous_symbol = symbol
    return log_likelihood


def assert_counts_match_reference(rows: list[tuple], texts: dict) -> None:
    tokens_by_doc = {
        doc_id: [*extract_words(ascii_lower(texts[doc_id])), None]
        for doc_id in sorted(texts)
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    assert [row[:5] for row in rows] == [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    unigram_scores = [
        sum(log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens)
        for tokens in tokens_by_doc.values()
    ]
    assert [row[5] for row in rows] == pytest.approx(unigram_scores, rel=1e-9)


def test_batched_windowed_scoring_matches_full_document_likelihood(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_LANES", 3)
    monkeypatch.setattr(gru, "_SCORING_TOKENS", 12)
    rng = np.random.default_rng(1)
    documents = [
        np.append(rng.integers(1, VOCAB_SIZE, length), END_SYMBOL)
        for length in (5, 0, 70, 3, 4, 31, 0)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), lengths_to_offsets(list(map(len, documents)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, document) for document in documents]
    )


def test_backpropagation_matches_finite_differences(network):
    batch = [
        [[3, 7, 7, END_SYMBOL], [11, 1, END_SYMBOL]],
        [[2, 9, 4, 5, 10, 6, END_SYMBOL]],
    ]
    targets = np.array([sum(documents, []) for documents in batch]).T

    def compute_loss(perturbation: np.ndarray) -> float:
        perturbed = replace(network, vector=network.vector + perturbation)
        return (
            -sum(
                reference_log_likelihood(perturbed, document)
                for document in sum(batch, [])
            )
            / targets.size
        )

    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.ones((network.hidden, 2))
    )
    assert gradient == pytest.approx(
        [
            (compute_loss(step) - compute_loss(-step)) / 2e-6
            for step in np.eye(len(gradient)) * 1e-6
        ],
        abs=1e-7,
    )


def test_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample):
    rows = collect_sorted_rows(language_model_scores(spark, sample))
    assert_counts_match_reference(rows, read_sample_texts(sample))
    assert (
        np.mean(
            [score > baseline for _, held_out, *_, baseline, score in rows if held_out]
        )
        > 0.9
    )


def test_scores_edge_case_documents(spark, corpus, as_if_huge):
    texts = dict(
        enumerate(
            [
                *(generate_text(seed % 9, 30) for seed in range(30)),
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
            ],
            start=-4,
        )
    )
    corpus.untidy_documents(texts)
    rows = collect_sorted_rows(language_model_scores(spark, corpus.path))
    assert_counts_match_reference(rows, texts)
    assert all(-np.inf < row[-1] < 0 for row in rows)


def test_averaged_replicas_learn_long_range_dependencies(corpus):
    rng = Random(0)

    def generate_phrases(end_words: str) -> str:
        return " ".join(
            f"{'ab'[variant]} x x x {end_words[variant]}"
            for variant in rng.choices((0, 1), k=20)
        )

    model = train_language_model(
        corpus.documents((doc_id, generate_phrases("yz")) for doc_id in range(600))
    )
    eval_docs = corpus.documents(
        enumerate([generate_phrases("yz"), generate_phrases("zy")]), "unseen"
    )
    (_, matching_score), (_, swapped_score) = collect_sorted_rows(
        model.score(eval_docs), "doc_id", "score"
    )
    assert matching_score > 2 * 20 * log10(0.5) and swapped_score < matching_score - 20


def test_rare_words_share_probability_by_count_regardless_of_lexicon_size(corpus):
    train_docs = corpus.documents([(1, "a a a a a b b b c")])
    eval_docs = corpus.documents(enumerate(["b", "c", "unseen"]), "asked")
    small_lexicon_rows, large_lexicon_rows = (
        collect_sorted_rows(
            train_language_model(
                train_docs, TrainingConfig(network_words=1, lexicon_words=lexicon_size)
            ).score(eval_docs)
        )
        for lexicon_size in (1, 100)
    )
    assert small_lexicon_rows == large_lexicon_rows
    assert [
        10 ** (row[-1] - small_lexicon_rows[2][-1]) for row in small_lexicon_rows
    ] == pytest.approx([4, 2, 1])


@pytest.mark.parametrize("texts", [{}, {1: "only held out"}])
def test_handles_empty_training_set(spark, corpus, texts):
    corpus.documents(texts.items())
    rows = collect_sorted_rows(language_model_scores(spark, corpus.path))
    assert_counts_match_reference(rows, texts)
    assert all(held_out for _, held_out, *_ in rows)
