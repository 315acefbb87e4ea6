"""Score documents by their likelihood under a recurrent language model trained on the corpus itself.

The network predicts a frequent word, the end-of-document token or a rare-word token. Individual rare words are scored
with add-one smoothed counts over the whole corpus, so the vocabulary is unbounded while the network size stays fixed.

Training uses local gradient descent with model averaging. Each task trains a replica on its own documents, and an
aggregation averages the replicas, weighted by token count. Training runs for a single epoch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import log, log10
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    map_texts,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
)
from tillstream.llm.corpus import select_document_texts
from tillstream.llm.gru import END_SYMBOL, Gru, Trainer
from tillstream.storage import materialize

_RARE_SYMBOL = END_SYMBOL + 1
_FIRST_WORD_SYMBOL = _RARE_SYMBOL + 1
_LEXICON_WORD_BYTES = 64
_CHUNK_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: ``hidden`` units, ``network_words`` words in ``classes``, and a backpropagation ``window``.

    Documents are hashed into ``phases``, each a (data share, learning rate) pair, and replicas are averaged after
    each phase. Early phases are short so that the replicas' hidden units align before longer independent training.

    The counts of at most ``lexicon_words`` frequent words are sent to every task. Other words are looked up with a
    join, which gives the same result.
    """

    hidden: int = 16
    network_words: int = 1000
    classes: int = 24
    window: int = 32
    phases: tuple[tuple[int, float], ...] = ((1, 0.03), (3, 0.015), (28, 0.004))
    lexicon_words: int = 400_000
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and their ``counts``, most frequent first. The top ``modelled`` are the network vocabulary."""

    words: pa.Array
    counts: np.ndarray
    modelled: int

    def of_network(self) -> Self:
        """Return the lexicon truncated to the network vocabulary, which is all that training needs."""
        return replace(
            self,
            words=self.words.take(np.arange(self.modelled)),
            counts=self.counts[: self.modelled],
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon's length for out-of-vocabulary (OOV) words."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def symbols(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode word ranks as network symbols, appending ``END_SYMBOL`` to each document."""
        return np.insert(
            np.where(ranks < self.modelled, ranks + _FIRST_WORD_SYMBOL, _RARE_SYMBOL),
            offsets[1:],
            END_SYMBOL,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``counts`` (``word``, ``count``) of all words in the training documents.

    Text is ASCII-lowercased and split on ASCII whitespace, and each document gets one end-of-document token.
    """

    network: Gru
    lexicon: Lexicon
    counts: DataFrame
    n_documents: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_documents

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per ``doc_id``.

        ``score`` is the model's score for the whole text. ``unigram_score`` is an add-one smoothed unigram baseline.
        A null or empty text has only the end token. Null or duplicate ids are handled by ``deduplicate_by_id``, and
        other columns are ignored. Empty input produces empty output.
        """
        network = self.network
        lexicon = self.lexicon
        n_end_tokens = self.n_documents
        log_total_mass = log10(
            self.n_tokens + self.n_distinct_words + min(n_end_tokens, 1) + 1
        )
        modelled_mass = int(lexicon.counts[: lexicon.modelled].sum()) + lexicon.modelled
        log_rare_mass = log10(self.n_words + self.n_distinct_words - modelled_mass + 1)

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            words, offsets = _tokenize_chunk(chunk)
            ranks = lexicon.ranks(words)
            token_offsets = offsets + np.arange(len(offsets))
            oov_indices = np.flatnonzero(ranks == len(lexicon.words))
            oov_offsets = np.searchsorted(oov_indices, offsets).astype(np.int32)
            log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
            rare_log_probs = np.where(
                np.arange(len(log_counts)) < lexicon.modelled,
                0,
                log_counts - log_rare_mass,
            )
            network_scores = network.log_likelihoods(
                lexicon.symbols(ranks, offsets), token_offsets
            ) / log(10)
            ranks_by_doc = np.split(ranks, offsets[1:-1])
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_known": np.diff(offsets)
                - np.diff(oov_offsets)
                + min(n_end_tokens, 1),
                "log_counts": [
                    log_counts[doc_ranks].sum() + log10(n_end_tokens + 1)
                    for doc_ranks in ranks_by_doc
                ],
                "score": network_scores
                + [rare_log_probs[doc_ranks].sum() for doc_ranks in ranks_by_doc],
                "unlisted": pa.ListArray.from_arrays(
                    oov_offsets, words.take(oov_indices)
                ),
            }

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, unlisted array<string>"
        scored = materialize(
            map_texts(select_document_texts(docs), score_chunk, schema, _CHUNK_BYTES)
        )
        oov_adjustments = (
            scored.select("doc_id", F.explode("unlisted").alias("word"))
            .join(self.counts, "word")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("gain"),
            )
        )
        return scored.join(oov_adjustments, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            (
                F.col("log_counts")
                + F.zeroifnull("gain")
                - F.col("n_tokens") * log_total_mass
            ).alias("unigram_score"),
            (F.col("score") + F.zeroifnull("gain")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all of ``docs``, handling nulls and duplicates as ``LanguageModel.score`` does.

    With empty input the network stays untrained. Its weights depend on how the documents are partitioned; the word
    counts do not.
    """
    texts = select_document_texts(docs)
    partial_counts = map_texts(
        texts, _count_words, "word string, count long", _CHUNK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_documents = texts.count()
    n_words, n_distinct_words = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    lexicon = _build_lexicon(counts, config)
    network_lexicon = lexicon.of_network()
    frequencies = np.array(
        [n_documents, n_words - network_lexicon.counts.sum(), *network_lexicon.counts]
    )
    network = Gru.from_counts(frequencies, config.hidden, config.classes, config.seed)
    phase_offsets = lengths_to_offsets([share for share, _ in config.phases]).tolist()
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), phase_offsets[-1])
    for start, end, (_, lr) in zip(phase_offsets, phase_offsets[1:], config.phases):
        network = _train_phase(
            texts.where(bucket.between(start, end - 1)),
            network_lexicon,
            network,
            config.window,
            lr,
        )
    return LanguageModel(
        network, lexicon, counts, n_documents, n_words, n_distinct_words
    )


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(chunk["text"]))


def _count_words(chunk: pa.RecordBatch) -> dict:
    word_counts = pc.value_counts(_tokenize_chunk(chunk)[0])
    return {"word": word_counts.field("values"), "count": word_counts.field("counts")}


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Build a lexicon of the most frequent short words that fit. A histogram finds the cutoff without a full sort."""
    short_words = counts.where(F.octet_length("word") <= _LEXICON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = (
        histogram.orderBy(F.desc("count")).limit(config.lexicon_words + 1).toArrow()
    )
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > config.lexicon_words
    ]
    entries = short_words.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    entries = entries.sort_by([("count", "descending"), ("word", "ascending")])
    n_modelled = min(config.network_words, len(entries))
    return Lexicon(
        entries["word"].combine_chunks(), entries["count"].to_numpy(), n_modelled
    )


def _train_phase(
    texts: DataFrame, lexicon: Lexicon, network: Gru, window: int, learning_rate: float
) -> Gru:
    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, window, learning_rate)
        n_tokens = 0
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words, offsets = _tokenize_chunk(chunk)
            symbols = lexicon.symbols(lexicon.ranks(words), offsets)
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [n_tokens], "vector": [trainer.network.vector]}
            )

    replicas = texts.mapInArrow(train_replica, "tokens long, vector array<float>")
    weights = replicas.select("tokens", F.posexplode("vector").alias("slot", "weight"))
    means = (
        weights.groupBy("slot")
        .agg(F.expr("float(sum(double(weight) * tokens) / sum(tokens)) AS mean"))
        .toArrow()
    )
    return (
        replace(network, vector=means.sort_by("slot")["mean"].to_numpy())
        if len(means)
        else network
    )
