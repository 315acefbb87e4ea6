"""Text encoding with a pretrained tokenizer."""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tillstream.llm.batches import map_texts, split_words
from tillstream.llm.corpus import select_document_texts

ID_TYPE = np.dtype("<u4")

_CACHE_ENTRY_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})
_MEMORY_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 256
_SEPARATOR = "^"


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` file and its end-of-document token id. The path must be readable by every executor.

    Set ``wordwise`` only for a tokenizer that drops whitespace and never merges across it. A text's ids are then
    the concatenation of its words' ids, so each word is encoded once and cached, which is several times faster.
    """

    path: str
    end_id: int
    wordwise: bool = False

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self.wordwise:
            encoded = _get_word_cache(self.path).encode(texts)
        else:
            encoded = [_ids(self.path, text) for text in texts.to_pylist()]
        return [np.append(ids, ID_TYPE.type(self.end_id)) for ids in encoded]


def get_word_bpe_tokenizer(folder: str | None = None) -> Tokenizer:
    """Return the lowercasing BPE tokenizer (49,408 tokens) in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        wordwise=True,
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``n_tokens`` for each ``doc_id`` in ``deduplicate_by_id(docs)``.

    The count includes the end-of-document token. Null text is treated as empty.
    """

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": [len(ids) for ids in tokenizer.encode(chunk["text"])],
        }

    return map_texts(
        select_document_texts(docs), count_chunk_tokens, "doc_id long, n_tokens long"
    )


class _WordCache:
    """A per-worker cache of token ids by word. Only cache misses are converted to Python objects."""

    def __init__(self, path: str):
        self.path = path
        [self.separator] = _ids(path, _SEPARATOR)
        self.known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(texts)
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[offsets[1:-1]]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        cache = pa.Table.from_batches(self.known, _CACHE_ENTRY_SCHEMA)
        hits = cache.filter(pc.is_in(cache["word"], distinct_words))
        misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, hits["word"]))
        )
        new_entries = [
            self._learn(misses.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_entries = pa.Table.from_batches(
            new_entries, _CACHE_ENTRY_SCHEMA
        ).combine_chunks()
        # Common words tend to be cached first, so evict the newest entries.
        if cache.nbytes > _MEMORY_BYTES:
            del self.known[len(self.known) // 2 :]
        self.known += new_entries.to_batches()
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, entries["word"]))
        )

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        """Encode the words in one separator-delimited call, or individually if any contains the separator."""
        decoded_words = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = _ids(self.path, f" {_SEPARATOR} ".join([*decoded_words, ""]))
        word_ends = np.flatnonzero(ids == self.separator)
        if len(word_ends) == len(words):
            ids_by_word = pa.ListArray.from_arrays(
                np.append(0, word_ends - np.arange(len(word_ends))),
                np.delete(ids, word_ends),
            )
        else:
            ids_by_word = [_ids(self.path, word) for word in decoded_words]
        return pa.record_batch(
            {"word": words, "ids": ids_by_word}, schema=_CACHE_ENTRY_SCHEMA
        )


def _ids(path: str, text: str) -> np.ndarray:
    [encoded] = _load_tokenizer(path).encode_batch_fast(
        [text], add_special_tokens=False
    )
    return np.array(encoded.ids, ID_TYPE)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> tokenizers.Tokenizer:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizers.Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(path)
