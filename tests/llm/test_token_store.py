import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_texts
from tillstream.llm import tokenizer as tokenizer_module
from tillstream.llm.addressable import AddressableCode
from tillstream.llm.queries import stored_token_checksums
from tillstream.llm.token_store import TokenStore
from tillstream.llm.tokenizer import get_word_bpe_tokenizer
from tillstream.session import configured


def reference_token_ids(texts: dict) -> dict[int, list[int]]:
    reference_tokenizer = tokenizers.Tokenizer.from_file(get_word_bpe_tokenizer().path)
    return {
        doc_id: reference_tokenizer.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).ids
        + [1]
        for doc_id in sorted(texts)
    }


@pytest.mark.parametrize("distinct", [1, 256, 257, 1025, 5000, 70_000])
def test_addressable_code_round_trips_with_sequential_and_random_access(distinct):
    rng = np.random.default_rng(distinct)
    token_ids = (
        rng.permutation(
            np.concatenate([np.arange(distinct), rng.zipf(1.3, 20_000) % distinct])
        )
        * 3
    )
    encoded = AddressableCode.of(token_ids)
    positions = rng.permutation(len(token_ids))
    assert (encoded.decode() == token_ids).all()
    assert (encoded.at(positions) == token_ids[positions]).all()


def test_addressable_code_handles_empty_input():
    encoded = AddressableCode.of(np.zeros(0, np.uint32))
    assert len(encoded.decode()) == len(encoded.at([])) == 0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*" \n ́Σİ'", "'s", "^", "<|endoftext|>", "word"])
        | st.text(max_size=3)
    )
)
def test_wordwise_encoding_matches_full_text_encoding(fragments):
    text = pa.array(["".join(fragments)])
    assert (
        get_word_bpe_tokenizer().encode(text)[0].tolist()
        == replace(get_word_bpe_tokenizer(), wordwise=False).encode(text)[0].tolist()
    )


def test_word_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMORY_BYTES", 5000)
    texts = {seed: generate_text(seed % 3, 700) for seed in range(6)}
    assert {
        seed: get_word_bpe_tokenizer().encode(pa.array([text]))[0].tolist()
        for seed, text in texts.items()
    } == reference_token_ids(texts)


def test_checksums_and_storage_size_on_sample_data(spark, sample, output):
    tokens_by_doc = reference_token_ids(read_sample_texts(sample))
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert collect_sorted_rows(stored_token_checksums(spark, sample, output)) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    stored_bytes = sum(
        file.stat().st_size for file in Path(output).glob("segments/*.parquet")
    )
    assert stored_bytes < 1.5 * sum(map(len, tokens_by_doc.values()))


def test_edge_cases_round_trip_across_multiple_files_and_segments(
    spark, corpus, output, as_if_huge
):
    texts = [
        *(generate_text(seed, 80) for seed in range(60)),
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        generate_text(1, 100_000),
    ]
    texts = {7 * index - 100: text for index, text in enumerate(texts)}
    tokens_by_doc = reference_token_ids(texts)
    store = TokenStore(spark, output)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.write(
            corpus.untidy_documents(texts), get_word_bpe_tokenizer(), segment_bytes=1000
        )
    assert collect_sorted_rows(store.documents(), "doc_id", "ids") == list(
        tokens_by_doc.items()
    )

    files = sorted(Path(output).glob("segments/*.parquet"))
    assert len(files) > 1
    assert sum(pq.read_table(files)["doc_ids"].to_pylist(), []) == list(tokens_by_doc)

    token_stream = [
        token for token_ids in tokens_by_doc.values() for token in token_ids
    ]
    valid_positions = [0, *range(1, len(token_stream), 997), len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [
            (position,)
            for position in (*valid_positions, 0, -1, None, len(token_stream))
        ],
        "position long",
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (position, token_stream[position]) for position in sorted(set(valid_positions))
    ]


def test_empty_corpus_returns_no_rows_and_overwrite_is_rejected(spark, corpus, output):
    corpus.documents([])
    assert collect_sorted_rows(stored_token_checksums(spark, corpus.path, output)) == []
    with pytest.raises(Exception, match="already exists"):
        stored_token_checksums(spark, corpus.path, output)
