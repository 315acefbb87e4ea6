import re
from random import Random

import pytest

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    word_ngrams,
    read_sample_texts,
    extract_words,
)
from tillstream.llm import substring_dedup
from tillstream.llm.queries import repeated_passage_counts
from tillstream.llm.substring_dedup import dedup_substrings


def reference_deduplicated_words(texts: dict, window_words: int) -> list[list[str]]:
    seen_ngrams, deduped_docs = set(), []
    for _, text in sorted(texts.items()):
        words, duplicate_positions = extract_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window_words)):
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + window_words))
            seen_ngrams.add(ngram)
        deduped_docs.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduped_docs


def test_counts_match_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        repeated_passage_counts(spark, sample),
        read_sample_texts(sample),
        "repeated_passage_counts",
    )


def test_counts_match_sql_on_edge_cases_and_all_alignments(spark, corpus, as_if_huge):
    texts = []
    for offset in range(12):
        for length in (19, 20, 21):
            passage = generate_text(100 * offset + length, length)
            texts += [
                f"{'x ' * offset}{passage}",
                f"{'y ' * (11 - offset)}{passage.replace(' ', '\n')} tail",
            ]
    halves = [
        " ".join(generate_text(20, 20).split()[start : start + 10]) for start in (0, 10)
    ]
    texts += [
        *halves,
        generate_text(20, 20).upper(),
        *EDGE_CASE_TEXTS,
        "la " * 30_000,
        f"{generate_text(1, 30_000)} {generate_text(1, 30_000)}",
    ]
    texts = dict(enumerate(texts, start=-9))
    corpus.untidy_documents(texts)
    assert_matches_sql(
        repeated_passage_counts(spark, corpus.path), texts, "repeated_passage_counts"
    )


@pytest.mark.parametrize(("width", "passes"), [(1, 1), (9, 3), (12, 1)])
def test_deduplicates_repeated_blocks_with_different_suffixes(
    corpus, as_if_huge, width, passes
):
    rng = Random(width)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 40)))
        for doc_id in range(80)
    }
    deduped_df = dedup_substrings(corpus.documents(texts.items()), width, passes)
    assert [
        extract_words(text)
        for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == reference_deduplicated_words(texts, width)


def test_removes_maximal_spans_and_preserves_other_whitespace(corpus):
    docs_df = corpus.documents([(1, "a b c d e"), (2, " new\na b  c d\tend\n\nc d e")])
    assert collect_sorted_rows(dedup_substrings(docs_df, window_words=3)) == [
        (1, "a b c d e", 5, 0, []),
        (2, " new\nend\n\n", 9, 7, [{"start": 1, "end": 5}, {"start": 6, "end": 9}]),
    ]


def test_shuffles_probes_without_positions_and_text_only_once(
    corpus, as_if_huge, written_plans
):
    deduped_df = dedup_substrings(
        corpus.documents([(1, generate_text(1, 30)), (2, f"x {generate_text(1, 30)}")])
    )
    assert {row.doc_id: row.n_removed for row in deduped_df.collect()} == {1: 0, 2: 30}
    assert (
        len(
            [
                plan
                for plan in written_plans
                if re.search(r"MapInArrow .*, \[block#\d+L\]", plan)
            ]
        )
        == 2
    )
    final_plan = get_physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1


def test_anchor_false_positives_do_not_affect_result(corpus, as_if_huge, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SPARE_BITS", 0)
    texts = {
        doc_id: f"{generate_text(100 + doc_id, 20 + doc_id)} {generate_text(doc_id % 4, 15 + doc_id)}"
        for doc_id in range(24)
    }
    deduped_df = dedup_substrings(corpus.documents(texts.items()))
    assert [
        extract_words(text)
        for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == reference_deduplicated_words(texts, 20)


def test_handles_null_ids_duplicate_ids_and_missing_text(corpus):
    rows = [
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (4, "a b"),
        (4, "x a b c"),
        (5, "b c"),
    ]
    deduped_df = dedup_substrings(corpus.documents(rows), window_words=3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "a b c"),
        (4, "x "),
        (5, "b c"),
    ]


def test_empty_corpus_returns_no_rows(spark, corpus):
    corpus.documents([])
    assert collect_sorted_rows(repeated_passage_counts(spark, corpus.path)) == []
