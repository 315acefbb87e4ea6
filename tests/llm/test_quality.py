import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    word_ngrams,
    read_sample_texts,
    extract_words,
)
from tillstream.llm.corpus import read_corpus
from tillstream.llm.quality import QualityRule, assess_quality, drop_low_quality
from tillstream.llm.queries import quality_verdicts

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngram_counts = Counter(ngrams := word_ngrams(words, 3))
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_are_computed_per_row(spark, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b",
        "x\nx\n \n \nx \nx",
        "#*$%&|<>!",
        generate_text(1, 100_000),
        "ab " * 100_000,
    ]
    rows = [*enumerate(texts), (4, "one"), (4, "another"), (None, "no id")]
    corpus.documents(rows)
    assert_same_rows(
        collect_sorted_rows(quality_verdicts(spark, corpus.path), *COUNT_COLUMNS),
        [reference_counts(*row) for row in rows],
    )


def test_verdicts_match_labels_on_sample_data(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    assert_same_rows(
        collect_sorted_rows(verdicts_df, *COUNT_COLUMNS),
        [reference_counts(*row) for row in read_sample_texts(sample).items()],
    )
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_corpus(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_each_rule_flags_only_its_target_violation(corpus):
    lines = [generate_text(seed, 10) for seed in range(8)]
    failing_text_by_rule = {
        "too_short": generate_text(0, 49),
        "repetitive": f"{generate_text(0, 49)} {generate_text(1, 25)} {generate_text(1, 25)}",
        "odd_word_length": f"{generate_text(0, 60)} {'x' * 1000}",
        "many_symbols": generate_text(0, 60) + " #######",
        "few_stop_words": re.sub(r"\b(the|of|and) ", "", generate_text(0, 90)),
        "many_capitals": generate_text(0, 60).upper(),
        "repeated_lines": generate_text(0, 60) + "\nagain" * 6,
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    passing_texts = [
        generate_text(0, 50),
        f"{generate_text(0, 50)} {generate_text(1, 25)} {generate_text(1, 25)}",
        generate_text(0, 59) + " ######",
    ]
    docs_df = corpus.documents(
        enumerate([*passing_texts, *failing_text_by_rule.values()])
    )
    assert collect_sorted_rows(
        assess_quality(docs_df), "doc_id", "broken_rules"
    ) == list(enumerate([[]] * 3 + [[rule] for rule in failing_text_by_rule]))
    filtered_df = drop_low_quality(docs_df)
    assert (filtered_df.schema, collect_sorted_rows(filtered_df, "doc_id", "text")) == (
        docs_df.schema,
        list(enumerate(passing_texts)),
    )


@pytest.mark.parametrize(
    ("rules", "kept"), [([], [0, 1]), ([QualityRule("long", "n_words", most=2)], [0])]
)
def test_filters_with_custom_rules(corpus, rules, kept):
    docs_df = corpus.documents(enumerate(["a b", "a b c"]))
    assert collect_sorted_rows(drop_low_quality(docs_df, rules), "doc_id") == [
        (doc_id,) for doc_id in kept
    ]


def test_rules_compile_to_single_expression_without_shuffle_or_python_udf(corpus):
    docs_df = corpus.documents([])
    for df in (assess_quality(docs_df).where("kept"), drop_low_quality(docs_df)):
        assert collect_sorted_rows(df) == []
        assert not re.search("Exchange|Python|Arrow", get_physical_plan(df))
        assert get_physical_plan(df).count("sort_array") == 1
