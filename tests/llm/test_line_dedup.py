import os

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    read_sample_texts,
)
from tillstream.llm.line_dedup import (
    BoilerplateRule,
    LineIndex,
    Run,
    dedup_lines,
    hash_lines,
    remove_lines,
)
from tillstream.llm.queries import boilerplate_line_counts

NOTICE = "all rights reserved by the invented press"


def test_matches_spec_on_sample_data(spark, sample, no_python):
    assert_matches_sql(
        boilerplate_line_counts(spark, sample),
        read_sample_texts(sample),
        "boilerplate_line_counts",
    )


def test_matches_spec_on_edge_cases_at_thresholds(spark, corpus, as_if_huge):
    notice_variants = [
        NOTICE,
        NOTICE.upper(),
        f" \t{NOTICE}\r",
        f"{NOTICE}\n{NOTICE}\nown",
        f"own\n{NOTICE}\n",
    ]
    below_min_documents = [f"{'f' * 50}\n{'f' * 50}"] * 4
    code_point_lengths = [f"{'😀' * 39}\n{'😀' * 40}"] * 5
    non_ascii_case_variants = ["É" * 40] * 3 + ["é" * 40] * 3
    long_text = "\n".join(
        NOTICE if index % 2 else generate_text(index, 8) for index in range(40_000)
    )
    texts = [
        *notice_variants,
        *EDGE_CASE_TEXTS,
        *below_min_documents,
        *code_point_lengths,
        *non_ascii_case_variants,
        long_text,
        f"{NOTICE}\n{NOTICE}",
    ]
    texts = {2**60 + index: text for index, text in enumerate(texts)} | {-5: NOTICE}
    corpus.untidy_documents(texts)
    assert_matches_sql(
        boilerplate_line_counts(spark, corpus.path), texts, "boilerplate_line_counts"
    )


def test_preserves_extra_columns_and_null_texts(corpus):
    docs = corpus.documents([(1, f"{NOTICE}\nfirst"), (2, NOTICE), (3, None)])
    cleaned_df = dedup_lines(docs, BoilerplateRule(min_documents=2), batches=1).select(
        "doc.*"
    )
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines") == [
        (1, "first", "extra"),
        (2, NOTICE, "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    corpus.documents([])
    assert collect_sorted_rows(boilerplate_line_counts(spark, corpus.path)) == []


def test_index_merges_batches_and_compacts_runs(spark, corpus, output, written_plans):
    rule = BoilerplateRule(min_documents=2)
    docs = corpus.documents(
        (doc_id, f"{NOTICE}\n{generate_text(doc_id, 10)}") for doc_id in range(5)
    )
    index = LineIndex(spark, output, rule, fanout=2)
    for batch_id in range(4):
        index.add(hash_lines(docs.where(f"doc_id = {4 - batch_id}"), rule), batch_id)
    assert sorted(name for name in os.listdir(output) if name.startswith("level")) == [
        Run(2, 0, 3).name
    ]

    reopened_index = LineIndex(spark, output, rule, fanout=2)
    new_docs = docs.where("doc_id = 0")
    for _ in range(2):
        reopened_index.add(hash_lines(new_docs, rule), 4)
    assert reopened_index.runs() == [Run(2, 0, 3), Run(0, 4, 4)]
    # The batch is sorted for the merge. The stored run needs no shuffle or sort and already contains NOTICE.
    assert "LeftAnti" in written_plans[-1] and "Bucketed: true" in written_plans[-1]
    assert written_plans[-1].count("Sort [") == 1
    assert spark.read.parquet(f"{output}/{Run(0, 4, 4).name}").count() == 1
    assert collect_sorted_rows(
        remove_lines(new_docs, reopened_index.surplus(hash_lines(new_docs, rule))),
        "doc.text",
    ) == [(generate_text(0, 10),)]
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="was built for"):
        LineIndex(spark, output)
