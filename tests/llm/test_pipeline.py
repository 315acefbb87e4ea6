from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tillstream.storage import materialize

COLUMNS = {
    "lang": pa.string(),
    "doc_id": pa.int64(),
    "text": pa.string(),
    "n_chars": pa.int64(),
}
FOOTER = generate_text(90, 30)
QUESTION = generate_text(91, 20)


def write(corpus, rows):
    corpus.benchmark([(1, QUESTION)])
    return corpus.write(
        "documents",
        COLUMNS,
        [(None, doc_id, text, text and len(text) or 0) for doc_id, text in rows],
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    texts = {
        **{doc_id: f"{generate_text(doc_id, 60)}\n{FOOTER}" for doc_id in range(1, 6)},
        6: generate_text(1, 60),
        7: f"{generate_text(7, 60)} {QUESTION}",
        8: generate_text(8, 20_000),
        9: FOOTER,
    }
    docs, doc_ids_by_stage = write(corpus, texts.items()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus.path))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
    # Doc 9 is dropped as too short, so it cannot keep the footer. Doc 6 duplicates doc 1 only after footer removal.
    assert doc_ids_by_stage == {
        "quality_rules": [1, 2, 3, 4, 5, 6, 7, 8],
        "line_dedup": [1, 2, 3, 4, 5, 6, 7, 8],
        "simhash_near_dedup": [1, 2, 3, 4, 5, 7, 8],
        "benchmark_decontamination": [1, 2, 3, 4, 5, 8],
    }
    expected_texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(1, 5)} | {
        5: texts[5],
        8: texts[8],
    }
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, corpus.path), "doc_id"
        )
    } == set(expected_texts)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus):
    clean_text = generate_text(1, 60)
    docs = write(
        corpus,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, clean_text),
            (20, clean_text),
            (None, clean_text),
        ],
    )
    row_counts = [
        stage(spark, docs, corpus.path).count() for _, stage in corpus_pipeline.STAGES
    ]
    # Four of the edge-case texts have no words, so they count as duplicates of each other.
    assert row_counts == [3, 9, 6, 9, 9]


def test_run_persists_stage_outputs_and_resumes_after_failure(spark, corpus, output):
    corpus.documents([(1, generate_text(1, 60)), (2, generate_text(1, 60))])
    with pytest.raises(Exception, match="benchmark"):
        corpus_pipeline.run(spark, corpus.path, output)
    existing_files = set(Path(output).glob("*/*.parquet"))
    corpus.benchmark([])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus.path, output), "doc_id"
    ) == [(1,)]
    assert {
        file.parent.name
        for file in set(Path(output).glob("*/*.parquet")) - existing_files
    } == {
        "benchmark_decontamination",
        "best_fit_packing",
    }


def test_empty_input_returns_no_rows(spark, corpus):
    write(corpus, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus.path)) == []
