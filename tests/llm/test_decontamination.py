from random import Random

import regex

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    word_ngrams,
    read_sample_texts,
)
from tillstream.llm import decontamination
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.queries import benchmark_contamination


def reference_contamination(texts: dict, items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    ngram_sizes = {
        (item_id, text): min(5, len(tokenize(text)))
        for item_id, text in items
        if tokenize(text)
    }
    item_ngrams = [
        (item_id, n, set(word_ngrams(tokenize(text), n)))
        for (item_id, text), n in ngram_sizes.items()
    ]
    matches = []
    for doc_id, text in texts.items():
        doc_ngrams = {
            n: set(word_ngrams(tokenize(text), n)) for n in set(ngram_sizes.values())
        }
        overlaps = [
            (item_id, len(ngrams & doc_ngrams[n]), len(ngrams))
            for item_id, n, ngrams in item_ngrams
        ]
        matches += [
            (doc_id, item_id, shared / total)
            for item_id, shared, total in overlaps
            if 5 * shared >= 4 * total
        ]
    return matches


def test_matches_reference_on_sample_data(spark, sample, no_python):
    texts = read_sample_texts(sample)
    matches = reference_contamination(
        texts, list(read_sample_texts(sample, "benchmark").items())
    )
    item_ids_by_doc = {
        doc_id: sorted(
            item_id
            for matched_doc_id, item_id, _ in matches
            if matched_doc_id == doc_id
        )
        for doc_id in texts
    }
    assert matches
    assert_same_rows(
        collect_sorted_rows(
            benchmark_contamination(spark, sample), "doc_id", "contaminated", "items"
        ),
        [
            (doc_id, bool(item_ids), ",".join(map(str, item_ids)))
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )


def test_detects_items_of_any_length_near_overlap_threshold(corpus, as_if_huge):
    rng = Random(3)
    items = [
        (length, generate_text(length, length))
        for length in (2, 4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts = []
    for index in range(300):
        words = rng.choice(items)[1].split()
        excerpt = words[rng.randint(0, len(words) // 3) :]
        texts.append(
            f"{generate_text(1000 + index, rng.choice([0, 3, 400]))} {' '.join(excerpt)}"
        )
    reformatted_item = items[5][1].upper().replace(" ", ",\n")
    texts += [
        f"{generate_text(1, 100_000)} {reformatted_item}!",
        f"{items[6][1]} {items[7][1]}",
        *EDGE_CASE_TEXTS,
    ]
    items += [
        items[0],
        (None, items[4][1]),
        (14, items[6][1]),
        (500, None),
        (501, "?!"),
        (502, "la " * 30),
    ]
    texts = dict(enumerate([*texts, "la " * 4, "la " * 5]))
    matches_df = find_contamination(
        corpus.untidy_documents(texts), corpus.benchmark(items)
    )
    assert_same_rows(
        collect_sorted_rows(matches_df), reference_contamination(texts, items)
    )


def test_shared_item_template_does_not_generate_candidates(corpus, monkeypatch):
    template = generate_text(0, 24)
    candidates = []
    original_search = decontamination._search
    items = [
        (item_id, f"{template} {generate_text(item_id, 20)}")
        for item_id in range(1, 50)
    ] + [(0, generate_text(0, 6))]
    texts = {1: f"{generate_text(99, 50)} {template}", 2: items[6][1]}
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: candidates.append(original_search(*args)) or candidates[0],
    )
    matches_df = find_contamination(
        corpus.documents(texts.items()), corpus.benchmark(items)
    )
    assert_same_rows(
        collect_sorted_rows(matches_df), reference_contamination(texts, items)
    )
    assert collect_sorted_rows(candidates[0], "doc_id") == [(1,), (2,), (2,)]


def test_empty_benchmark_keeps_all_documents(corpus):
    docs = corpus.documents([(1, generate_text(1, 30)), (2, None)])
    assert collect_sorted_rows(
        drop_contaminated(docs, corpus.benchmark([]))
    ) == collect_sorted_rows(docs)


def test_empty_input_returns_no_rows(spark, corpus):
    corpus.documents([])
    corpus.benchmark([(1, generate_text(1, 20))])
    assert collect_sorted_rows(benchmark_contamination(spark, corpus.path)) == []
