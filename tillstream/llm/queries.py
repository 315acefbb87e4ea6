"""Queries that run each operator with its default settings on the full tables in a source folder.

Where an operator returns texts or ids, the query reports their hash so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.chat import format_conversations
from tillstream.llm.corpus import read_corpus, select_document_texts
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.language_model import train_language_model
from tillstream.llm.line_dedup import dedup_lines
from tillstream.llm.packing import pack_sequences
from tillstream.llm.pii import DETECTORS, TERM_KIND, sanitise
from tillstream.llm.quality import REPETITIVE, TOO_SHORT, assess_quality
from tillstream.llm.simhash import find_near_duplicates
from tillstream.llm.substring_dedup import dedup_substrings
from tillstream.llm.token_store import TokenStore
from tillstream.llm.tokenizer import count_tokens, get_word_bpe_tokenizer
from tillstream.storage import create_scratch_folder


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest id in its near-duplicate component."""
    components = find_near_duplicates(read_corpus(spark, source))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by kind and all redacted spans, formatted as ``kind:start:end``.

    ``base_sha256`` hashes only the spans found by the detectors, excluding revealing terms.
    """
    kinds = [detector.kind for detector in DETECTORS]

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return sanitise(read_corpus(spark, source)).select(
        "doc_id",
        *[F.size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(F.concat_ws(",", *map(format_spans, kinds)), 256).alias("base_sha256"),
        F.concat_ws(",", *map(format_spans, [*kinds, TERM_KIND])).alias("spans"),
        F.size(format_spans(TERM_KIND)).cast("long").alias("n_terms"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def stored_token_checksums(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the token store to ``output`` or a scratch folder, then read back each document's location and checksum."""
    store = TokenStore(spark, output or create_scratch_folder(spark, "tokens").path)
    store.write(read_corpus(spark, source), get_word_bpe_tokenizer())
    return store.documents(with_ids=False)


def maximal_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return the conversations that are not a prefix of another conversation, formatted for training."""
    return format_conversations(read_corpus(spark, source, "conversations"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main metrics and quality result. ``base_failed`` means too short or too repetitive."""
    return assess_quality(read_corpus(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "broken_rules", F.lit([TOO_SHORT.name, REPETITIVE.name])
        ).alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def boilerplate_line_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a hash of the remaining text."""
    return dedup_lines(read_corpus(spark, source).select("doc_id", "text")).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and maximum containment."""
    texts = select_document_texts(read_corpus(spark, source))
    contamination = (
        find_contamination(texts, read_corpus(spark, source, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            F.sort_array(F.collect_list("item_id"))
            .cast("array<string>")
            .alias("items"),
        )
    )
    return texts.join(contamination, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("containment").alias("containment"),
        F.concat_ws(",", "items").alias("items"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and its unigram baseline."""
    docs = read_corpus(spark, source)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return the placement of each document's tokens in the packed training sequences."""
    return pack_sequences(
        count_tokens(read_corpus(spark, source), get_word_bpe_tokenizer())
    )


def repeated_passage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and duplicate word counts, and a hash of the remaining words, single-spaced."""
    return dedup_substrings(read_corpus(spark, source), single_spaced=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
