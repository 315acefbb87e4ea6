"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, regardless
of their names, including null values. Every stage processes text without truncation, treats null text as empty and
returns an empty DataFrame for empty input. From the second stage on, rows with a null ``doc_id`` are dropped and the
rest are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import read_corpus
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.line_dedup import dedup_lines
from tillstream.llm.packing import pack_sequences
from tillstream.llm.quality import drop_low_quality
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tokenizer import count_tokens, get_word_bpe_tokenizer
from tillstream.session import create_session
from tillstream.storage import Folder, create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones. Duplicate rows are evaluated independently."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and recompute ``n_chars`` if the column exists.

    Documents are retained even if they are empty before or after cleaning.
    """
    cleaned_df = dedup_lines(docs).select("doc.*")
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Empty documents are retained."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. An empty document takes one position for its EOS token."""
    return pack_sequences(count_tokens(docs, get_word_bpe_tokenizer()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet for the next to read.

    Results are persisted in ``output_dir`` by stage name, and a rerun skips any stage whose output already exists.
    Without ``output_dir``, results go to a scratch directory and each is deleted once the next stage completes.
    """
    docs = read_corpus(spark, sf_dir)
    output_folder = Folder(
        spark, output_dir or create_scratch_folder(spark, "pipeline").path
    )
    previous_output = None
    for stage_name, stage in STAGES:
        if not (output_folder / stage_name).exists():
            with output_folder.adding(stage_name) as stage_output, scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_output.path)
            if previous_output and not output_dir:
                previous_output.remove()
            previous_output = stage_output
        docs = spark.read.parquet((output_folder / stage_name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source",
        required=True,
        metavar="FOLDER",
        help="the folder of documents and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the stages' results are kept",
    )
    folders = parser.parse_args()
    run(create_session("corpus pipeline"), folders.source, folders.output)
