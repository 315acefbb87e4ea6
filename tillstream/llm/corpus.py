"""Helpers for reading input tables, deduplicating documents by id and joining results back to documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.storage import materialize

logger = logging.getLogger(__name__)

# Session config key: the maximum size, in bytes, of a result table that is broadcast.
MAX_BROADCAST_BYTES = "spark.tillstream.maxVerdictBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = str(32 * 1024 * 1024)
_ROW_OVERHEAD_BYTES = 64


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns. Only the ids are shuffled unless rows must be dropped.

    Among rows with the same id, the one whose text sorts last is kept. Rows with a null id are dropped, since no
    result could reference them. Both cases log a warning.
    """
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs
    logger.warning(
        "%d of %d rows have no doc_id or repeat one, and are left out",
        n_rows - n_ids,
        n_rows,
    )
    row = F.struct("*")
    selected_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``. Null texts become empty."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` does not appear in ``excluded``."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if small; otherwise rely on a shuffle join that splits skewed keys."""
    df = materialize(df)
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, _DEFAULT_MAX_BROADCAST_BYTES)
    )
    estimated_bytes = df.count() * _ROW_OVERHEAD_BYTES
    if 0 < estimated_bytes <= max_bytes:
        estimated_bytes += df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
    return F.broadcast(df) if estimated_bytes <= max_bytes else df
