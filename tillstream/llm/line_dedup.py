"""Line-level deduplication: long boilerplate lines shared by many documents are kept in only one of them.

Line statistics are stored as levelled runs sorted by line hash, as in an LSM tree, so adding a batch of documents
takes one merge with the runs and never rereads earlier texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import broadcast_if_small, deduplicate_by_id
from tillstream.llm.text import ascii_lower, let
from tillstream.session import configured
from tillstream.storage import (
    Folder,
    ScratchFolder,
    materialize,
    release_materialized,
    create_scratch_folder,
)

_WHITESPACE = " \t\n\v\f\r"
_HASH_BYTES = 16
_LAYOUT_FILE = "layout.json"
_RUN_SCHEMA = "hash binary, n_docs long, keeper long"
_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)")
# Lets a sort-merge join reuse the sort order of a run, which has one file per bucket.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for a boilerplate line: at least ``min_chars`` code points, in at least ``min_documents`` documents.

    Lines are measured and compared after trimming ASCII whitespace and lowercasing ASCII letters.
    """

    min_chars: int = 40
    min_documents: int = 5


class Run(NamedTuple):
    """A sorted run of line counts for batches ``first`` to ``last``, after ``level`` compactions."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}"

    def supersedes(self, other: Run) -> bool:
        return self.level > other.level and self.first <= other.first <= self.last


class LineIndex:
    """Maps each line hash to its document count and its ``keeper``, the largest id among those documents.

    Runs are bucketed and sorted by hash, so joining them needs neither a shuffle nor a sort. When a level reaches
    ``fanout`` runs, they are compacted into one run at the next level. Runs are committed atomically, so the index
    can be reopened after a crash. The number of buckets is fixed when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: BoilerplateRule = BoilerplateRule(),
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.rule = rule
        self.fanout = fanout
        self._written: dict[Run, ScratchFolder] = {}
        if _LAYOUT_FILE not in self.folder.names():
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.folder.write_text(
                _LAYOUT_FILE, json.dumps({"buckets": buckets, "rule": asdict(rule)})
            )
        layout = json.loads(self.folder.read_text(_LAYOUT_FILE))
        if layout["rule"] != asdict(rule):
            raise ValueError(f"the index in {path} was built for {layout['rule']}")
        self.buckets = layout["buckets"]

    def runs(self) -> list[Run]:
        """Return the active runs (those not superseded by compaction), oldest first."""
        all_runs = [
            Run(*map(int, match.groups()))
            for match in map(_RUN_NAME.fullmatch, self.folder.names())
            if match
        ]
        active_runs = [
            run
            for run in all_runs
            if not any(other.supersedes(run) for other in all_runs)
        ]
        return sorted(active_runs, key=lambda run: run.first)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the ``hash_lines`` output for new documents. Batch ids must increase; replaying a batch is a no-op.

        A line already recorded as boilerplate in a run is skipped unless this batch has a larger ``keeper``, so the
        most common lines appear in only a few runs.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        counts = lines.groupBy("hash").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        new_entries = counts.repartition(self.buckets, "hash")
        for run in runs:
            known_boilerplate = self._boilerplate(self._read(run)).toDF(
                "settled_hash", "settled_keeper"
            )
            is_redundant = F.expr("hash = settled_hash AND keeper <= settled_keeper")
            new_entries = new_entries.join(
                known_boilerplate.hint("merge"), is_redundant, "left_anti"
            )
        self._write(new_entries, Run(0, batch_id, batch_id))
        self._compact()

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the ``hash_lines`` rows that are currently boilerplate and are not in their ``keeper`` document."""
        if not (runs := self.runs()):
            return lines.limit(0)
        boilerplate = broadcast_if_small(self._boilerplate(self._merge(runs)))
        return (
            lines.join(boilerplate, "hash")
            .where("doc_id != keeper")
            .select(*lines.columns)
        )

    def _boilerplate(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_docs") >= self.rule.min_documents).select(
            "hash", "keeper"
        )

    def _merge(self, runs: Sequence[Run]) -> DataFrame:
        # Avoid a union of the bucketed tables: Spark 4.1 would treat the result as bucketed and skip the shuffle.
        entries = self.spark.read.schema(_RUN_SCHEMA).parquet(
            *[(self.folder / run.name).path for run in runs]
        )
        entries = entries.repartition(self.buckets, "hash")
        return entries.groupBy("hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fanout
        ):
            level += 1
            self._write(
                self._merge(level_runs),
                Run(level, level_runs[0].first, level_runs[-1].last),
            )
            for run in self._written.keys() & level_runs:
                self._written.pop(run).remove()

    def _write(self, counts: DataFrame, run: Run) -> None:
        with self.folder.adding(
            run.name
        ) as staging_folder, self._table_name() as table:
            with configured(self.spark, _BUCKET_ORDERING_CONF):
                writer = counts.write.bucketBy(self.buckets, "hash").sortBy("hash")
                writer.saveAsTable(table, format="parquet", path=staging_folder.path)
        self._written[run] = staging_folder

    def _read(self, run: Run) -> DataFrame:
        location = (self.folder / run.name).path
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION {location!r}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Files and DataFrames survive the drop."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def hash_lines(docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()) -> DataFrame:
    """Return ``doc_id``, ``line`` number and 128-bit ``hash`` for each normalized line that meets ``min_chars``."""
    lines = docs.select(
        F.col("doc_id").cast("long"),
        F.posexplode(F.split("text", "\n")).alias("line", "content"),
    )
    trimmed = F.btrim("content", F.lit(_WHITESPACE))
    digest = F.substring(F.unhex(F.sha2(ascii_lower(trimmed), 256)), 1, _HASH_BYTES)
    return lines.where(F.length(trimmed) >= rule.min_chars).select(
        "doc_id", "line", digest.alias("hash")
    )


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove ``lines`` from ``docs``, returning each row as a ``doc`` struct plus ``n_lines`` and ``n_dropped``."""
    dropped_lines = broadcast_if_small(
        lines.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "dropped"
        )
        return F.concat_ws("\n", F.transform(retained_indices, lambda i: text_lines[i]))

    text_lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    text = F.when(F.isnull("dropped"), F.col("doc.text")).otherwise(
        let(text_lines, rebuild_text)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(dropped_lines, "doc_id", "left")
        .select(
            F.col("doc").withField("text", text).alias("doc"),
            F.size(text_lines).cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        )
    )


def dedup_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Keep each boilerplate line only in the highest-id document containing it. Output matches ``remove_lines``.

    Documents are added to a temporary index in ``batches``, largest ids first; the batch count does not affect the
    result. A null or empty text counts as one empty line and is left unchanged. A document that loses every line is
    kept with an empty text, and the ``keeper`` document retains all its copies of a line. Texts and lines are never
    truncated. Other columns are preserved, null or duplicate ids are handled by ``deduplicate_by_id``, and empty
    input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    lines = materialize(hash_lines(docs, rule))
    folder = create_scratch_folder(docs.sparkSession, "line-index")
    index = LineIndex(docs.sparkSession, folder.path, rule)
    boundaries = set(
        lines.approxQuantile(
            "doc_id", [step / batches for step in range(batches)], 0.01
        )[1:]
    )
    batch_id_col = sum(
        ((F.col("doc_id") < boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(lines.where(batch_id_col == batch_id), batch_id)
    cleaned = remove_lines(docs, index.surplus(lines))
    release_materialized(lines)
    folder.remove()
    return cleaned
