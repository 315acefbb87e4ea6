"""Helpers for building small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
import string
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, collect_sorted_rows
from tillstream.specs import build_spec_sql

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "count",
    "hash",
    "line",
    "dropped",
    "n_words",
    "n_lines",
    "kept",
    "fingerprint",
    "component_id",
    "word",
    "marks",
    "spans",
    "edits",
    "item",
    "part",
    "n_tokens",
    "score",
    "digest",
    "place",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    " \t lead\vand\ftrail \r\n",
    "É İ ß Σ x y\x1cz é 😀 ́",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*[words[offset:] for offset in range(n)]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words interleaved with stop words. Texts from different seeds share no passages."""
    rng = Random(seed)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word if index % 4 else rng.choice(["the", "of", "and"])
        for index, word in enumerate(random_words)
    )


class Corpus:
    """A test source folder. Each table is written as multiple files, with ``CONFLICTING_COLUMNS`` as extra columns."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.path = str(folder)

    def write(
        self, table: str, columns: Mapping[str, pa.DataType], rows: Iterable[tuple]
    ) -> DataFrame:
        schema = pa.schema(
            {**columns, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
        )
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "extra") | dict(zip(columns, row))
            for row in rows
        ]
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                table_dir / f"{part}.parquet",
            )
        return self.spark.read.parquet(str(table_dir))

    def documents(
        self, rows: Iterable[tuple[int | None, str | None]], table: str = "documents"
    ) -> DataFrame:
        return self.write(table, {"doc_id": pa.int64(), "text": pa.string()}, rows)

    def untidy_documents(self, texts: Mapping[int, str | None]) -> DataFrame:
        """Write the documents in reverse order, plus rows to be ignored: a duplicate, lower-sorting texts, null IDs."""
        doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
        dirty_rows = [
            (doc_id, text),
            (doc_id, text[:-1]),
            (doc_id, None),
            (None, text),
            (None, None),
        ]
        return self.documents([*dirty_rows, *reversed(texts.items())])

    def benchmark(self, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
        return self.write(
            "benchmark", {"item_id": pa.int64(), "text": pa.string()}, rows
        )


def read_sample_texts(source: str, table: str = "documents") -> dict[int, str]:
    ids, texts = pq.read_table(f"{source}/{table}.parquet").columns[:2]
    return dict(zip(ids.to_pylist(), texts.to_pylist()))


def assert_matches_sql(
    df: DataFrame, texts: Mapping[int, str | None], spec_name: str
) -> None:
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table({"doc_id": list(texts), "text": list(texts.values())})
    )
    expected = connection.execute(build_spec_sql(spec_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())
