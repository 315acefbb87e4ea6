"""Helpers for comparing a job's output with its SQL spec."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillstream.session import configured
from tillstream.specs import build_spec_sql


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, with timestamps as naive UTC and doubles rounded to ten significant digits."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_state_sub_order_ids(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the sub-order IDs in the right-side join state of a stateful stage."""
    state_df = spark.read.load(checkpoint, "statestore", joinSide="right")
    return [
        sub_order_id
        for (sub_order_id,) in collect_sorted_rows(state_df, "value.sub_order_id")
        if sub_order_id
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows output by its Parquet scans, after pruning and data skipping."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def query(source, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in a source folder."""
    # Some queries are quadratic in the rows per key. Let them fail rather than spill to the working directory.
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"})
    for path in Path(str(source)).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(sql)


def query_spec_rows(
    source, spec_name: str, select: str = "*", sql_suffix: str = ""
) -> list[tuple]:
    return query(
        source, f"SELECT {select} FROM ({build_spec_sql(spec_name)}) {sql_suffix}"
    ).fetchall()


def assert_same_rows(actual, expected) -> None:
    actual, expected = Counter(actual), Counter(
        tuple(map(_normalize_value, row)) for row in expected
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_spec(df: DataFrame, source, spec_name: str) -> None:
    expected = query(source, build_spec_sql(spec_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())
