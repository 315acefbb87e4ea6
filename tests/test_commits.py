"""Tests for consumer group reads and offset commits."""

from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import DAY, at, make_header_payment, make_line_payment, opening
from tillstream import Settings
from tillstream.plans.offsets import consumer_group_lag
from tillstream.sinks.log import BatchLog
from tillstream.sources.tables import HEADER_FEED, LINE_FEED, PAID_FEED
from tillstream.streaming.drills import group_commits_stream
from tillstream.streaming.paid_lines import paid_lines_stream
from tillstream.streaming.readers import group_reader_stream


def add_records(source, *places: tuple[int, int, int]) -> None:
    """Write a single-record file for each ``(partition, offset, day)`` tuple."""
    for partition, offset, day in places:
        metadata = {
            "partition_no": partition,
            "offset_no": offset,
            "arrived_at": at(day * DAY),
        }
        source.add(
            PAID_FEED,
            [
                {
                    "record_id": 100 * partition + offset,
                    "payload": "not JSON",
                    **metadata,
                }
            ],
        )


def add_commits(source, *commits: tuple[str, int, int]) -> list[tuple]:
    rows = [
        {
            "commit_id": commit_id,
            "committed_at": at(99_999 * DAY),
            "group_name": group,
            "topic": PAID_FEED,
        }
        | {"partition_no": partition, "next_offset": offset}
        for commit_id, (group, partition, offset) in enumerate(commits)
    ]
    source.add("consumer_commits", rows)
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("files_per_delivery", [0, 3])
def test_new_consumer_resumes_from_committed_offsets(
    spark, source, output, files_per_delivery
):
    add_records(
        source,
        (0, 7, 0),
        (1, 4, 0),
        (2, 1, 0),
        (0, 5, 0),
        (0, 2, 0),
        (0, 9, 9),
        (1, 5, 9),
        (70, 3, 9),
    )
    initial_commits = add_commits(
        source, ("audit", 0, 6), ("audit", 0, 3), ("audit", 2, 50), ("other", 1, 0)
    )
    runs_df = group_commits_stream(
        spark, source.path, output, Settings(files_per_delivery=files_per_delivery)
    )
    assert collect_sorted_rows(runs_df.drop("topic")) == [
        (1, 0, 3, 8, 2),
        (1, 1, 5, 5, 0),
        (1, 2, 50, 50, 0),
        (2, 0, 8, 10, 1),
        (2, 1, 5, 6, 1),
        (2, 2, 50, 50, 0),
        (2, 70, 4, 4, 0),
    ]
    commit_log = collect_sorted_rows(
        spark.read.parquet(f"{output}/consumer_commits").drop("delivery")
    )
    assert commit_log[:4] == initial_commits
    assert len({commit_id for commit_id, *_ in commit_log}) == len(commit_log)
    assert all(
        group == "audit" and committed_at > initial_commits[0][1]
        for _, committed_at, group, *_ in commit_log[4:]
    )
    records_df = spark.read.parquet(f"{output}/run-2/records")
    assert collect_sorted_rows(records_df, "topic", "offset_no", "payload") == [
        (PAID_FEED, offset, "not JSON") for offset in (5, 9)
    ]


def test_failed_batch_write_does_not_commit_offsets(spark, source, output, monkeypatch):
    add_records(source, (0, 1, 0))
    add_commits(source, ("audit", 0, 0))
    original_append = BatchLog.append

    def failing_append(log, df, batch_id):
        if log.folder.path.endswith("records"):
            raise OSError("disk full")
        return original_append(log, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(BatchLog, "append", failing_append)
        group_reader_stream(spark, source.path, output, topics=[PAID_FEED])
    assert len(list(Path(output).glob("consumer_commits/*"))) == 1
    assert collect_sorted_rows(
        group_reader_stream(spark, source.path, output, topics=[PAID_FEED]), "offset_no"
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/consumer_commits"), "next_offset"
    ) == [(0,), (2,)]


def test_paid_lines_stream_commits_offsets_past_filtered_records(
    spark, source, output, tmp_path
):
    source.headers(make_header_payment("A", 0), opening("B", 1))
    source.lines(make_line_payment("A_1", 0))
    settings = Settings(commit_group="order_join", commit_log=f"{tmp_path}/commits")
    assert collect_sorted_rows(
        paid_lines_stream(spark, source.path, output, settings), "sub_order_id"
    ) == [("A_1",)]
    lag_df = consumer_group_lag(spark, source.path, settings)
    assert collect_sorted_rows(lag_df, "topic", "end_offset", "offsets_behind") == [
        (HEADER_FEED, 3, 0),
        (LINE_FEED, 2, 0),
    ]
