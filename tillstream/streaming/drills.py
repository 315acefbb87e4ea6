"""Restart drills that verify recovery by replaying a stored feed and stopping the job partway through.

The job stops completely, and its second run resumes from the saved progress. Each drill requires an unused output
folder, where its result is also saved as the ``drill_result`` table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.times import parse_time
from tillstream.session import configured, filter_unset_options
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.commits import open_start_offsets_table
from tillstream.sinks.hourly import open_hourly_table
from tillstream.sinks.output import Output
from tillstream.sources.offsets import (
    COMMITS_TABLE,
    PARTITION_KEYS,
    get_committed_offsets,
    get_end_offsets,
    read_commits,
)
from tillstream.sources.sales import decode_published
from tillstream.sources.tables import (
    CHANGE_FEEDS,
    FEEDS,
    PAID_FEED,
    SCHEMAS,
    read_input,
    read_positions,
)
from tillstream.storage import materialize
from tillstream.streaming.hourly_sales import hourly_sales_stream
from tillstream.streaming.paid_lines import open_message_log, paid_lines_stream
from tillstream.streaming.readers import group_reader_stream

__all__ = ["paid_lines_restart", "hourly_sales_restart", "group_commits_stream"]

# Default stop time: the peak of a flash sale, when the most payments are waiting for a join match.
_STOP_AT = "2024-03-08 20:30:00"

# Limit file size for parallelism: each row group is parsed by one task, and a run would otherwise have few large ones.
_SMALL_FILE_OPTIONS = {"spark.sql.files.maxRecordsPerFile": "50000"}


def paid_lines_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stop_at: str = _STOP_AT,
) -> DataFrame:
    """Stop and resume the paid-line stream. Returns each published line with the run that published it.

    Run 1 processes records that arrived before ``stop_at``, and run 2 the rest. The drill shows that unmatched
    payments in the join state survive the restart, and that no sub-order is published by both runs.
    """
    out = Output(spark, output)
    settings = _sandbox_settings(settings, out)
    log = open_message_log(out)
    batch_count = 0
    run_results = []
    for run_number in _prepare_restart_runs(source, out, stop_at, *CHANGE_FEEDS):
        cumulative_lines = paid_lines_stream(spark, source, out.folder.path, settings)
        new_batches = log.deliveries()[batch_count:]
        batch_count += len(new_batches)
        published = (
            decode_published(log.read(*new_batches))
            if new_batches
            else cumulative_lines.limit(0)
        )
        run_results.append(published.withColumn("run_no", F.lit(run_number)))
    lines = union_all(run_results).select(
        "sub_order_id", "run_no", "order_id", "pay_time", "deal_price", "cid1"
    )
    return out.save("drill_result", lines)


def hourly_sales_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stop_at: str = _STOP_AT,
) -> DataFrame:
    """Stop and resume the hourly stream on a copy of the stored totals. Returns a table snapshot after each run.

    Run 1 processes records that arrived before ``stop_at``, and run 2 the rest. The drill shows that an hour spanning
    the restart keeps its totals, and that an order seen by both runs is counted once.
    """
    out = Output(spark, output)
    settings = _sandbox_settings(settings, out)
    open_hourly_table(
        out, settings, initial=read_input(spark, source, "stored_hour_totals")
    )
    snapshots = [
        hourly_sales_stream(spark, source, out.folder.path, settings).select(
            F.lit(run_number).alias("run_no"), "*"
        )
        for run_number in _prepare_restart_runs(source, out, stop_at, PAID_FEED)
    ]
    return out.save("drill_result", union_all(snapshots))


def group_commits_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stop_at: str = "2024-03-14 00:00:00",
    group: str = "audit",
    topics: Sequence[str] = FEEDS,
) -> DataFrame:
    """Stop a ``group_reader_stream`` and resume with a new one using only the committed offsets.

    Run 1 sees records that arrived before ``stop_at``, and run 2 sees all records. Each run has its own output folder,
    and both commit to the drill's copy of ``consumer_commits``. Returns the start offset, last committed offset and
    number of records read for each run and each partition it saw.
    """
    out = Output(spark, output)
    settings = replace(
        _sandbox_settings(settings, out), commit_log=(out.folder / COMMITS_TABLE).path
    )

    def run_and_report_offsets(run_number: int) -> DataFrame:
        run_output = Output(spark, (out.folder / f"run-{run_number}").path)
        records = group_reader_stream(
            spark, source, run_output.folder.path, settings, group, topics
        )
        committed_offsets = get_committed_offsets(
            read_commits(spark, source, settings).where(F.col("group_name") == group)
        )
        return materialize(
            get_end_offsets(read_positions(spark, settings.feed_folder, *topics))
            .join(
                union_all(
                    open_start_offsets_table(run_output, topic).read()
                    for topic in topics
                ),
                PARTITION_KEYS,
            )
            .join(
                committed_offsets.withColumnRenamed("start_offset", "next_offset"),
                PARTITION_KEYS,
            )
            .join(
                records.groupBy(*PARTITION_KEYS).agg(
                    F.count("*").alias("records_read")
                ),
                PARTITION_KEYS,
                "left",
            )
            .select(
                F.lit(run_number).alias("run_no"),
                *PARTITION_KEYS,
                "start_offset",
                "next_offset",
                "records_read",
            )
            .fillna({"records_read": 0})
        )

    return out.save(
        "drill_result",
        union_all(
            map(
                run_and_report_offsets,
                _prepare_restart_runs(source, out, stop_at, *topics),
            )
        ),
    )


def _sandbox_settings(settings: Settings, out: Output) -> Settings:
    """Return settings that confine a drill to its output folder, isolated from live topics, databases and commits."""
    overrides = dict.fromkeys(
        ("kafka_servers", "jdbc_url", "commit_group", "commit_log"), ""
    )
    return replace(
        settings,
        feed_folder=(out.folder / "inbox").path,
        start="earliest",
        trigger_seconds=0,
        **overrides,
    )


def _prepare_restart_runs(
    source: str, out: Output, stop_at: str, *topics: str
) -> Iterator[int]:
    """Append each run's records to the drill's input folder, then yield its run number."""
    is_before_stop = F.col("arrived_at") < parse_time(F.lit(stop_at))
    for run_number, run_filter in enumerate((is_before_stop, ~is_before_stop), 1):
        for topic in topics:
            input_log = out.log(f"inbox/{topic}.parquet", SCHEMAS[topic])
            with configured(
                out.spark, filter_unset_options(out.spark, _SMALL_FILE_OPTIONS)
            ):
                input_log.append(
                    read_input(out.spark, source, topic).where(run_filter), run_number
                )
        yield run_number
