"""Run the streaming queries that make up a job."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import SKEW_OPTIONS, configured, is_local, filter_unset_options
from tillstream.settings import Settings
from tillstream.sinks.output import Output
from tillstream.storage import materialize, materialize_partitioned, scratch_scope
from tillstream.streaming.handover import StageQueue

logger = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

# Used unless the session sets a state store provider. State is kept off-heap and commits upload only a changelog.
_ROCKSDB_OPTIONS = {
    _STATE_STORE_PROVIDER_CONF: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted path the default checkpoint file manager spawns a shell command for every rename.
_MOUNTED_FS_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# State keys depend on these settings, so restarting with different values would silently miss checkpointed state.
_STATE_KEY_SETTINGS = ("window_seconds", "slide_seconds", "join_salts")
_INITIAL_SETTINGS_FILE = "started_with.json"

_POLL_SECONDS = 3

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Stage:
    """One streaming query with its own checkpoint.

    ``deliver`` is called with the DataFrame and batch ID of each non-empty micro-batch. The last batch is replayed
    after a failure, so it must be idempotent. ``reads`` is the queue that ``rows`` come from and ``writes`` the one
    that ``deliver`` appends to, if any; ``echo`` is a feedback queue that the stage both reads and writes.
    ``options`` are session options for this query only. ``apart`` is a predicate for a small subset of rows that
    ``deliver`` reads separately; they are materialized in their own partition.
    """

    name: str
    rows: DataFrame
    deliver: BatchHandler
    mode: str = "append"
    reads: StageQueue | None = None
    writes: StageQueue | None = None
    echo: StageQueue | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    apart: Column | None = None

    def remove_finished_input(self) -> None:
        for queue in filter(None, (self.reads, self.echo)):
            queue.remove_finished()


def run(out: Output, settings: Settings, *stages: Stage) -> None:
    """Run the stages, each of which may read an upstream stage's output. A failure in any stage is propagated.

    Without ``trigger_seconds`` they run sequentially, each processing all available input. With it they run
    concurrently until one stops. ``Settings.stages`` selects a subset, so each can run in its own Spark application.
    """
    stage_names = [stage.name for stage in stages]
    if not set(settings.stages) <= set(stage_names):
        raise ValueError(
            f"the stages of this job are {stage_names}, not {list(settings.stages)}"
        )
    selected_stages = [
        stage for stage in stages if stage.name in (settings.stages or stage_names)
    ]
    _validate_state_key_settings(out, settings)
    running_stages: list[_RunningStage] = []
    try:
        for stage in selected_stages:
            running_stages.append(
                _RunningStage(stage, _start_query(stage, out, settings))
            )
            if not settings.trigger_seconds:
                running_stages[-1].finish()
        if settings.trigger_seconds:
            _monitor_queries(running_stages)
    finally:
        for running_stage in running_stages:
            running_stage.stop()


@dataclass
class _RunningStage:
    stage: Stage
    query: StreamingQuery
    reported: int = -1

    def report(self) -> None:
        """Log metrics for micro-batches committed since the last report, including rows dropped by the watermark."""
        for progress in self.query.recentProgress:
            if not progress.numInputRows or progress.batchId <= self.reported:
                continue
            self.reported = progress.batchId
            batch_label = f"stage {self.stage.name}, delivery {progress.batchId}"
            state_bytes = sum(
                state.memoryUsedBytes for state in progress.stateOperators
            )
            metrics = (progress.numInputRows, progress.batchDuration, state_bytes)
            logger.info(
                "%s: read %d rows in %d ms, with %d bytes of state in memory",
                batch_label,
                *metrics,
            )
            if late_row_count := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                logger.warning(
                    "%s: the watermark dropped %d late rows",
                    batch_label,
                    late_row_count,
                )
            for queue in filter(None, (self.stage.reads, self.stage.echo)):
                queue.note_read(progress)
            for queue in filter(None, (self.stage.writes, self.stage.echo)):
                queue.note_written(progress)

    def finish(self) -> None:
        """Wait until the query has processed all available input, including rows it writes to its feedback queue."""
        if self.stage.echo:
            self.query.processAllAvailable()
            self.query.stop()
        _monitor_queries([self])

    def stop(self) -> None:
        self.query.stop()
        self.stage.remove_finished_input()


def _monitor_queries(running_stages: list[_RunningStage]) -> None:
    """Poll the queries and log their progress until one of them terminates."""
    for running_stage in cycle(running_stages):
        terminated = running_stage.query.awaitTermination(_POLL_SECONDS)
        running_stage.report()
        if terminated:
            return


def _validate_state_key_settings(out: Output, settings: Settings) -> None:
    current = {name: getattr(settings, name) for name in _STATE_KEY_SETTINGS}
    if not (out.checkpoints / _INITIAL_SETTINGS_FILE).exists():
        out.checkpoints.write_text(_INITIAL_SETTINGS_FILE, json.dumps(current))
    elif (
        initial := json.loads(out.checkpoints.read_text(_INITIAL_SETTINGS_FILE))
    ) != current:
        raise ValueError(
            f"this stream was started with {initial}; use a new output folder to change them"
        )


def _start_query(stage: Stage, out: Output, settings: Settings) -> StreamingQuery:
    interval = settings.trigger_seconds
    # availableNow snapshots the input at startup, so later micro-batches would miss new rows in the feedback queue.
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval or stage.echo
        else {"availableNow": True}
    )
    # A query keeps the options that the session had when it started.
    with configured(out.spark, {**_default_options(out), **stage.options}):
        return (
            stage.rows.writeStream.outputMode(stage.mode)
            .queryName(f"{stage.name} in {out.folder.path}")
            .foreachBatch(lambda rows, delivery: _deliver(stage, rows, delivery))
            .option("checkpointLocation", (out.checkpoints / stage.name).path)
            .trigger(**trigger)
            .start()
        )


def _default_options(out: Output) -> dict[str, str]:
    options = {}
    if out.spark.conf.get(_STATE_STORE_PROVIDER_CONF, None) is None:
        options |= _ROCKSDB_OPTIONS
    if out.folder.is_mounted():
        options |= _MOUNTED_FS_OPTIONS
    if is_local(out.spark):
        # Each shuffle partition opens its own state store, and Spark defaults to 200 partitions.
        options["spark.sql.shuffle.partitions"] = str(
            out.spark.sparkContext.defaultParallelism
        )
    return filter_unset_options(out.spark, options)


def _deliver(stage: Stage, rows: DataFrame, delivery: int) -> None:
    """Materialize a micro-batch once, which also commits the query's state, and pass it to the batch handler.

    The batch is written to files, which are compressed and splittable. Caching would store each task's decoded rows
    as a single block, roughly ten times the size of that task's input.
    """
    stage.remove_finished_input()
    spark = rows.sparkSession
    with scratch_scope(spark):
        rows = (
            materialize(rows)
            if stage.apart is None
            else materialize_partitioned(rows, stage.apart)
        )
        if not rows.isEmpty():
            # Spark disables adaptive query execution for stateful queries, but the batch handler needs it for skew.
            with configured(spark, SKEW_OPTIONS):
                stage.deliver(rows, delivery)
