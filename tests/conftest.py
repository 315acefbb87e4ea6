import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.compare import get_physical_plan, count_scanned_rows
from tests.made_up import Source
from tillstream.jobs import JOBS
from tillstream.operators.slicing import MIN_SLICE_ROWS_CONF
from tillstream.session import configured
from tillstream.sinks.log import BatchLog

# Test runtime is dominated by planning, compiling and committing small jobs. These settings reduce that overhead.
FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=FAST_SPARK_CONF)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # This zone has a DST transition within the sample data, which exposes any time zone dependence.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path) -> Source:
    """Create a source folder whose tables are all empty until the test adds rows."""
    return Source(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def job(spark, source):
    """Return a function that runs a job by name on the test's source folder."""
    return lambda name, **options: JOBS[name](spark, source.path, **options)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def record_plan_and_get_writer(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_plan_and_get_writer))
    return plans


@pytest.fixture
def scanned_for(monkeypatch) -> Counter:
    """Count the stored rows scanned to compute the batches appended during the test, keyed by log name."""
    scanned_rows = Counter()
    original_append = BatchLog.append

    def count_and_append(log, rows, delivery):
        scanned_rows[Path(log.folder.path).name] += count_scanned_rows(rows)
        return original_append(log, rows, delivery)

    monkeypatch.setattr(BatchLog, "append", count_and_append)
    return scanned_rows


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    """Run a test twice: with default settings, and with every key that has more than a few rows treated as hot."""
    with configured(
        spark, {MIN_SLICE_ROWS_CONF: "3"} if request.param == "sliced" else {}
    ):
        yield
