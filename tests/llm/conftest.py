import re

import pytest

from tests.llm.corpora import Corpus
from tillstream.llm.corpus import MAX_BROADCAST_BYTES
from tillstream.session import configured


@pytest.fixture
def corpus(spark, tmp_path) -> Corpus:
    return Corpus(spark, tmp_path / "corpus")


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by disabling broadcasts and sending rows to Python in small Arrow batches."""
    options = {
        MAX_BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, options):
        yield


@pytest.fixture(autouse=True)
def no_cross_joins(written_plans):
    yield
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(written_plans))


@pytest.fixture
def no_python(written_plans):
    yield
    assert not re.search("Python|InPandas|InArrow", "".join(written_plans))
