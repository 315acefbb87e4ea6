"""Check that every job with a SQL spec returns exactly the same rows as that spec."""

import re

import pytest

from tests.awkward import build_edge_case_source
from tests.compare import assert_matches_spec, get_physical_plan
from tillstream.jobs import JOBS
from tillstream.operators.lookups import MAX_BROADCAST_BYTES
from tillstream.operators.slicing import MIN_SLICE_ROWS_CONF
from tillstream.session import configured
from tillstream.specs import has_spec
from tillstream.streaming.lookups import MAX_CACHED_BYTES_CONF

parametrize_jobs = pytest.mark.parametrize("name", list(filter(has_spec, JOBS)))

# Force the fallback plans used when keys are skewed and no table is small enough to broadcast.
LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_CONF: "3",
    MAX_BROADCAST_BYTES: "-1",
    MAX_CACHED_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return build_edge_case_source(tmp_path_factory.mktemp("awkward"), seed=1)


@parametrize_jobs
def test_matches_spec_on_sample_data(spark, data_dir, written_plans, name):
    source = str(data_dir / "sf0.01")
    result_df = JOBS[name](spark, source)
    assert_matches_spec(result_df, source, name)
    for plan in (*written_plans, get_physical_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@parametrize_jobs
def test_matches_spec_on_edge_cases_with_large_input_plans(spark, awkward, name):
    with configured(spark, LARGE_INPUT_CONF):
        assert_matches_spec(JOBS[name](spark, awkward.path), awkward, name)


@parametrize_jobs
def test_matches_spec_on_empty_tables(spark, source, name):
    assert_matches_spec(JOBS[name](spark, source.path), source, name)
