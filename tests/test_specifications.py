"""Verify that each job with a SQL specification returns the same result as its SQL query."""

import pytest

from farmtally.jobs import get_all_jobs, load_sql_specifications
from tests.awkward import generate_edge_case_tables
from tests.building import make_data_dir
from tests.comparing import assert_tables_equal, query_duckdb, run_selected_jobs

SPECIFICATIONS = load_sql_specifications()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.001")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return make_data_dir(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    yield from run_selected_jobs(request, get_all_jobs(), spark, data_dir)


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_sql_specification(runs, data_dir, name):
    actual, plan = runs[name].result()
    assert_tables_equal(actual, query_duckdb(data_dir, SPECIFICATIONS[name]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
