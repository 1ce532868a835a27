"""Helpers for comparing Spark results against DuckDB and against each other."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return sum_stage_metric(spark, "inputRecords", action)


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run an action and sum a Spark metric across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def run_selected_jobs(
    request: pytest.FixtureRequest,
    jobs: Mapping[str, Callable],
    spark: SparkSession,
    data_dir: str,
) -> Iterator[dict[str, Future]]:
    """Fixture helper: submit the jobs given by the ``name`` parameter of the module's selected tests.

    Yields a future per job name that resolves to the job's rows and query plan.
    Query planning dominates the runtime on tiny tables, so running jobs concurrently is much faster.
    """

    def run_job(name: str) -> tuple[pa.Table, str]:
        result_df = jobs[name](spark, data_dir)
        return result_df.toArrow(), get_query_plan(result_df)

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def collect_rows(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_rows(df) == Counter(expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = (f for f in actual.schema if not pa.types.is_nested(f.type))
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} should be {expected.slice(mismatch_index, 1).to_pylist()}"
            )
