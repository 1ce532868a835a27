import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from farmtally.jobs import get_all_jobs, load_sql_specifications
from farmtally.operators import revisions
from farmtally.plans.loading import load_inbox
from farmtally.plans.revisions import INVALID_REVISIONS, KEYLESS_REPORTS
from farmtally.sources.deliveries import FILE_FACTS, REJECTED_LINES
from farmtally.sources.store import Store
from farmtally.sources.tables import Inputs
from farmtally.streaming import reports, runner, totals
from tests.awkward import generate_edge_case_tables
from tests.building import append_rows, make_data_dir, make_report, make_revision
from tests.comparing import assert_rows, assert_tables_equal, query_duckdb, collect_rows

SPECIFICATIONS = load_sql_specifications()
STREAMING_SPEC_NAMES = [name for name in SPECIFICATIONS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_SPEC_NAMES)
def test_result_is_unaffected_by_batch_size_restarts_and_replays(
    spark, tmp_path, out, stopped_at_commit, name
):
    job = get_all_jobs()[name]
    tables = generate_edge_case_tables()
    states = tables.pop("states")
    batches = [
        {table: rows[offset::3] for table, rows in tables.items()}
        for offset in range(3)
    ]

    data_dir = make_data_dir(tmp_path, states=states, **batches[0])
    append_rows(data_dir, **batches[1])
    with stopped_at_commit(2):
        job(spark, data_dir, out, files_per_batch=1)
    with stopped_at_commit(1, after=True):
        job(spark, data_dir, out, files_per_batch=1)
    append_rows(data_dir, **batches[2])
    assert_tables_equal(
        job(spark, data_dir, out).toArrow(),
        query_duckdb(data_dir, SPECIFICATIONS[name]),
    )

    store = Store(spark, out)
    inputs = Inputs(spark, data_dir)
    if job is reports.stream_load_files:
        assert_tables_equal(
            store.read(FILE_FACTS).toArrow(),
            query_duckdb(data_dir, SPECIFICATIONS["load_production_files"]),
        )
        assert_tables_equal(
            store.read(REJECTED_LINES).toArrow(),
            query_duckdb(data_dir, SPECIFICATIONS["quarantine_file_lines"]),
        )
    if job is reports.stream_latest_milk_reports:
        assert collect_rows(store.read(KEYLESS_REPORTS)) == collect_rows(
            revisions.get_keyless_reports(inputs.reports(["Milk"]))
        )
    if job is reports.stream_apply_revisions:
        assert collect_rows(store.read(INVALID_REVISIONS)) == collect_rows(
            revisions.get_invalid_revisions(inputs.revisions())
        )


def test_inbox_stream_skips_files_loaded_by_batch_job(spark, tmp_path, out):
    inbox = tmp_path / "the inbox"
    for commodity in ("milk", "honey"):
        (inbox / commodity).mkdir(parents=True)
        (inbox / commodity / "a 1.csv").write_text(
            "Year,Period,State_ANSI,Value\n2020,JAN,1,5\n"
        )
    load_inbox(spark, str(inbox), out)
    reports.stream_load_inbox(spark, str(inbox), out)
    (inbox / "milk" / "b.csv").write_text(
        "Value,Year,Period,State_ANSI\n7,2020,JAN,1\n"
    )

    ledger_df = reports.stream_load_inbox(spark, str(inbox), out).select(
        "file_name", "total"
    )
    assert_rows(
        ledger_df, [("milk/a 1.csv", 5), ("honey/a 1.csv", 5), ("milk/b.csv", 7)]
    )


def test_out_of_order_upsert_does_not_restore_deleted_record(spark, tmp_path, out):
    data_dir = make_data_dir(
        tmp_path, revisions=[make_revision(1, "UPSERT", "5", "2021-01-01")]
    )
    assert_rows(
        reports.stream_apply_revisions(spark, data_dir, out).select("amount"), [(5,)]
    )
    append_rows(data_dir, revisions=[make_revision(2, "DELETE", None, "2021-03-01")])
    assert_rows(reports.stream_apply_revisions(spark, data_dir, out), [])
    append_rows(data_dir, revisions=[make_revision(3, "UPSERT", "6", "2021-02-01")])
    assert_rows(reports.stream_apply_revisions(spark, data_dir, out), [])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, out):
    data_dir = make_data_dir(tmp_path, milk=[make_report(2020, "JAN", 1)])
    reports.stream_year_completion(spark, data_dir, out)
    append_rows(data_dir, milk=[make_report(2020, "FEB", 1)])
    os.utime(f"{data_dir}/milk_production.parquet/001.parquet", (1, 1))
    assert_rows(
        reports.stream_year_completion(spark, data_dir, out).select("months_seen"),
        [(2,)],
    )


def test_alert_is_raised_and_cleared_as_total_crosses_threshold(spark, tmp_path, out):
    data_dir = make_data_dir(tmp_path)
    for value, expected_alerts in (
        (10, []),
        (1, [(11, 2)]),
        (None, [(11, 3)]),
        (-1, []),
    ):
        append_rows(data_dir, cheese=[make_report(2023, "APR", value)])
        alerts_df = totals.stream_cheese_threshold_alerts(
            spark, data_dir, out, threshold=10
        )
        assert_rows(
            alerts_df, [("ALDER", 2023, "APR", *alert) for alert in expected_alerts]
        )


def test_streaming_aggregation_preserves_caller_session_config(
    spark, tmp_path, out, monkeypatch
):
    original_start = DataStreamWriter.start
    captured_configs = []

    def capture_config_and_start(writer: DataStreamWriter):
        for session in (spark, writer._spark):
            captured_configs.append(
                [
                    session.conf.get(f"spark.sql.{name}")
                    for name in ("shuffle.partitions", "session.timeZone")
                ]
            )
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", capture_config_and_start)
    totals.stream_intake_monitor(spark, make_data_dir(tmp_path), out)
    assert captured_configs == [
        ["8", "America/Sao_Paulo"],
        [str(runner.STATE_PARTITIONS), "America/Sao_Paulo"],
    ]


@pytest.mark.parametrize("name", STREAMING_SPEC_NAMES)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, out, name):
    data_dir = make_data_dir(tmp_path)
    expected = query_duckdb(data_dir, SPECIFICATIONS[name])
    for file in Path(data_dir).glob("*production*/*.parquet"):
        file.unlink()
    assert_tables_equal(get_all_jobs()[name](spark, data_dir, out).toArrow(), expected)


def test_inbox_stream_can_start_before_first_file_arrives(spark, tmp_path, out):
    (tmp_path / "milk").mkdir()
    assert_rows(reports.stream_load_inbox(spark, str(tmp_path), out), [])
    (tmp_path / "milk" / "a.csv").write_text(
        "Year,Period,State_ANSI,Value\n2020,JAN,1,5\n"
    )
    assert_rows(
        reports.stream_load_inbox(spark, str(tmp_path), out).select("total"), [(5,)]
    )


def test_running_stream_processes_new_files(spark, tmp_path, out):
    def wait_for_total(expected_total: int) -> None:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not stream_future.done():
            store = Store(spark, out)
            if (
                store.has(totals.LIVE_ANNUAL)
                and store.read(totals.LIVE_ANNUAL).first().total_production
                == expected_total
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"The total never became {expected_total}")

    data_dir = make_data_dir(tmp_path, honey=[make_report(2020, "YEAR", 1)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            totals.stream_consolidate_annual,
            spark,
            data_dir,
            out,
            every="200 milliseconds",
        )
        try:
            wait_for_total(1)
            append_rows(data_dir, honey=[make_report(2020, "YEAR", 2)])
            wait_for_total(3)
        finally:
            for stream in runner.get_active_streams():
                stream.processAllAvailable()
                stream.stop()
    assert stream_future.result().count() == 1


def test_stream_fails_when_checkpoint_is_behind_tables(spark, tmp_path, out):
    Store(spark, out).commit(progress={reports.YEAR_COMPLETION.name: 5})
    with pytest.raises(Exception, match="is behind the tables"):
        reports.stream_year_completion(spark, make_data_dir(tmp_path), out)
