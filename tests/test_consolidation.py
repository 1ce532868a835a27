from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farmtally.jobs import load_sql_specifications
from farmtally.operators.consolidation import consolidate
from farmtally.plans import consolidation as jobs
from farmtally.sources import csv_tables
from farmtally.sources.store import Store
from farmtally.sources.tables import Inputs
from tests.building import (
    append_rows,
    annual,
    write_sample_in_two_batches,
    make_data_dir,
    make_delivery,
    facts,
    make_report,
    states,
    unreadable,
)
from tests.comparing import assert_rows, assert_tables_equal, query_duckdb, collect_rows

ANNUAL_ROWS = [
    *(
        ("", 2000, "Milk", 1),
        (" PAD ", 2000, "Milk", 0),
        ('A, "B"\\', None, "Honey", 2**40),
    ),
    *(("TWO\nLINES", 1999, "Honey", None), ("ÉLM", 1999, "Milk", -5)),
]


def test_excludes_annual_rows_only_for_monthly_commodities(spark):
    rows = [
        make_report(2020, period, 900_000_000)
        for period in ("JAN", "JAN", "YEAR ", "YEAR", None)
    ]
    rows += [
        make_report(2020, "YEAR", 5, state=2),
        make_report(None, "JAN", "", state=3),
    ]
    rows += [make_report(2020, "JAN", 7, state=code) for code in (None, 99)]
    assert_rows(
        consolidate(facts(spark, milk=rows, honey=rows), states(spark)),
        [
            *(("ALDER", 2020, "Milk", 2_700_000_000), ("CEDAR", None, "Milk", None)),
            *(
                ("ALDER", 2020, "Honey", 4_500_000_000),
                ("BIRCH", 2020, "Honey", 5),
                ("CEDAR", None, "Honey", None),
            ),
        ],
    )


def test_annual_csv_is_sorted_and_overwritten_on_rerun(spark, tmp_path, out):
    data_dir = make_data_dir(
        tmp_path,
        honey=[
            make_report(2021, "YEAR", "1,000", state=2),
            make_report(2021, "YEAR", None),
        ],
    )
    jobs.consolidate_annual(spark, data_dir, out)
    append_rows(
        data_dir,
        coffee=[make_report(2021, "YEAR", 3)],
        milk=[make_report(2020, "JAN", 4)],
    )
    assert jobs.consolidate_annual(spark, data_dir, out).count() == 4

    expected = [
        "ALDER,2020,Milk,4",
        "ALDER,2021,Coffee,3",
        "ALDER,2021,Honey,",
        "BIRCH,2021,Honey,1000",
    ]
    assert Path(out, "annual.csv").read_text().splitlines() == [
        "State,Year,commodity,total_production",
        *expected,
    ]
    assert [path.name for path in Path(out).glob("[!.]*")] == ["annual.csv"]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, out):
    csv_tables.write_annual_csv(annual(spark, ANNUAL_ROWS), f"{out}/one.csv")
    assert_rows(csv_tables.read_annual_csv(spark, f"{out}/one.csv"), ANNUAL_ROWS)
    csv_tables.write_annual_csv_parts(annual(spark, ANNUAL_ROWS), f"{out}/many")
    assert_rows(csv_tables.read_annual_csv(spark, f"{out}/many"), ANNUAL_ROWS)


def test_csv_writer_uses_minimal_quoting(spark, out):
    csv_tables.write_annual_csv(
        annual(spark, [("#1", 1, "Milk", 1), ('A "B"', 1, "Milk", 1)]),
        f"{out}/annual.csv",
    )
    assert Path(out, "annual.csv").read_text().splitlines()[1:] == [
        "#1,1,Milk,1",
        '"A ""B""",1,Milk,1',
    ]


def test_failed_write_preserves_existing_csv(spark, out):
    csv_tables.write_annual_csv(annual(spark, ANNUAL_ROWS), f"{out}/annual.csv")
    failing_df = annual(spark, ANNUAL_ROWS).withColumn(
        "year", F.raise_error("broken").cast("int")
    )
    with pytest.raises(Exception, match="broken"):
        csv_tables.write_annual_csv(failing_df, f"{out}/annual.csv")
    assert_rows(csv_tables.read_annual_csv(spark, f"{out}/annual.csv"), ANNUAL_ROWS)


def test_csv_writer_rejects_directory_path(spark, out):
    Path(out).mkdir()
    with pytest.raises(IsADirectoryError):
        csv_tables.write_annual_csv(annual(spark, ANNUAL_ROWS), out)


def test_csv_reader_resolves_columns_by_name_and_rejects_missing_columns(
    spark, tmp_path
):
    (tmp_path / "shuffled.csv").write_text(
        "total_production,Note,commodity,Year,State\r\n5,x,Milk,2020,OAK\r\n"
    )
    assert_rows(
        csv_tables.read_annual_csv(spark, str(tmp_path / "shuffled.csv")),
        [("OAK", 2020, "Milk", 5)],
    )
    (tmp_path / "short.csv").write_text("State,Year,total_production\nOAK,2020,5\n")
    with pytest.raises(ValueError, match="lacks the columns commodity"):
        csv_tables.read_annual_csv(spark, str(tmp_path / "short.csv"))


@pytest.mark.parametrize("after", [False, True])
def test_file_pipeline_resumes_without_double_counting(
    spark, tmp_path, out, stopped_at_commit, after
):
    text = "Year,Period,State_ANSI,Value\n2020,YEAR,1,5\n"
    data_dir = make_data_dir(
        tmp_path,
        files=[
            make_delivery(1, text),
            make_delivery(2, text),
            make_delivery(3, text, "Milk"),
        ],
    )
    with stopped_at_commit(1, after):
        jobs.files_to_annual_csv(spark, data_dir, out)
    assert not Path(out, "annual.csv").exists()
    assert_rows(
        jobs.files_to_annual_csv(spark, data_dir, out), [("ALDER", 2020, "Honey", 10)]
    )


def test_inbox_to_annual_csv_end_to_end(spark, tmp_path, out):
    (tmp_path / "milk").mkdir()
    (tmp_path / "milk" / "a.csv").write_text(
        'Year,Period,State_ANSI,Value\n2020,JAN,7,"1,000"\n2020,YEAR,7,9\n'
    )
    (tmp_path / "state_lookup.csv").write_text("State,State_ANSI\nOAK,7")
    jobs.inbox_to_annual_csv(spark, str(tmp_path), out)
    assert (
        Path(out, "annual.csv").read_text()
        == "State,Year,commodity,total_production\nOAK,2020,Milk,1000\n"
    )


def test_refresh_resumes_after_failure_and_handles_late_data_and_timestamp_ties(
    spark, tmp_path, out, stopped_at_commit
):
    arrivals = {
        "2021-12-31 23:59:59.999999": None,
        "2022-01-01": 5,
        "2024-03-01": " (D)",
    }
    data_dir = make_data_dir(
        tmp_path,
        honey=[
            make_report(2020, "YEAR", value, received=ts)
            for ts, value in arrivals.items()
        ],
    )
    with stopped_at_commit(4):
        jobs.refresh_annual_incrementally(spark, data_dir, out)
    jobs.refresh_annual_incrementally(spark, data_dir, out)

    late_arrivals = {"2022-06-01": 10, "2024-03-01": 100}
    append_rows(
        data_dir,
        honey=[
            make_report(2020, "YEAR", value, received=ts)
            for ts, value in late_arrivals.items()
        ],
    )
    with unreadable(Path(data_dir, "honey_production.parquet", "000.parquet")):
        with stopped_at_commit(2, after=True):
            jobs.refresh_annual_incrementally(spark, data_dir, out)
        assert_rows(
            Store(spark, out).read(jobs.ANNUAL), [("ALDER", 2020, "Honey", 115)]
        )
        changelog_df = jobs.refresh_annual_incrementally(spark, data_dir, out).select(
            "batch_no", "total_production", "change_kind"
        )
    assert_rows(
        changelog_df, [(0, None, "insert"), (1, 15, "update"), (3, 115, "update")]
    )


def test_incremental_refresh_matches_full_refresh_and_is_idempotent(
    spark, data_root, tmp_path, out
):
    sample_dir = data_root / "sf0.001"
    data_dir = str(tmp_path / "the data")
    for _ in write_sample_in_two_batches(sample_dir, data_dir):
        changelog_df = jobs.refresh_annual_incrementally(spark, data_dir, out)
    assert_tables_equal(
        changelog_df.toArrow(),
        query_duckdb(
            sample_dir, load_sql_specifications()["refresh_annual_incrementally"]
        ),
    )
    assert collect_rows(Store(spark, out).read(jobs.ANNUAL)) == collect_rows(
        Inputs(spark, str(sample_dir)).annual()
    )

    paths_before = sorted(Path(out).rglob("*"))
    jobs.refresh_annual_incrementally(spark, data_dir, out)
    jobs.apply_batch(Store(spark, out), 1, states(spark))
    assert sorted(Path(out).rglob("*")) == paths_before


def test_refresh_includes_state_added_to_lookup(spark, tmp_path, out):
    data_dir = make_data_dir(tmp_path, honey=[make_report(2020, "YEAR", 5, state=9)])
    assert_rows(jobs.refresh_annual_incrementally(spark, data_dir, out, cutoffs=[]), [])
    append_rows(data_dir, states=[("ELM", 9)])
    changelog_df = jobs.refresh_annual_incrementally(spark, data_dir, out, cutoffs=[])
    assert_rows(changelog_df, [(0, "ELM", 2020, "Honey", 5, "insert")])


def test_refresh_rebuilds_when_source_file_or_cutoffs_change(spark, tmp_path, out):
    def run_refresh(**options):
        return jobs.refresh_annual_incrementally(
            spark, data_dir, out, **options
        ).select("batch_no", "total_production")

    data_dir = make_data_dir(tmp_path, honey=[make_report(2020, "YEAR", 5)])
    run_refresh(cutoffs=["2019-01-01"])
    assert_rows(run_refresh(cutoffs=[]), [(0, 5)])
    Path(data_dir, "honey_production.parquet", "000.parquet").unlink()
    append_rows(
        data_dir, honey=[make_report(2020, "YEAR", 5), make_report(2020, "YEAR", 1)]
    )
    assert_rows(run_refresh(cutoffs=[]), [(0, 6)])
