from pathlib import Path

import pytest

from farmtally import cli
from farmtally.jobs import get_all_jobs
from tests.building import append_rows, make_data_dir, make_report
from tests.comparing import assert_rows


@pytest.fixture
def data(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return make_data_dir(
        tmp_path,
        milk=[
            make_report(1999, "JAN", "4,321"),
            make_report(1999, "JAN", 1, state=None),
        ],
    )


def test_passes_options_to_job_and_saves_result(spark, data, out):
    cli.main(
        [
            "production_trend",
            data,
            "--commodities",
            "Milk",
            "Coffee",
            "--year-from",
            "1990",
            "--save-to",
            out,
        ]
    )
    assert_rows(spark.read.parquet(out), [("Milk", 1999, 4321)])


@pytest.mark.parametrize(
    ("form", "text"),
    [("csv", "peak,year\n,1999\n"), ("json", '{"peak":null,"year":1999}\n')],
)
def test_saves_result_as_csv_or_json(data, out, form, text):
    append_rows(data, yogurt=[make_report(1999, "YEAR", None)])
    cli.main(
        [
            "yogurt_year_peak",
            data,
            "--year",
            "1999",
            "--save-to",
            out,
            "--save-as",
            form,
        ]
    )
    assert [file.read_text() for file in Path(out).glob("part-*")] == [text]


def test_accepts_negated_boolean_flag_and_prints_result(data, capsys):
    cli.main(["states_missing_milk", data, "--year", "1999", "--no-only-if-certain"])
    assert "DOGWOOD" in capsys.readouterr().out


def test_stored_table_prints_persisted_job_output(data, out, capsys):
    cli.main(["build_production_facts", data, "--output-dir", out, "--show", "0"])
    assert "4321" not in capsys.readouterr().out
    cli.main(["stored_table", out, "facts"])
    assert "4321" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        ["grid_column_filters"],
        ["grid_view", "--commodities", "Milk", "--year-from", "0"],
    ],
)
def test_passes_custom_filters_to_grid_jobs(data, capsys, job):
    append_rows(data, milk=[make_report(1998, "JAN", 777)])
    cli.main(
        [
            job[0],
            data,
            *job[1:],
            "--filters",
            "total_production above 1000 or state equals 'no such'",
        ]
    )
    stdout = capsys.readouterr().out
    assert "4321" in stdout and "777" not in stdout
    with pytest.raises(ValueError, match="Unknown column"):
        cli.main([job[0], data, "--filters", "colour equals red"])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
