"""Test file ingestion and table cleaning. The malformed CSV data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farmtally.execution import clone_session
from farmtally.model import DELIVERY_SCHEMA
from farmtally.operators import delivery_lines
from farmtally.plans import consolidation, loading, questions, sites
from farmtally.sources.csv_records import read_records
from farmtally.sources.csv_tables import read_production_csv
from farmtally.sources.deliveries import LEDGER, REJECTED_LINES
from farmtally.sources.store import Store
from farmtally.streaming import totals
from tests.building import (
    append_rows,
    at,
    make_data_dir,
    make_delivery,
    make_df,
    make_report,
)
from tests.comparing import assert_rows, get_query_plan, collect_rows, count_rows_read

CSV_HEADER = "Year,Period,State_ANSI,Value"


def test_rejected_lines_include_reason_and_line_number(spark):
    lines = [
        '2020,JAN,1,"1,200"',
        "",
        '2020,JAN,1,"1,2',
        "2020,JAN,1,1,200",
        "20x0,JAN,x,1",
        "2020,JAN, 1,1",
    ]
    lines += ["2020,JAN,1,1.5", CSV_HEADER, ",,, (D)"]
    files = [
        make_delivery(1, "\r\n".join(["\ufeff" + CSV_HEADER, *lines])),
        make_delivery(2, "Year,Period,State_ANSI\n1,2,3\n"),
    ]
    validated_df = delivery_lines.parse_and_validate_lines(
        make_df(spark, files, DELIVERY_SCHEMA)
    )

    reasons = {
        4: "open_quote",
        5: "field_count",
        6: "bad_year",
        7: "bad_state",
        8: "fraction",
        9: "bad_year",
    }
    expected_rejected = [
        (1, "1.csv", line_no, reason, lines[line_no - 2])
        for line_no, reason in reasons.items()
    ]
    assert_rows(
        delivery_lines.rejected(validated_df),
        [*expected_rejected, (2, "2.csv", 2, "missing_column", "1,2,3")],
    )
    expected_accepted = [
        (1, "Honey", 2020, "JAN", 1, 1200, False),
        (1, "Honey", None, None, None, 0, True),
    ]
    assert_rows(delivery_lines.get_accepted_facts(validated_df), expected_accepted)


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    text = "\n".join(
        [CSV_HEADER, *(f"2020,JAN,1,{line_no}" for line_no in range(2, 5_001))]
    )
    validated_df = delivery_lines.parse_and_validate_lines(
        make_df(spark, [make_delivery(1, text)], DELIVERY_SCHEMA), lines_per_block=70
    )

    lines_pdf = validated_df.select(
        "line_no", "amount", F.spark_partition_id().alias("task")
    ).toPandas()
    assert lines_pdf["task"].value_counts().max() < 1_500
    assert sorted(lines_pdf["line_no"]) == list(range(1, 5_001))
    assert (lines_pdf["line_no"] == lines_pdf["amount"]).sum() == 4_999


def test_small_files_are_parsed_in_their_input_partition(spark):
    files_df = make_df(
        spark,
        [
            make_delivery(file_id, f"{CSV_HEADER}\n2020,JAN,1,5\n")
            for file_id in range(40)
        ],
        DELIVERY_SCHEMA,
    )
    validated_df = delivery_lines.parse_and_validate_lines(
        files_df.coalesce(1), tasks=8, lines_per_block=3
    )
    assert_rows(validated_df.select(F.spark_partition_id()), [(0,)] * 80)


def test_rerun_loads_only_new_deliveries(spark, tmp_path, out, stopped_at_commit):
    text = f"{CSV_HEADER}\n2020,YEAR,1,5\nbroken\n"
    data_dir = make_data_dir(
        tmp_path, files=[make_delivery(1, text), make_delivery(2, None)]
    )
    loading.load_production_files(spark, data_dir, out)
    append_rows(data_dir, files=[make_delivery(3, text, name="1.csv")])
    with stopped_at_commit(1):
        loading.load_production_files(spark, data_dir, out)
    loading.load_production_files(spark, data_dir, out)

    assert_rows(
        loading.load_production_files(spark, data_dir, out).select("file_id", "amount"),
        [(1, 5), (3, 5)],
    )
    assert_rows(
        Store(spark, out).read(REJECTED_LINES).select("file_id", "line"),
        [(1, "broken"), (3, "broken")],
    )
    assert_rows(Store(spark, out).read(LEDGER).select("file_id"), [(1,), (2,), (3,)])


def test_inbox_with_mixed_schemas_is_loaded_once_regardless_of_path(
    spark, tmp_path, out
):
    files = {
        "coffee/a.csv": '\ufeffYear,Period,Geo_Level,State_ANSI,Value\r\n2015,YEAR,STATE,3,"6,000"\r\n',
        "yogurt/north office/a.csv": 'Value,Domain,State_ANSI,Period,Year\n"6,000",TOTAL,3,YEAR,2015',
        "yogurt/notes.txt": "not a delivery\nat all",
    }
    for inbox in ("first", "second copy"):
        for name, text in files.items():
            (tmp_path / inbox / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / inbox / name).write_bytes(text.encode())
        loaded_df = loading.load_inbox(spark, str(tmp_path / inbox), out)
        assert_rows(
            loaded_df.drop("file_id"),
            [
                (commodity, 2015, "YEAR", 3, 6000, False)
                for commodity in ("Coffee", "Yogurt")
            ],
        )
    assert_rows(
        Store(spark, out).read(LEDGER).select("file_name"),
        [(name,) for name in list(files)[:2]],
    )


def write_csv_tables(directory: Path, **overrides: str) -> str:
    default_csv = 'Year,Period,Geo_Level,State_ANSI,Commodity_ID,Domain,Value\r\n2022,YEAR,STATE,7,4,TOTAL,"1,500"\r\n'
    for commodity in ("milk", "cheese", "honey", "coffee", "yogurt"):
        (directory / f"{commodity}_production.csv").write_bytes(
            overrides.get(commodity, default_csv).encode()
        )
    (directory / "state_lookup.csv").write_bytes(
        "\ufeffState,State_ANSI\r\nOAK,7".encode()
    )
    return str(directory)


def test_imported_csv_tables_are_queryable(spark, tmp_path, out):
    honey_csv = '\ufeffValue,State_ANSI,Note,Period,Year\n"1,500",7,x,YEAR,2022\n (D),,,YEAR,2022\n,7,,,2022'
    imported_df = loading.import_csv_tables(
        spark, write_csv_tables(tmp_path, honey=honey_csv), out
    )
    honey_df = imported_df.where(
        "commodity = 'Honey' AND received_at IS NOT NULL"
    ).select("period", "state_ansi", "value")
    assert_rows(
        honey_df, [("YEAR", 7, "1,500"), ("YEAR", None, " (D)"), (None, 7, None)]
    )
    assert_rows(questions.honey_year_average(spark, out), [(750, 2022)])
    assert_rows(questions.yogurt_in_cheese_states(spark, out), [(1500,)])
    with pytest.raises(FileExistsError):
        loading.import_csv_tables(spark, str(tmp_path), make_data_dir(tmp_path))
    with pytest.raises(ValueError, match="replaced by imports"):
        totals.stream_intake_monitor(spark, out)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_across_multiple_partitions(spark, tmp_path, line_end):
    edge_cases = [
        "held\nback",
        'a "b"\r\n2020,JAN,1,5\n\n"c"',
        "\n",
        "long\n" * 400,
        "é\r",
        " (D) ",
        "",
        None,
        "1,500",
    ]
    rows = [(2020, "JAN", i, edge_cases[i % len(edge_cases)]) for i in range(180)]
    with (tmp_path / "milk.csv").open("w", encoding="utf-8-sig", newline="") as file:
        file.write(CSV_HEADER + line_end)
        for *key, value in rows:
            quoted = "" if value is None else '"' + value.replace('"', '""') + '"'
            file.write(",".join([*map(str, key), quoted]) + line_end)

    spark.conf.set("spark.sql.files.maxPartitionBytes", 900)
    try:
        df = read_production_csv(spark, str(tmp_path / "milk.csv")).drop(
            "site_id", "received_at"
        )
        actual = df.select("*", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(row[:-1] for row in actual) == rows
    assert len({row[-1] for row in actual}) > 10


def test_csv_without_multiline_values_is_parsed_in_single_scan(spark, tmp_path):
    lines = [
        CSV_HEADER,
        '2020,JAN,1,"1,5"',
        '2020,JAN,1,"1,5"',
        "",
        ",,,",
        CSV_HEADER,
        '2020,"",1," ""é"" "',
    ]
    (tmp_path / "milk.csv").write_bytes("\r\n".join(lines).encode())
    df = read_production_csv(spark, str(tmp_path / "milk.csv")).drop(
        "site_id", "received_at"
    )

    plan = get_query_plan(df)
    assert plan.count("FileScan") == 1 and not any(
        operator in plan for operator in ("Exchange", "Join", "Python")
    )
    assert_rows(
        df, [(2020, "JAN", 1, "1,5")] * 2 + [(None,) * 4, (2020, "", 1, ' "é" ')]
    )


def test_only_files_with_multiline_values_need_third_scan(spark, tmp_path):
    directory = tmp_path / "north office"
    directory.mkdir()
    for name, text in {
        "plain é.csv": 'a,"b"\n' * 1_000,
        "50% é+1.csv": 'a,"b\n\nc"\nd\n',
        "empty.csv": "",
    }.items():
        (directory / name).write_text(text)

    expected = [('a,"b"',)] * 1_000 + [('a,"b\n\nc"',), ("d",)]
    assert (
        2_000
        < count_rows_read(
            spark, lambda: assert_rows(read_records(spark, str(directory)), expected)
        )
        < 2_100
    )
    assert_rows(read_records(spark, str(directory / "empty.csv")), [])


def test_no_records_are_lost_when_scan_skips_sibling_files(spark, tmp_path):
    multiline_records = [f'{i},"held\nback"' for i in range(300)]
    (tmp_path / "spanning.csv").write_text("\n".join(multiline_records))
    (tmp_path / "plain.csv").write_text("a,b\n" * 1_000)
    # Without a minimum split size, Spark sizes the input splits from the total bytes each scan reads.
    session = clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "8",
        },
    )
    assert_rows(
        read_records(session, str(tmp_path)),
        [(record,) for record in multiline_records + ["a,b"] * 1_000],
    )


def test_partial_import_overwrites_supplied_tables_and_preserves_site_id_and_received_at(
    spark, tmp_path, out
):
    def run_import(dir_name: str, **csv_by_table: str):
        (tmp_path / dir_name).mkdir()
        for table, text in csv_by_table.items():
            (tmp_path / dir_name / f"{table}.csv").write_text(text)
        return consolidation.import_and_consolidate(
            spark, str(tmp_path / dir_name), out
        ).drop("state", "year")

    coffee_csv = f"{CSV_HEADER},site_id,received_at\n2020,YEAR,7,5,42,2021-03-01 00:00:00.000001\n2020,YEAR,7,,43,2021-01-01\n"
    expected_coffee = ("Coffee", 5, 2, 2, at("2021-03-01 00:00:00.000001"))
    yogurt_csv = f"{CSV_HEADER}\n2020,YEAR,7,"
    first_df = run_import(
        "a",
        state_lookup="State,State_ANSI\nOAK,7",
        coffee_production=coffee_csv,
        yogurt_production=yogurt_csv,
    )
    assert_rows(first_df.where("commodity = 'Coffee'"), [(1, *expected_coffee)])
    assert_rows(
        loading.absent_commodities(spark, out), [("Milk",), ("Cheese",), ("Honey",)]
    )
    with pytest.raises(FileNotFoundError, match="milk_production"):
        questions.milk_year_total(spark, out)

    second_df = run_import(
        "b",
        yogurt_production=yogurt_csv + "8",
        milk_production=f"{CSV_HEADER}\n2020,JAN,7,1\n2020,YEAR,7,9",
    )
    expected = [
        (2, *expected_coffee[:-1]),
        (2, "Yogurt", 8, 1, 0),
        (2, "Milk", 1, 1, 0),
    ]
    assert_rows(
        second_df.where("last_received IS NOT NULL").drop("last_received"), expected
    )
    assert_rows(
        sites.top_sites_per_state(spark, out), [("Coffee", "OAK", 2020, 1, 42, 5, 1.0)]
    )


@pytest.mark.parametrize(
    ("coffee", "line_breaks", "complaint"),
    [
        ("Year,Period,State_ANSI,Amount\n", True, "lacks the columns Value"),
        (f"{CSV_HEADER}\n2022,YEAR,7,1,500\n", True, "MALFORMED"),
        (f"{CSV_HEADER}\n2022,YEAR,7,1,500\n", False, "FAILED_READ"),
        (f'{CSV_HEADER}\n2022,YEAR,7,"1,5\n2022,YEAR,7,1\n', True, "never closed"),
    ],
)
def test_malformed_csv_table_aborts_entire_import(
    spark, tmp_path, out, coffee, line_breaks, complaint
):
    with pytest.raises(Exception, match=complaint):
        loading.import_csv_tables(
            spark, write_csv_tables(tmp_path, coffee=coffee), out, line_breaks
        )
    assert not Store(spark, out).has(loading.STATE_LOOKUP)


def test_lookup_load_handles_bom_crlf_and_missing_trailing_newline(
    spark, tmp_path, out
):
    path = tmp_path / "lookup.csv"
    path.write_bytes(
        '\ufeffState,State_ANSI\r\nÉLM,1\r\n"A, ""B""",2\r\n OAK ,56'.encode()
    )
    expected = [("ÉLM", 1), ('A, "B"', 2), (" OAK ", 56)]
    assert_rows(loading.load_lookup_file(spark, str(path), out), expected)
    assert_rows(Store(spark, out).read(loading.STATE_LOOKUP), expected)


@pytest.mark.parametrize(
    "header", ["State_ANSI,State", "state,state_ansi", "State,State_ANSI,Note", "ELM,1"]
)
def test_lookup_load_rejects_unexpected_header(spark, tmp_path, out, header):
    (tmp_path / "lookup.csv").write_text(f"{header}\nOAK,2\n")
    with pytest.raises(ValueError, match="has the header"):
        loading.load_lookup_file(spark, str(tmp_path / "lookup.csv"), out)


def test_cleaning_recovers_from_interruption_preserves_other_columns_and_is_idempotent(
    spark, data_root, out, stopped_at_commit
):
    data_dir = str(data_root / "sf0.001")
    milk_table = loading.WORKING_COPIES["Milk"]
    raw_df = spark.read.parquet(f"{data_dir}/milk_production.parquet")
    with stopped_at_commit(2):
        loading.clean_production_tables(spark, data_dir, out)
    assert collect_rows(Store(spark, out).read(milk_table)) == collect_rows(raw_df)

    loading.clean_production_tables(spark, data_dir, out)
    assert collect_rows(Store(spark, out).read(milk_table)) == collect_rows(
        raw_df.withColumn("value", F.translate("value", ",", ""))
    )

    paths_before = sorted(Path(out).rglob("*"))
    loading.clean_production_tables(spark, data_dir, out)
    assert sorted(Path(out).rglob("*")) == paths_before


def test_facts_are_partitioned_by_commodity_and_overwritten_on_rerun(
    spark, tmp_path, out
):
    data_dir = make_data_dir(
        tmp_path,
        milk=[make_report(2020, "JAN", "1,200")],
        honey=[make_report(2020, "YEAR", " (D)")],
    )
    columns = ("commodity", "amount", "is_suppressed")
    first_df = loading.build_production_facts(spark, data_dir, out)
    assert_rows(first_df.select(*columns), [("Milk", 1200, False), ("Honey", 0, True)])
    assert sorted(file.split("/")[-2] for file in first_df.inputFiles()) == [
        "commodity=Honey",
        "commodity=Milk",
    ]
    loading.build_production_facts(spark, data_dir, out)
    assert len(list(Path(out, "facts", "_versions").iterdir())) == 1

    second_df = loading.build_production_facts(
        spark, data_dir, out, withheld_as_zero=False
    )
    assert_rows(
        second_df.select(*columns), [("Milk", 1200, False), ("Honey", None, True)]
    )
    append_rows(data_dir, coffee=[make_report(2020, "YEAR", 1)])
    assert (
        loading.build_production_facts(
            spark, data_dir, out, withheld_as_zero=False
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    "job", [loading.build_production_facts, consolidation.consolidate_annual]
)
def test_source_missing_required_column_is_rejected(spark, tmp_path, out, job):
    data_dir = make_data_dir(tmp_path)
    invalid_table = pa.table({"year": [2020], "period": ["YEAR"], "state_ansi": [1]})
    pq.write_table(invalid_table, f"{data_dir}/coffee_production.parquet/000.parquet")
    with pytest.raises(ValueError, match="coffee_production lacks the columns value"):
        job(spark, data_dir, out)
