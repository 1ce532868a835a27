import json
from pathlib import Path

import pytest

from farmtally.model import REQUEST_SCHEMA
from farmtally.operators import dashboard, grid, requests
from farmtally.operators.dashboard import Selection
from farmtally.plans import dashboard as jobs
from farmtally.plans.consolidation import consolidate_annual
from farmtally.plans.states import production_subtotals
from farmtally.sources.csv_tables import read_annual_csv, write_annual_csv
from tests.building import (
    STATES,
    append_rows,
    annual,
    make_data_dir,
    make_df,
    make_report,
    make_request,
)
from tests.comparing import assert_rows, collect_rows

GRID_ROWS = [
    ("New Elm", 2001, "Milk", 5),
    ("ELM 5%", 2002, "Honey", None),
    ("OAK", None, "Milk", 7),
]


def test_empty_selection_uses_defaults(spark):
    annual_df = annual(
        spark,
        [
            (name, 2020, commodity, 1)
            for name, _ in STATES
            for commodity in ("Honey", "Milk")
        ],
    )
    assert_rows(
        dashboard.production_trend(annual_df, Selection(states=["ALDER"])),
        [("Honey", 2020, 4)],
    )
    detail_df = dashboard.get_detail_rows(annual_df, Selection([], [])).select(
        "position", "state", "commodity"
    )
    assert_rows(
        detail_df, [(1, "ALDER", "Honey"), (2, "BIRCH", "Honey"), (3, "CEDAR", "Honey")]
    )


def test_default_states_are_resolved_before_filtering(spark):
    annual_df = annual(
        spark,
        [*((name, None, "Milk", None) for name in "ABC"), ("D", 2020, "Honey", 1)],
    )
    assert_rows(dashboard.get_detail_rows(annual_df, Selection()), [])


def test_null_total_is_zero_in_charts_and_excluded_from_table(spark):
    panels_df = dashboard.build_all_panels(
        annual(spark, [("ALDER", 2020, "Honey", None)]), Selection()
    )
    assert_rows(
        panels_df,
        [("trend", 1, None, 2020, "Honey", 0), ("top", 1, "ALDER", 2020, "Honey", 0)],
    )


def test_top_producers_ranks_state_commodity_pairs_and_breaks_ties_by_name(spark):
    annual_df = annual(
        spark,
        [
            ("BIRCH", 2020, "Honey", 8),
            ("ALDER", 2020, "Yogurt", 8),
            ("ALDER", 2020, "Honey", 9),
        ],
    )
    top_df = dashboard.get_top_producers(annual_df, Selection(), count=2)
    assert_rows(
        top_df, [(1, "ALDER", "Honey", 9, 2020), (2, "ALDER", "Yogurt", 8, 2020)]
    )


@pytest.mark.parametrize(
    ("selection", "shown"),
    [
        (Selection(year_from=2004, year_to=2005), [(2003,)]),
        (Selection(year_to=2002), []),
        (Selection(year_to=2001), [(2001,)]),
        (Selection(commodities=["Butter"], year_to=2003), []),
    ],
)
def test_top_producers_applies_only_upper_year_bound(spark, selection, shown):
    annual_df = annual(
        spark,
        [
            ("ALDER", 2001, "Honey", 1),
            ("ALDER", 2003, "Honey", 1),
            ("ALDER", 2005, "Milk", 1),
        ],
    )
    assert_rows(dashboard.get_top_producers(annual_df, selection).select("year"), shown)


@pytest.mark.parametrize(
    ("condition", "passing"),
    [
        (("state", "equals", "oak", "NEW ELM"), [0, 2]),
        (("state", "not_equals", "oak"), [0, 1]),
        (("state", "contains", "%"), [1]),
        (("state", "not_contains", "elm"), [2]),
        (("state", "starts_with", "elm"), [1]),
        (("state", "ends_with", "ELM"), [0]),
        (("year", "not_equals", 2001), [1]),
        (("year", "between", 2001, 2002), [0, 1]),
        (("year", "blank"), [2]),
        (("total_production", "not_blank"), [0, 2]),
        (("total_production", "above", 5), [2]),
        (("total_production", "at_most", 5), [0]),
    ],
)
def test_grid_filters(spark, condition, passing):
    assert_rows(
        annual(spark, GRID_ROWS).filter(grid.build_column_predicate(*condition)),
        [GRID_ROWS[i] for i in passing],
    )


@pytest.mark.parametrize(
    "condition",
    [("colour", "blank"), ("year", "contains", "2"), ("year", "between", 1)],
)
def test_rejects_invalid_filter_condition(spark, condition):
    with pytest.raises(ValueError):
        grid.build_column_predicate(*condition)


@pytest.mark.parametrize(
    ("text", "passing"),
    [
        ("state starts_with 'new e' or year blank", [0, 2]),
        ("total_production between 6 1_000", [2]),
        ("state not_contains or", [0, 1, 2]),
        ("state contains or or year equals 2002", [1]),
    ],
)
def test_parses_filter_expressions(spark, text, passing):
    assert_rows(
        annual(spark, GRID_ROWS).filter(grid.read_filter(text)),
        [GRID_ROWS[i] for i in passing],
    )


@pytest.mark.parametrize(
    "text",
    ["", "year", "colour blank", "year near 5", "year above x", "year blank or state"],
)
def test_rejects_invalid_filter_expression(spark, text):
    with pytest.raises(ValueError):
        grid.read_filter(text)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    """Write an annual CSV with tied totals, null totals and null years, and return its path."""
    path = f"{tmp_path_factory.mktemp('published')}/annual.csv"
    totals = {None: 1, 2000: 2, 2001: None, 2002: 1, 2003: 1_000}
    rows = [
        (name, year, "Honey", total and total * code)
        for name, code in STATES
        for year, total in totals.items()
    ]
    write_annual_csv(annual(spark, rows), path)
    return path


@pytest.mark.parametrize(
    ("column", "descending"), [("year", True), ("total_production", False)]
)
def test_single_page_matches_full_pagination(spark, published, column, descending):
    all_rows = jobs.grid_formatted_pages(
        spark, published, column, descending, page_size=6
    ).collect()
    assert len(all_rows) == 16
    for page_no in range(4):
        expected = [
            (6 * page_no + row.row_on_page, *row)
            for row in all_rows
            if row.page_no == page_no
        ]
        assert_rows(
            jobs.grid_single_page(
                spark, published, column, descending, page_no, page_size=6
            ),
            expected,
        )


def test_grid_view_filters_sorts_paginates_and_matches_single_page(spark, published):
    filters = ["state ends_with ER or state contains ced", "year not_equals 2002"]
    options = {
        "filters": filters,
        "sort_column": "total_production",
        "descending": True,
        "page_size": 3,
    }
    expected = [
        (1, 0, "CEDAR", 2003, "Honey", 3_000, "3,000", 4),
        (2, 0, "ALDER", 2003, "Honey", 1_000, "1,000", 4),
        (3, 0, "CEDAR", 2000, "Honey", 6, "6", 4),
        (4, 1, "ALDER", 2000, "Honey", 2, "2", 4),
    ]
    assert_rows(jobs.grid_view(spark, published, **options), expected)
    assert_rows(jobs.grid_view(spark, published, page_no=1, **options), expected[3:])
    single_page_df = jobs.grid_single_page(
        spark, published, page_no=1, year_from=2000, **options
    )
    assert_rows(single_page_df.drop("row_on_page"), [expected[3][:-1]])


def test_json_records_round_trip(spark):
    records = [
        json.loads(row.record)
        for row in grid.to_json_records(annual(spark, GRID_ROWS)).collect()
    ]
    assert records == [
        dict(zip(("State", "Year", "commodity", "total_production"), row))
        for row in GRID_ROWS
    ]


def test_dashboard_view_requires_only_annual_csv(spark, out):
    write_annual_csv(
        annual(spark, [("OAK", 1999, "Milk", 1), ("OAK", 2001, "Milk", 2)]),
        f"{out}/annual.csv",
    )
    panels_df = jobs.dashboard_view(
        spark, f"{out}/annual.csv", states=["OAK"], commodities=["Milk"]
    )
    assert_rows(
        panels_df.select("panel", "year"),
        [("trend", 2001), ("top", 2001), ("table", 2001)],
    )


def test_annual_csv_and_raw_reports_produce_same_results(spark, data_root, out):
    data_dir = str(data_root / "sf0.001")
    csv_path = f"{out}/annual.csv"
    consolidate_annual(spark, data_dir, out)
    for job in (jobs.filter_domains, jobs.export_detail_csv, production_subtotals):
        assert collect_rows(job(spark, csv_path)) == collect_rows(job(spark, data_dir))
    assert collect_rows(jobs.request_trends(spark, data_dir, csv_path)) == collect_rows(
        jobs.request_trends(spark, data_dir)
    )


def test_export_writes_single_sorted_file_and_overwrites_on_rerun(spark, tmp_path, out):
    honey_rows = [
        make_report(year, "YEAR", "1,000", code)
        for year in (2001, 2002)
        for code in (2, 1)
    ]
    data_dir = make_data_dir(tmp_path, honey=honey_rows)
    path = Path(out, "extract.csv")
    header = "State,Year,commodity,total_production"
    jobs.export_detail_csv(spark, data_dir, str(path))
    lines = [
        f"{state},{year},Honey,1000"
        for state in ("ALDER", "BIRCH")
        for year in (2002, 2001)
    ]
    assert path.read_text().splitlines() == [header, *lines]

    assert_rows(
        jobs.export_detail_csv(spark, data_dir, str(path), commodities=["Milk"]),
        [(1, header)],
    )
    assert path.read_text() == header + "\n"


def test_exports_full_table_as_part_files(spark, published, out):
    assert collect_rows(
        jobs.export_annual_parts(spark, published, out)
    ) == collect_rows(read_annual_csv(spark, published))


def test_fetches_stored_extract_by_request_id_after_rerun(spark, tmp_path, out):
    request_rows = [
        make_request(7, kind="download"),
        make_request(8),
        make_request(9, ["NOWHERE"], kind="download"),
    ]
    data_dir = make_data_dir(
        tmp_path, honey=[make_report(2020, "YEAR", 5)], requests=request_rows
    )
    jobs.request_csv_exports(spark, data_dir, out)
    assert_rows(
        jobs.request_csv_exports(spark, data_dir, out).drop("csv_text"),
        [(7, 1), (9, 0)],
    )
    expected_csv = "State,Year,commodity,total_production\nALDER,2020,Honey,5\n"
    assert_rows(jobs.fetch_extract(spark, out, 7), [(7, 1, expected_csv)])
    assert len(list(Path(out, "extracts", "_versions").iterdir())) == 1

    append_rows(data_dir, honey=[make_report(2021, "YEAR", 5)])
    assert_rows(
        jobs.request_csv_exports(spark, data_dir, out).drop("csv_text"),
        [(7, 2), (9, 0)],
    )


def test_skewed_selection_returns_page_for_every_request(spark, monkeypatch):
    monkeypatch.setattr(requests, "REQUESTS_PER_TASK", 7)
    request_ids = [*range(-50, 50), -(2**63), 2**63 - 1]
    requests_df = make_df(
        spark, [make_request(request_id) for request_id in request_ids], REQUEST_SCHEMA
    )
    pages_df = requests.get_table_pages(
        annual(spark, [("ALDER", 2020, "Honey", 5)]), requests_df
    )
    assert_rows(
        pages_df,
        [(request_id, 1, "ALDER", 2020, "Honey", 5, 1) for request_id in request_ids],
    )


def test_outdated_downloads_uses_snapshot_as_of_request_time(spark, tmp_path):
    before = "2023-01-01"
    request_time = "2024-01-01"
    after = "2024-02-01"
    arrivals_by_year = {
        2016: [(5, before), (1, request_time)],
        2017: [(5, before), (2, after), (None, after)],
        2018: [(None, before), (3, after)],
        2019: [(5, before), (" (D)", after)],
        2020: [(None, after)],
    }
    honey_rows = [
        make_report(year, "YEAR", value, 4, received=ts)
        for year, arrivals in arrivals_by_year.items()
        for value, ts in arrivals
    ]
    # ALDER had no reports at request time, so the default states were BIRCH, CEDAR and DOGWOOD.
    honey_rows += [
        make_report(2016, "YEAR", 9, 1, received=after),
        make_report(None, "YEAR", 1, 2),
        make_report(2016, "YEAR", None, 3),
    ]
    request_rows = [
        make_request(1, kind="download"),
        make_request(2, ["ALDER", "ALDER"], kind="download"),
        make_request(3),
    ]
    assert_rows(
        jobs.outdated_downloads(
            spark, make_data_dir(tmp_path, honey=honey_rows, requests=request_rows)
        ).drop("commodity"),
        [
            (1, "DOGWOOD", 2016, 6, 6, "current", 0),
            (1, "DOGWOOD", 2017, 5, 7, "changed", 2),
            (1, "DOGWOOD", 2018, None, 3, "added", 1),
            (1, "DOGWOOD", 2019, 5, 5, "current", 1),
            (2, "ALDER", 2016, None, 9, "added", 1),
        ],
    )
