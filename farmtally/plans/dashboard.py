"""Jobs that produce dashboard data for a single selection, the grid and the request log.

If empty, commodities default to Yogurt and Honey, and states to the first three in the consolidated table.
A ``source`` is either a data directory or a published ``annual.csv``, which avoids rereading the reports. The
request jobs accept this file as ``annual_csv``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import checkpoint, resolve_output_dir
from farmtally.operators import dashboard, downloads, grid, requests, sketches
from farmtally.operators.dashboard import Selection
from farmtally.operators.ordering import sort_expressions
from farmtally.plans.consolidation import consolidate_annual
from farmtally.sources.arrivals import save_if_stale
from farmtally.sources.csv_tables import (
    read_annual_csv,
    read_lines,
    write_annual_csv,
    write_annual_csv_parts,
)
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import (
    LOOKUP_TABLE,
    REQUESTS_TABLE,
    Inputs,
    load_consolidated,
)

# The dashboard's initial selection.
INITIAL_STATES = ("CORVANNA", "WYNDRALE", "NEW TAVRISH")
FIRST_YEAR, LAST_YEAR = 2000, 2023

SAVED_FILTERS = {
    "contains": ("state contains van", "year at_least 2010"),
    "starts": ("state starts_with 'new '", "commodity not_equals milk"),
    "ends": ("state ends_with orleva varrow", "commodity equals honey"),
    "range": ("total_production between 1_000_000 50_000_000", "year below 1990"),
    "blank": ("total_production blank or year blank",),
}
# Maps each view name to (selection, filters, sort order).
SAVED_VIEWS = {
    "dairy": (
        Selection(INITIAL_STATES, ("Milk", "Cheese"), 1990, LAST_YEAR),
        (
            "state contains van or state ends_with Rale",
            "year not_equals 2020",
            "total_production above 500_000_000",
        ),
        grid.build_sort_order("total_production", descending=True),
    ),
    "defaults": (
        Selection(year_from=FIRST_YEAR, year_to=LAST_YEAR),
        ("commodity starts_with hon", "total_production not_equals 0"),
        grid.build_sort_order("year"),
    ),
}

EXTRACTS = Table("extracts")
SITE_SKETCHES = Table("site_sketches")


def dashboard_opening_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``annual.csv`` and build the three panels from it for the initial selection."""
    annual = consolidate_annual(spark, data_dir, output_dir)
    return dashboard.build_all_panels(
        annual, Selection(INITIAL_STATES, year_from=FIRST_YEAR)
    )


def dashboard_view(
    spark: SparkSession,
    annual_csv: str,
    states: Sequence[str] = INITIAL_STATES,
    commodities: Sequence[str] = (),
    year_from: int | None = FIRST_YEAR,
    year_to: int | None = None,
) -> DataFrame:
    """Build the three panels for a selection, using only a consolidated CSV file."""
    selection = Selection(states, commodities, year_from, year_to)
    return dashboard.build_all_panels(read_annual_csv(spark, annual_csv), selection)


def filter_domains(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard's filter options: states, commodities, first year and last year."""
    return dashboard.filter_domains(load_consolidated(spark, source))


def production_trend(
    spark: SparkSession,
    source: str,
    commodities: Sequence[str] = (),
    year_from: int | None = FIRST_YEAR,
    year_to: int | None = LAST_YEAR,
) -> DataFrame:
    """Return national production per commodity and year, for the line chart."""
    return dashboard.production_trend(
        load_consolidated(spark, source), Selection((), commodities, year_from, year_to)
    )


def top_producers(
    spark: SparkSession,
    source: str,
    commodities: Sequence[str] = (),
    year_to: int | None = LAST_YEAR,
    count: int = dashboard.TOP_COUNT,
) -> DataFrame:
    """Return the top state and commodity pairs by production in the latest selected year, for the bar chart."""
    selection = Selection(commodities=commodities, year_to=year_to)
    return dashboard.get_top_producers(
        load_consolidated(spark, source), selection, count
    )


def detail_rows(
    spark: SparkSession,
    source: str,
    states: Sequence[str] = (),
    commodities: Sequence[str] = (),
    year_from: int | None = FIRST_YEAR,
    year_to: int | None = LAST_YEAR,
) -> DataFrame:
    """Return the numbered rows of the data table for a selection."""
    return dashboard.get_detail_rows(
        load_consolidated(spark, source),
        Selection(states, commodities, year_from, year_to),
    )


def export_detail_csv(
    spark: SparkSession,
    source: str,
    path: str | None = None,
    states: Sequence[str] = (),
    commodities: Sequence[str] = (),
    year_from: int | None = FIRST_YEAR,
    year_to: int | None = LAST_YEAR,
) -> DataFrame:
    """Export the data table's rows for a selection as one sorted CSV file, and return the file's lines."""
    path = path or f"{resolve_output_dir(spark, None)}/extract.csv"
    selection = Selection(states, commodities, year_from, year_to)
    rows = dashboard.filter_by_selection(load_consolidated(spark, source), selection)
    write_annual_csv(rows, path, sort_expressions(dashboard.DETAIL_ORDER))
    return read_lines(spark, path)


def export_annual_parts(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the full consolidated table in parallel to a new directory of CSV part files, and read it back."""
    write_annual_csv_parts(load_consolidated(spark, source), path)
    return read_annual_csv(spark, path)


def annual_json_records(spark: SparkSession, source: str) -> DataFrame:
    """Serialize each consolidated row as a JSON record for the grid."""
    return grid.to_json_records(load_consolidated(spark, source))


def grid_column_filters(
    spark: SparkSession, source: str, filters: Sequence[str] = ()
) -> DataFrame:
    """Return the consolidated rows matching each grid filter, defaulting to the five saved filters."""
    named_filters = {
        expression: (expression,) for expression in filters
    } or SAVED_FILTERS
    return grid.apply_filters(
        load_consolidated(spark, source),
        {
            name: grid.build_combined_predicate(named_filters[name])
            for name in named_filters
        },
    )


def grid_formatted_pages(
    spark: SparkSession,
    source: str,
    sort_column: str = "total_production",
    descending: bool = True,
    page_size: int = grid.PAGE_SIZE,
) -> DataFrame:
    """Sort and paginate the full consolidated table, with totals formatted for display."""
    order = grid.build_sort_order(sort_column, descending)
    return grid.build_formatted_pages(
        load_consolidated(spark, source), order, page_size
    ).drop("position")


def grid_single_page(
    spark: SparkSession,
    source: str,
    sort_column: str = "year",
    descending: bool = True,
    page_no: int = 1,
    page_size: int = grid.PAGE_SIZE,
    states: Sequence[str] | None = None,
    commodities: Sequence[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return a single grid page for a pagination request. ``page_no`` is zero-based.

    Rows with a null total are excluded. If no selection arguments are given, the full table is paginated.
    """
    selection = Selection(states, commodities, year_from, year_to)
    rows = grid.get_matching_rows(
        load_consolidated(spark, source),
        None if selection == Selection() else selection,
        filters,
    )
    return grid.get_page(
        rows, grid.build_sort_order(sort_column, descending), page_no, page_size
    )


def grid_view(
    spark: SparkSession,
    source: str,
    states: Sequence[str] = (),
    commodities: Sequence[str] = (),
    year_from: int | None = FIRST_YEAR,
    year_to: int | None = LAST_YEAR,
    filters: Sequence[str] = (),
    sort_column: str | None = None,
    descending: bool = False,
    page_no: int | None = None,
    page_size: int = grid.PAGE_SIZE,
) -> DataFrame:
    """Apply a selection, column filters and a sort order to the grid, and return one page or all pages.

    Filters are combined with AND. Examples: "year between 1990 1999", "state contains van or state blank".
    """
    selection = Selection(states, commodities, year_from, year_to)
    order = grid.build_sort_order(sort_column, descending)
    return grid.build_grid_view(
        checkpoint(load_consolidated(spark, source)),
        selection,
        filters,
        order,
        page_no,
        page_size,
    )


def grid_working_views(spark: SparkSession, source: str) -> DataFrame:
    """Return all pages of the two saved grid views: large dairy totals, and honey for the default selection."""
    annual = checkpoint(load_consolidated(spark, source))
    views = (
        grid.build_grid_view(annual, *settings).select(
            F.lit(name).alias("view_name"), "*"
        )
        for name, settings in SAVED_VIEWS.items()
    )
    return reduce(DataFrame.union, views)


def request_trends(
    spark: SparkSession, data_dir: str, annual_csv: str | None = None
) -> DataFrame:
    """Return the line chart data for each logged request."""
    return requests.get_production_trends(
        *_load_annual_and_requests(spark, data_dir, annual_csv)
    )


def request_top_producers(
    spark: SparkSession, data_dir: str, annual_csv: str | None = None
) -> DataFrame:
    """Return the bar chart data for each logged request."""
    return requests.top_producers(
        *_load_annual_and_requests(spark, data_dir, annual_csv)
    )


def request_table_pages(
    spark: SparkSession, data_dir: str, annual_csv: str | None = None
) -> DataFrame:
    """Return the table page for each logged request, using its grid filter, sort order and page number."""
    return requests.get_table_pages(
        *_load_annual_and_requests(spark, data_dir, annual_csv)
    )


def request_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annual_csv: str | None = None,
) -> DataFrame:
    """Store the CSV extract of every download request.

    Extracts are clustered and sorted by request ID, so ``fetch_extract`` can skip most of the table.
    A rerun overwrites all extracts if any input has changed.
    """

    def build_extracts() -> DataFrame:
        extracts = requests.build_csv_exports(
            *_load_annual_and_requests(spark, data_dir, annual_csv)
        )
        return extracts.repartition(
            F.shiftright("request_id", 12)
        ).sortWithinPartitions("request_id")

    inputs = Inputs(spark, data_dir)
    source_paths = (
        [annual_csv]
        if annual_csv
        else [*inputs.report_paths(), inputs.path_of(LOOKUP_TABLE)]
    )
    return save_if_stale(
        Store(spark, output_dir),
        EXTRACTS,
        build_extracts,
        [*source_paths, inputs.path_of(REQUESTS_TABLE)],
    )


def fetch_extract(spark: SparkSession, output_dir: str, request_id: int) -> DataFrame:
    """Read a single extract stored by ``request_csv_exports``."""
    return (
        Store(spark, output_dir)
        .read(EXTRACTS)
        .filter(F.col("request_id") == request_id)
    )


def outdated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the totals as of each download, and flag rows that later reports changed or added."""
    inputs = Inputs(spark, data_dir)
    return downloads.compare_with_current_totals(
        inputs.facts(), inputs.states(), inputs.requests()
    )


def resolve_requested_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requested state names against the lookup to identify selections that silently match nothing."""
    inputs = Inputs(spark, data_dir)
    return requests.resolve_states(inputs.requests(), inputs.states())


def approx_reporting_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store site sketches per commodity and year, and use them to estimate each request's distinct site count."""
    inputs = Inputs(spark, data_dir)
    site_sketches = Store(spark, output_dir).save(
        SITE_SKETCHES, sketches.build_site_sketches(inputs.reports())
    )
    return sketches.estimate_sites_per_request(site_sketches, inputs.requests())


def _load_annual_and_requests(
    spark: SparkSession, data_dir: str, annual_csv: str | None
) -> tuple[DataFrame, DataFrame]:
    return (
        load_consolidated(spark, annual_csv or data_dir),
        Inputs(spark, data_dir).requests(),
    )
