"""Batch processing of the dashboard request log.

The log is unbounded, while the consolidated table has one row per state, year and commodity. The table is
therefore computed once and broadcast if small enough, and identical selections are evaluated only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, checkpoint, repartition_by_key
from farmtally.functions import text
from farmtally.functions.quantities import or_zero
from farmtally.model import ANNUAL_COLUMNS, ANNUAL_HEADER, COMMODITIES
from farmtally.operators import dashboard
from farmtally.operators.grid import PAGE_SIZE
from farmtally.operators.ordering import sort_expressions

# A choice with more requests than this is a hot key and is salted across several tasks.
REQUESTS_PER_TASK = 100_000

_SELECTION_FIELDS = ("states", "commodities", "year_from", "year_to")


def normalize_commodities(requests: DataFrame) -> DataFrame:
    """Normalize ``commodities`` to distinct known names in canonical order, using the defaults if empty."""
    requested = F.when(F.size("commodities") > 0, F.col("commodities"))
    with_defaults = F.coalesce(requested, F.lit(list(dashboard.DEFAULT_COMMODITIES)))
    return requests.withColumn(
        "commodities", F.array_intersect(F.lit(list(COMMODITIES)), with_defaults)
    )


def compute_per_distinct_choice(
    requests: DataFrame,
    fields: Sequence[str],
    compute_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Compute results once per distinct ``choice`` (a struct of ``fields``) and join them back to the requests.

    To avoid join skew, requests for a hot key are salted and its results are replicated to each salt bucket.
    """
    keyed = normalize_commodities(requests).select(
        "request_id", F.struct(*fields).alias("choice")
    )
    choices = checkpoint(
        keyed.groupBy("choice").agg(
            F.ceil(F.count("*") / REQUESTS_PER_TASK).alias("lanes")
        )
    )
    results = compute_fn(choices.select("choice"))
    # Safe to broadcast: there are fewer hot keys than tasks.
    hot_keys = F.broadcast(choices.filter(F.col("lanes") > 1))
    num_salts = F.coalesce("lanes", F.lit(1))
    salted = keyed.join(hot_keys, "choice", "left").withColumn(
        "salt", F.pmod(F.xxhash64("request_id"), num_salts)
    )
    replicated = results.join(hot_keys, "choice", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, ["choice", "salt"], how).select(
        "request_id", *results.drop("choice").columns
    )


def matching_rows(selections: DataFrame, annual: DataFrame) -> DataFrame:
    """Join selections to consolidated rows with a non-null total, broadcast if small to avoid a shuffle."""
    return (
        selections.withColumn("commodity", F.explode("commodities"))
        .withColumn("state", F.explode("states"))
        .join(
            broadcast_if_small(annual.dropna(subset=["total_production"])),
            ["state", "commodity"],
        )
        .filter(_in_requested_years())
    )


def get_production_trends(annual: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the national totals by commodity and year for each request's line chart."""
    exploded = normalize_commodities(
        repartition_by_key(requests, "request_id")
    ).withColumn("commodity", F.explode("commodities"))
    return (
        exploded.join(
            broadcast_if_small(dashboard.compute_national_totals(annual)), "commodity"
        )
        .filter(_in_requested_years())
        .select("request_id", "commodity", "year", "total_production")
    )


def top_producers(
    annual: DataFrame, requests: DataFrame, count: int = dashboard.TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` producers for each request's bar chart."""

    def get_top_n(df: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*sort_expressions(dashboard.TOP_ORDER))
        )
        return df.withColumn("position", position).filter(F.col("position") <= count)

    # Pre-filter to each commodity's top N, since no other row can be in the top N across commodities.
    totals = annual.dropna(subset=["year"]).withColumn(
        "total_production", or_zero("total_production")
    )
    top_by_commodity = checkpoint(get_top_n(totals, "commodity", "year"))
    latest_years = top_by_commodity.groupBy("commodity").agg(
        F.max("year").alias("latest")
    )

    def rank_producers(choices: DataFrame) -> DataFrame:
        chart_year = F.least(
            F.max("latest").over(Window.partitionBy("choice")), F.col("choice.year_to")
        )
        candidates = (
            choices.withColumn("commodity", F.explode("choice.commodities"))
            .join(latest_years, "commodity")
            .withColumn("year", chart_year)
            .join(top_by_commodity, ["commodity", "year"])
        )
        return get_top_n(candidates, "choice").select(
            "choice", "position", "state", "commodity", "total_production", "year"
        )

    return compute_per_distinct_choice(
        requests, ["commodities", "year_to"], rank_producers
    )


def get_table_pages(
    annual: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each request's page of the data table, after applying its grid filter and sort."""
    annual = checkpoint(annual)
    sort_column = F.when(
        F.col("grid.sort_column").isin(*ANNUAL_COLUMNS), F.col("grid.sort_column")
    )
    filter_text = F.lower(F.coalesce("grid.state_contains", F.lit("")))
    selections = _normalize_states(annual, requests).withColumns(
        {
            "states": F.filter(
                "states", lambda state: F.lower(state).contains(filter_text)
            ),
            "sort_column": sort_column,
            "descending": sort_column.isNotNull()
            & F.col("grid.descending").eqNullSafe(True),
            "skipped": or_zero("grid.page_no").cast("bigint") * page_size,
        }
    )

    def paginate(choices: DataFrame) -> DataFrame:
        sort_keys = (*_requested_sort_keys(), *sort_expressions(dashboard.DETAIL_ORDER))
        window = Window.partitionBy("lane", "choice").orderBy(*sort_keys)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            matching_rows(_repartition_choices(choices), annual)
            .withColumns(
                {
                    "position": F.row_number().over(window),
                    "matching_rows": F.count("*").over(full_window),
                }
            )
            .filter((F.col("position") - F.col("skipped")).between(1, page_size))
            .select("choice", "position", *ANNUAL_COLUMNS, "matching_rows")
        )

    fields = (*_SELECTION_FIELDS, "sort_column", "descending", "skipped")
    return compute_per_distinct_choice(
        selections.filter(F.col("skipped") >= 0), fields, paginate
    )


def build_csv_exports(annual: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the CSV text for each download request. An export is at most the size of the consolidated table."""
    annual = checkpoint(annual)
    fields = (
        text.quote(F.col("state")),
        "year",
        text.quote(F.col("commodity")),
        "total_production",
    )
    csv_lines = annual.withColumn(
        "line", F.concat(F.concat_ws(",", *fields), F.lit("\n"))
    )
    sortable_line = F.struct(
        "state", -F.col("year").cast("bigint"), "commodity", "line"
    )

    def build_csv_bodies(choices: DataFrame) -> DataFrame:
        body = F.array_join(F.sort_array(F.collect_list(sortable_line))["line"], "")
        grouped = matching_rows(_repartition_choices(choices), csv_lines).groupBy(
            "lane", "choice"
        )
        return grouped.agg(F.count("*").alias("row_count"), body.alias("body")).drop(
            "lane"
        )

    downloads = _normalize_states(
        annual, requests.filter(F.col("request_kind") == "download")
    )
    return compute_per_distinct_choice(
        downloads, _SELECTION_FIELDS, build_csv_bodies, "left"
    ).select(
        "request_id",
        or_zero("row_count").alias("row_count"),
        F.concat_ws("", F.lit(",".join(ANNUAL_HEADER) + "\n"), "body").alias(
            "csv_text"
        ),
    )


def resolve_states(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Return each requested state name with its request count, match type and best match in the lookup, if any."""
    name_counts = (
        requests.select(F.explode(F.array_distinct("states")).alias("asked"))
        .dropna()
        .groupBy("asked")
        .agg(F.count("*").alias("request_count"))
    )
    candidate = F.struct(
        (F.col("asked") != F.col("state")).alias("differs"), "state", "state_ansi"
    )
    case_differs = F.col("best.differs")
    return (
        name_counts.join(
            states,
            text.fold_case(F.col("asked")) == text.fold_case(F.col("state")),
            "left",
        )
        .groupBy("asked", "request_count")
        .agg(F.min(candidate).alias("best"))
        .select(
            "asked",
            "request_count",
            F.when(~case_differs, "exact")
            .when(case_differs, "ignoring_case")
            .otherwise("none")
            .alias("match_kind"),
            "best.state",
            "best.state_ansi",
        )
    )


def _in_requested_years() -> Column:
    return dashboard.in_year_range(F.col("year_from"), F.col("year_to"))


def _normalize_states(annual: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate and sort ``states``, using the defaults if empty, so that equivalent choices compare equal."""
    defaults = (
        dashboard.get_default_states(annual).agg(F.collect_list("state")).scalar()
    )
    with_defaults = requests.withColumn(
        "states", F.when(F.size("states") > 0, F.col("states")).otherwise(defaults)
    )
    return with_defaults.withColumn("states", F.sort_array(F.array_distinct("states")))


def _repartition_choices(choices: DataFrame) -> DataFrame:
    """Repartition choices by their hash (``lane``) and expand their fields. The hash is a cheap leading sort key."""
    return repartition_by_key(
        choices.withColumn("lane", F.xxhash64("choice")), "lane"
    ).select("lane", "choice", "choice.*")


def _requested_sort_keys() -> list[Column]:
    """Return the sort keys for each request's chosen order, to be followed by the default sort keys.

    One signed numeric key covers three of the columns. The default order already sorts states ascending,
    so only descending state order needs its own key.
    """
    sort_column = F.col("sort_column")
    descending = F.col("descending")
    numeric_key = (
        F.when(sort_column == "year", F.col("year"))
        .when(sort_column == "total_production", F.col("total_production"))
        .when(
            sort_column == "commodity",
            F.array_position(F.lit(sorted(COMMODITIES)), F.col("commodity")),
        )
    )
    state_desc_key = F.when(descending & (sort_column == "state"), F.col("state"))
    return [numeric_key * F.when(descending, -1).otherwise(1), state_desc_key.desc()]
