"""Query the consolidated table for the dashboard's filter controls and three panels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero
from farmtally.model import ANNUAL_COLUMNS
from farmtally.operators.ordering import SortKey, number_rows, sort_expressions

# Defaults for an empty selection: these commodities and the first N states in alphabetical order.
DEFAULT_COMMODITIES = ("Yogurt", "Honey")
DEFAULT_STATE_COUNT = 3
TOP_COUNT = 10

TREND_ORDER = (SortKey("commodity"), SortKey("year"))
TOP_ORDER = (
    SortKey("total_production", descending=True),
    SortKey("state"),
    SortKey("commodity"),
)
DETAIL_ORDER = (
    SortKey("state"),
    SortKey("year", descending=True),
    SortKey("commodity"),
)


@dataclass(frozen=True)
class Selection:
    """A user's dashboard filters. Empty lists fall back to the defaults; a year of ``None`` is unbounded."""

    states: Sequence[str] | None = None
    commodities: Sequence[str] | None = None
    year_from: int | None = None
    year_to: int | None = None

    def has_commodity(self) -> Column:
        return F.col("commodity").isin(list(self.commodities or DEFAULT_COMMODITIES))

    def has_year(self) -> Column:
        return in_year_range(F.lit(self.year_from), F.lit(self.year_to))


def in_year_range(year_from: Column, year_to: Column) -> Column:
    """Check whether ``year`` is in an inclusive range. A null bound is unbounded; a null year never matches."""
    return F.col("year").between(
        F.coalesce(year_from, "year"), F.coalesce(year_to, "year")
    )


def get_default_states(annual: DataFrame) -> DataFrame:
    """Return the states shown when none is selected: the first few alphabetically in the unfiltered table."""
    return (
        annual.select("state")
        .dropna()
        .distinct()
        .orderBy("state")
        .limit(DEFAULT_STATE_COUNT)
    )


def filter_domains(annual: DataFrame) -> DataFrame:
    """Return the filter options: sorted states and commodities, and the minimum and maximum year."""
    domains = {
        "state": F.sort_array(F.collect_set("state")),
        "commodity": F.sort_array(F.collect_set("commodity")),
        "min_year": F.array(F.min("year").cast("string")),
        "max_year": F.array(F.max("year").cast("string")),
    }
    structs = (
        F.struct(F.lit(name).alias("dimension"), choices.alias("choices"))
        for name, choices in domains.items()
    )
    return (
        annual.agg(F.array(*structs).alias("domains"))
        .select(F.inline("domains"))
        .select("dimension", F.posexplode("choices").alias("position", "value"))
        .withColumn("position", F.col("position") + 1)
    )


def compute_national_totals(annual: DataFrame) -> DataFrame:
    """Sum production across states per commodity and year, returning 0 if all state totals are null."""
    return (
        annual.dropna(subset=["commodity", "year"])
        .groupBy("commodity", "year")
        .agg(or_zero(F.sum("total_production")).alias("total_production"))
    )


def production_trend(annual: DataFrame, selection: Selection) -> DataFrame:
    """Return line chart data: national totals for the selected commodities and years, ignoring the state filter."""
    return compute_national_totals(
        annual.filter(selection.has_commodity() & selection.has_year())
    )


def get_top_producers(
    annual: DataFrame, selection: Selection, count: int = TOP_COUNT
) -> DataFrame:
    """Return bar chart data: the top state and commodity pairs by production in the last selected year.

    Falls back to the latest available year if all selected commodities end earlier. ``year_from`` and the
    state filter are ignored, and a state can appear once per commodity.
    """
    filtered = annual.filter(selection.has_commodity())
    target_year = filtered.agg(
        F.least(F.max("year"), F.lit(selection.year_to)).alias("year")
    )
    sort_cols = sort_expressions(TOP_ORDER)
    return (
        filtered.join(target_year, "year", "left_semi")
        .dropna(subset=["state"])
        .groupBy("state", "commodity", "year")
        .agg(or_zero(F.sum("total_production")).alias("total_production"))
        .orderBy(*sort_cols)
        .limit(count)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("year").orderBy(*sort_cols)),
        )
        .select("position", "state", "commodity", "total_production", "year")
    )


def filter_by_selection(annual: DataFrame, selection: Selection) -> DataFrame:
    """Return the consolidated rows that match the selection and have a non-null total."""
    filtered = annual.filter(selection.has_commodity() & selection.has_year()).dropna(
        subset=["total_production"]
    )
    if selection.states:
        return filtered.filter(F.col("state").isin(list(selection.states)))
    return filtered.join(get_default_states(annual), "state")


def get_detail_rows(annual: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected rows for the data table, numbered by state, year descending, then commodity."""
    return number_rows(filter_by_selection(annual, selection), DETAIL_ORDER)


def build_all_panels(annual: DataFrame, selection: Selection) -> DataFrame:
    """Union the ``trend``, ``top`` and ``table`` panels for a selection, each numbered from 1."""
    trend = number_rows(production_trend(annual, selection), TREND_ORDER)
    panels = {
        "trend": trend.withColumn("state", F.lit(None).cast("string")),
        "top": get_top_producers(annual, selection),
        "table": get_detail_rows(annual, selection),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("panel"), "position", *ANNUAL_COLUMNS)
        for name, df in panels.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
