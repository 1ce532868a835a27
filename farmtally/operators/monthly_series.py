"""Build a monthly time series per state from monthly, quarterly and annual site reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero
from farmtally.model import MONTHS, QUARTERS, WHOLE_YEAR
from farmtally.operators.consolidation import join_state_names
from farmtally.operators.site_months import timestamped_figure

_MONTHS_BY_QUARTER = {
    quarter: MONTHS[3 * i : 3 * i + 3] for i, quarter in enumerate(QUARTERS)
}
# Maps each period to its pivoted column name.
_PERIOD_COLUMNS = {period: period for period in (*MONTHS, *QUARTERS)} | {
    WHOLE_YEAR: "whole_year"
}


def build_monthly_series(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Return the ``sites`` count and the ``reported`` and ``estimated`` totals per commodity, state, year and month.

    A site's monthly figures are used as reported. The remainder of each quarterly figure is allocated evenly to its
    missing months, then the annual remainder to any months still missing. This avoids double counting.
    """
    quarter_remainders = _pivot_latest_figures(facts).withColumns(
        {
            quarter: _remainder(quarter, months, _gaps(months))
            for quarter, months in _MONTHS_BY_QUARTER.items()
        }
    )
    unallocated_months = sum(
        F.when(F.isnull(quarter), _gaps(months)).otherwise(0)
        for quarter, months in _MONTHS_BY_QUARTER.items()
    )
    year_share = _remainder(
        "whole_year", (*MONTHS, *QUARTERS), F.col("open_months")
    ) / F.col("open_months")
    allocations = (
        quarter_remainders.withColumn("open_months", unallocated_months)
        .withColumn("year_share", year_share)
        .withColumns(
            {
                name: F.coalesce(
                    F.col(name) / _gaps(_MONTHS_BY_QUARTER[name]), "year_share"
                )
                for name in QUARTERS
            }
        )
    )
    month_structs = (
        F.struct(
            F.lit(n + 1).alias("month"),
            F.col(month).alias("figure"),
            F.col(QUARTERS[n // 3]).alias("share"),
        )
        for n, month in enumerate(MONTHS)
    )
    totals = (
        allocations.select(
            "commodity", "state_ansi", "year", F.inline(F.array(*month_structs))
        )
        .dropna(how="all", subset=["figure", "share"])
        .groupBy("commodity", "state_ansi", "year", "month")
        .agg(
            F.count("*").alias("sites"),
            or_zero(F.sum("figure")).alias("reported"),
            or_zero(F.sum(F.when(F.isnull("figure"), F.col("share")))).alias(
                "estimated"
            ),
        )
    )
    return join_state_names(totals, states).select(
        "commodity", "state", "year", "month", "sites", "reported", "estimated"
    )


def _pivot_latest_figures(facts: DataFrame) -> DataFrame:
    """Pivot to one row per commodity, state code, site and year, with a column for each period's latest figure."""
    valid_facts = facts.filter(F.col("period").isin(*_PERIOD_COLUMNS)).dropna(
        subset=["site_id", "year", "state_ansi"]
    )
    latest_figures = (
        F.max(F.when(F.col("period") == period, F.col("dated")))["figure"].alias(name)
        for period, name in _PERIOD_COLUMNS.items()
    )
    return (
        valid_facts.withColumn("dated", timestamped_figure())
        .groupBy("site_id", "year", "state_ansi", "commodity")
        .agg(*latest_figures)
    )


def _gaps(months: Sequence[str]) -> Column:
    return sum(F.isnull(month).cast("int") for month in months)


def _remainder(
    period: str, subperiods: Sequence[str], missing_month_count: Column
) -> Column:
    """Return a period's figure minus its subperiods, floored at 0. Null if the figure is null or no month is missing."""
    remainder = F.col(period) - sum(map(or_zero, subperiods))
    return F.when(
        F.isnotnull(period) & (missing_month_count > 0), F.greatest(remainder, F.lit(0))
    )
