"""Analytical queries, parameterized by commodity, year, period and threshold.

Queries run on ``tallies``: facts pre-aggregated by commodity, year, period and state code. When it is lazy,
filters are pushed down to the scan and unused measures are pruned. When it is checkpointed, one scan serves
many queries. Either way, joins run after aggregation, so a state with many reports can't cause join skew.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero, safe_divide
from farmtally.functions.text import fold_case
from farmtally.model import WHOLE_YEAR


def aggregate_reports(facts: DataFrame) -> DataFrame:
    """Aggregate facts into counts of ``reports`` and non-null ``amounts``, a sum (``total``) and a max (``peak``)."""
    return facts.groupBy("commodity", "year", "period", "state_ansi").agg(
        F.count("*").alias("reports"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("peak"),
    )


def get_year_total(tallies: DataFrame, commodity: str, year: int) -> DataFrame:
    """Return one row with the year's ``total`` over all periods and its total excluding annual rows.

    For a monthly commodity, ``total`` double-counts output reported both monthly and annually.
    """
    return _of(tallies, commodity, year).agg(
        F.sum("total").alias("total"),
        F.sum(F.when(F.col("period") != WHOLE_YEAR, F.col("total"))).alias(
            "total_without_annual"
        ),
    )


def get_year_average(tallies: DataFrame, commodity: str, year: int) -> DataFrame:
    """Return one row with the mean report amount and the year. Both are null if the year has no reports."""
    return _of(tallies, commodity, year).agg(
        _mean_report_amount().alias("average"), F.max("year").alias("year")
    )


def get_year_max(tallies: DataFrame, commodity: str, year: int) -> DataFrame:
    """Return the year's maximum report amount, or no rows if the year has no reports."""
    return (
        _of(tallies, commodity, year)
        .groupBy("year")
        .agg(F.max("peak").alias("peak"))
        .select("peak", "year")
    )


def get_yearly_totals(tallies: DataFrame, commodity: str) -> DataFrame:
    """Return a commodity's total for every year that has reports."""
    yearly_totals = (
        _of(tallies, commodity).groupBy("year").agg(F.sum("total").alias("production"))
    )
    return yearly_totals.select("production", "year")


def average_in_qualifying_years(
    tallies: DataFrame, commodity: str, other_commodity: str, threshold: int
) -> DataFrame:
    """Return one row with the mean report amount over years when the other commodity's total exceeds the threshold."""
    years = get_yearly_totals(tallies, other_commodity).filter(
        F.col("production") > threshold
    )
    return (
        _of(tallies, commodity)
        .join(years, "year", "left_semi")
        .agg(_mean_report_amount().alias("average"))
    )


def find_states(
    states: DataFrame, case_insensitive: Sequence[str] = (), exact: Sequence[str] = ()
) -> DataFrame:
    """Look up states by full name, returning each match with its search term (``asked``) and ``ignore_case`` flag."""
    names = F.lit([*case_insensitive, *exact]).cast("array<string>")
    search_term = F.col("asked")
    state_name = F.col("state")
    return (
        states.select(
            F.posexplode(names).alias("place", "asked"), "state", "state_ansi"
        )
        .select(
            search_term,
            (F.col("place") < len(case_insensitive)).alias("ignore_case"),
            "state",
            "state_ansi",
        )
        .filter(
            (state_name == search_term)
            | (F.col("ignore_case") & (fold_case(state_name) == fold_case(search_term)))
        )
    )


@contextmanager
def temporary_view(rows: DataFrame, name: str) -> Iterator[str]:
    """Register ``rows`` as a temporary view and drop it on exit. Raises if the name is already in use."""
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


@contextmanager
def state_count_views(
    tallies: DataFrame, commodities: Sequence[str], year: int
) -> Iterator[dict[str, str]]:
    """Register a temporary view of non-blank report counts per state for each commodity, and yield the view names.

    The names are unique to avoid collisions between jobs that share a session.
    """
    with ExitStack() as stack:
        view_names = {}
        for commodity in commodities:
            grouped = _of(tallies, commodity, year).groupBy("state_ansi", "year")
            name = f"{commodity.lower()}_counts_{uuid.uuid4().hex[:8]}"
            view = temporary_view(grouped.agg(F.sum("amounts").alias("entries")), name)
            view_names[commodity] = stack.enter_context(view)
        yield view_names


def build_presence_matrix(
    tallies: DataFrame, states: DataFrame, commodities: Sequence[str], year: int
) -> DataFrame:
    """Flag whether each state reported each commodity (YES or NO). Zeros and withheld values count; blanks don't."""
    flag_columns = {commodity: f"{commodity.lower()}_prod" for commodity in commodities}
    matrix = states
    with state_count_views(tallies, commodities, year) as view_names:
        for commodity, view_name in view_names.items():
            matrix = (
                matrix.join(states.sparkSession.table(view_name), "state_ansi", "left")
                .withColumn(
                    flag_columns[commodity],
                    F.when(F.col("entries") > 0, "YES").otherwise("NO"),
                )
                .drop("entries", "year")
            )
        return matrix.select(*flag_columns.values(), "state", "state_ansi")


def get_co_producer_total(
    tallies: DataFrame,
    commodity: str,
    year: int,
    other_commodity: str,
    other_year: int,
    states: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the year's total over state codes that reported ``other_commodity`` in ``other_year``.

    If ``states`` is provided, only codes in that lookup are included.
    """
    matched = _of(tallies, commodity, year).join(
        _of(tallies, other_commodity, other_year), "state_ansi", "left_semi"
    )
    if states is not None:
        matched = matched.join(states, "state_ansi", "left_semi")
    return matched.agg(F.sum("total").alias("total"))


def get_period_totals(
    tallies: DataFrame, states: DataFrame, commodity: str, year: int, period: str
) -> DataFrame:
    """Return the period's total for each state that reported it."""
    return (
        _get_period_sums(tallies, commodity, year, period)
        .join(states, "state_ansi")
        .select("state", "total")
    )


def get_period_totals_for_all_states(
    tallies: DataFrame, states: DataFrame, commodity: str, year: int, period: str
) -> DataFrame:
    """Return the period's report count and total for every state, filling missing values with 0."""
    return states.join(
        _get_period_sums(tallies, commodity, year, period), "state_ansi", "left"
    ).select(
        "state",
        or_zero("report_count").alias("report_count"),
        or_zero("total").alias("total"),
    )


def get_period_totals_with_never_reported(
    tallies: DataFrame, states: DataFrame, commodity: str, year: int, period: str
) -> DataFrame:
    """Return the period's total for each state that reported it, and 0 for states that never reported the commodity.

    Reports with a null year are included. States that only reported other periods are excluded.
    """
    is_counted = ((F.col("year") == year) & (F.col("period") == period)) | F.col(
        "year"
    ).isNull()
    state_totals = (
        _of(tallies, commodity)
        .groupBy("state_ansi")
        .agg(
            F.count_if(is_counted).alias("counted"),
            F.sum(F.when(is_counted, F.col("total"))).alias("total"),
        )
    )
    return (
        states.join(state_totals, "state_ansi", "left")
        .filter((F.col("counted") > 0) | F.col("counted").isNull())
        .select("state", or_zero("total").alias("total"))
    )


def find_states_above_threshold(
    tallies: DataFrame,
    states: DataFrame,
    commodity: str,
    year: int,
    period: str,
    threshold: int,
) -> DataFrame:
    """Return the states whose total for the period is strictly above the threshold."""
    totals = get_period_totals(tallies, states, commodity, year, period)
    return totals.filter(F.col("total") > threshold).select("state")


def find_missing_states(
    tallies: DataFrame,
    states: DataFrame,
    commodity: str,
    year: int,
    only_if_certain: bool = True,
) -> DataFrame:
    """Return the states with no reports for the commodity and year.

    A report with a null state code could belong to any state, so by default the result is empty if one exists.
    """
    reported = _of(tallies, commodity, year)
    missing = states.join(reported, "state_ansi", "left_anti").select("state")
    if only_if_certain:
        missing = missing.filter(
            ~reported.filter(F.col("state_ansi").isNull()).exists()
        )
    return missing


def _of(tallies: DataFrame, commodity: str, year: int | None = None) -> DataFrame:
    filtered = tallies.filter(F.col("commodity") == commodity)
    return filtered if year is None else filtered.filter(F.col("year") == year)


def _get_period_sums(
    tallies: DataFrame, commodity: str, year: int, period: str
) -> DataFrame:
    filtered = _of(tallies, commodity, year).filter(F.col("period") == period)
    return filtered.select(
        "state_ansi", F.col("reports").alias("report_count"), "total"
    )


def _mean_report_amount() -> Column:
    return safe_divide(
        F.sum(F.col("total").cast("decimal(38,0)")).cast("double"), F.sum("amounts")
    )
