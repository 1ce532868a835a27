"""Jobs that answer recurring analyst questions, individually or in a single report.

Unless a job states otherwise, all periods and state codes are included, reports are not deduplicated, withheld
values are treated as 0 and blanks are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.operators import questions as ask
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import Inputs

# Default parameters for the recurring questions.
REPORT_YEAR = 2023
PRIOR_YEAR = REPORT_YEAR - 1
COFFEE_YEAR = 2015
CHEESE_PERIOD = "APR"
CHEESE_THRESHOLD = 100_000_000
HONEY_THRESHOLD = 1_000_000
CASE_INSENSITIVE_NAMES = ("keldray",)
EXACT_NAMES = ("FENWALLA", "Fenwalla")

ANSWERS = Table("answers")


def milk_year_total(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's milk total, with and without the annual rows that double-count the monthly values."""
    return ask.get_year_total(_load_aggregates(spark, data_dir, "Milk"), "Milk", year)


def coffee_year_total(
    spark: SparkSession, data_dir: str, year: int = COFFEE_YEAR
) -> DataFrame:
    """Return total coffee production for a year."""
    return ask.get_year_total(
        _load_aggregates(spark, data_dir, "Coffee"), "Coffee", year
    ).select("total")


def honey_year_average(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Return the year and its average reported honey value."""
    return ask.get_year_average(
        _load_aggregates(spark, data_dir, "Honey"), "Honey", year
    )


def find_state(
    spark: SparkSession,
    data_dir: str,
    ignoring_case: Sequence[str] = CASE_INSENSITIVE_NAMES,
    exactly: Sequence[str] = EXACT_NAMES,
) -> DataFrame:
    """Look up state codes by case-insensitive or exact name match. Unmatched names return no row."""
    return ask.find_states(Inputs(spark, data_dir).states(), ignoring_case, exactly)


def yogurt_year_peak(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Return the maximum reported yogurt value for a year."""
    return ask.get_year_max(_load_aggregates(spark, data_dir, "Yogurt"), "Yogurt", year)


def milk_honey_presence(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Return each state's milk and honey production flags for a year."""
    aggregates, states = _load_aggregates_and_states(spark, data_dir, "Milk", "Honey")
    return ask.build_presence_matrix(aggregates, states, ["Milk", "Honey"], year)


def yogurt_in_cheese_states(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Return a year's yogurt total for state codes that also reported cheese that year."""
    return ask.get_co_producer_total(
        _load_aggregates(spark, data_dir, "Yogurt", "Cheese"),
        "Yogurt",
        year,
        "Cheese",
        year,
    )


def yogurt_in_next_year_cheese_states(
    spark: SparkSession, data_dir: str, year: int = PRIOR_YEAR
) -> DataFrame:
    """Return a year's yogurt total for known states that reported cheese the following year, for dairy planning."""
    aggregates, states = _load_aggregates_and_states(
        spark, data_dir, "Yogurt", "Cheese"
    )
    return ask.get_co_producer_total(
        aggregates, "Yogurt", year, "Cheese", year + 1, states
    )


def coffee_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total coffee production for each year with reports."""
    return ask.get_yearly_totals(_load_aggregates(spark, data_dir, "Coffee"), "Coffee")


def coffee_average_in_honey_years(
    spark: SparkSession, data_dir: str, threshold: int = HONEY_THRESHOLD
) -> DataFrame:
    """Return the average reported coffee value across years in which honey exceeded a threshold."""
    aggregates = _load_aggregates(spark, data_dir, "Coffee", "Honey")
    return ask.average_in_qualifying_years(aggregates, "Coffee", "Honey", threshold)


def cheese_states_above_threshold(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = CHEESE_PERIOD,
    threshold: int = CHEESE_THRESHOLD,
) -> DataFrame:
    """Find states whose cheese production in a month exceeded a threshold, for targeted marketing."""
    return ask.find_states_above_threshold(
        *_load_aggregates_and_states(spark, data_dir, "Cheese"),
        "Cheese",
        year,
        period,
        threshold,
    )


def cheese_april_reporting_states(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = CHEESE_PERIOD,
) -> DataFrame:
    """Return a month's cheese total for each state that reported for that month."""
    return ask.get_period_totals(
        *_load_aggregates_and_states(spark, data_dir, "Cheese"), "Cheese", year, period
    )


def cheese_april_zero_filled(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = CHEESE_PERIOD,
) -> DataFrame:
    """Return a month's cheese total per reporting state, with zero for states that never reported cheese."""
    totals = ask.get_period_totals_with_never_reported(
        *_load_aggregates_and_states(spark, data_dir, "Cheese"), "Cheese", year, period
    )
    return totals.withColumnRenamed("total", "cheese_production")


def cheese_april_all_states(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = CHEESE_PERIOD,
) -> DataFrame:
    """Return a month's cheese total for every state, including those with no production."""
    return ask.get_period_totals_for_all_states(
        *_load_aggregates_and_states(spark, data_dir, "Cheese"), "Cheese", year, period
    )


def states_missing_milk(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    only_if_certain: bool = True,
) -> DataFrame:
    """Find states with no milk reports in a year. By default, return no rows if any report lacks a state code."""
    return ask.find_missing_states(
        *_load_aggregates_and_states(spark, data_dir, "Milk"),
        "Milk",
        year,
        only_if_certain,
    )


def answer_all_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    coffee_year: int = COFFEE_YEAR,
    period: str = CHEESE_PERIOD,
) -> DataFrame:
    """Answer all recurring questions from one scan of the tables, and save the answers as one report.

    Each output row has a ``question``, plus ``label``, ``number`` and ``flags``, which are null if not applicable.
    Honey and yogurt are reported annually, so questions involving them use the year before ``year``.
    """
    inputs = Inputs(spark, data_dir)
    states = inputs.states()
    is_in_scope = ~F.col("commodity").isin("Milk", "Yogurt") | F.col("year").isin(
        year - 1, year
    )
    # The aggregate's size is independent of the site count. Coalesce to one partition to avoid shuffles in each query.
    aggregates = checkpoint(
        ask.aggregate_reports(inputs.facts().filter(is_in_scope))
    ).coalesce(1)

    cheese_period_args = (aggregates, states, "Cheese", year, period)
    co_producer_args = (aggregates, "Yogurt", year - 1, "Cheese")
    answers = {
        "milk_year_total": _to_answer_rows(
            ask.get_year_total(aggregates, "Milk", year), number="total"
        ),
        "coffee_year_total": _to_answer_rows(
            ask.get_year_total(aggregates, "Coffee", coffee_year), number="total"
        ),
        "honey_year_average": _to_answer_rows(
            ask.get_year_average(aggregates, "Honey", year - 1), number="average"
        ),
        "find_state": _to_answer_rows(
            ask.find_states(states, CASE_INSENSITIVE_NAMES, EXACT_NAMES),
            "state",
            "state_ansi",
        ),
        "yogurt_year_peak": _to_answer_rows(
            ask.get_year_max(aggregates, "Yogurt", year - 1), number="peak"
        ),
        "milk_honey_presence": _to_answer_rows(
            ask.build_presence_matrix(aggregates, states, ["Milk", "Honey"], year - 1),
            "state",
            flags=F.concat_ws(",", "milk_prod", "honey_prod"),
        ),
        "yogurt_in_cheese_states": _to_answer_rows(
            ask.get_co_producer_total(*co_producer_args, year - 1), number="total"
        ),
        "yogurt_in_next_year_cheese_states": _to_answer_rows(
            ask.get_co_producer_total(*co_producer_args, year, states), number="total"
        ),
        "coffee_yearly_series": _to_answer_rows(
            ask.get_yearly_totals(aggregates, "Coffee"), "year", "production"
        ),
        "coffee_average_in_honey_years": _to_answer_rows(
            ask.average_in_qualifying_years(
                aggregates, "Coffee", "Honey", HONEY_THRESHOLD
            ),
            number="average",
        ),
        "cheese_states_above_threshold": _to_answer_rows(
            ask.find_states_above_threshold(*cheese_period_args, CHEESE_THRESHOLD),
            "state",
        ),
        "cheese_april_reporting_states": _to_answer_rows(
            ask.get_period_totals(*cheese_period_args), "state", "total"
        ),
        "cheese_april_zero_filled": _to_answer_rows(
            ask.get_period_totals_with_never_reported(*cheese_period_args),
            "state",
            "total",
        ),
        "states_missing_milk": _to_answer_rows(
            ask.find_missing_states(aggregates, states, "Milk", year), "state"
        ),
    }
    answer_dfs = (
        df.select(F.lit(question).alias("question"), "*")
        for question, df in answers.items()
    )
    return Store(spark, output_dir).save(
        ANSWERS, reduce(DataFrame.unionByName, answer_dfs).hint("rebalance")
    )


def _load_aggregates(
    spark: SparkSession, data_dir: str, *commodities: str
) -> DataFrame:
    return ask.aggregate_reports(Inputs(spark, data_dir).facts(commodities))


def _load_aggregates_and_states(
    spark: SparkSession, data_dir: str, *commodities: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return ask.aggregate_reports(inputs.facts(commodities)), inputs.states()


def _to_answer_rows(
    result: DataFrame,
    label: str | None = None,
    number: str | None = None,
    flags: Column | None = None,
) -> DataFrame:
    return result.select(
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        (F.col(number) if number else F.lit(None)).cast("double").alias("number"),
        F.lit(flags).cast("string").alias("flags"),
    )
