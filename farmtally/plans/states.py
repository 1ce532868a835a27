"""Jobs that analyse production at state level: shares, trends, patterns and states that need attention.

``source`` is either a data directory or a published ``annual.csv``. The latter avoids rescanning the reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.model import MONTHLY_COMMODITIES
from farmtally.models import attention, comovement, eras
from farmtally.operators import monthly_series, state_trends
from farmtally.sources.tables import Inputs, load_consolidated


def commodities_side_by_side(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the five commodities into columns, with one row per state and year."""
    return state_trends.pivot_by_commodity(load_consolidated(spark, source))


def co_producer_matrix(spark: SparkSession, source: str) -> DataFrame:
    """For each year and commodity pair, compute the output of one in states that also produce the other."""
    return state_trends.co_producer_matrix(load_consolidated(spark, source))


def production_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each commodity by state and decade, with subtotals for both and a grand total."""
    return state_trends.compute_subtotals(load_consolidated(spark, source))


def state_share_and_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each state's national share, rank and rank change per commodity and year."""
    return state_trends.compute_share_and_rank(load_consolidated(spark, source))


def year_over_year_growth(
    spark: SparkSession, source: str, average_years: int = 5
) -> DataFrame:
    """Compute each state's year-over-year change, growth rate and moving average per commodity."""
    return state_trends.compute_yearly_growth(
        load_consolidated(spark, source), average_years
    )


def declining_state_runs(
    spark: SparkSession, source: str, min_years: int = 3
) -> DataFrame:
    """Find states whose production of a commodity declined for at least ``min_years`` consecutive years."""
    return state_trends.find_declining_runs(load_consolidated(spark, source), min_years)


def state_total_anomalies(
    spark: SparkSession, source: str, factor: float = 2, reach: int = 2
) -> DataFrame:
    """Detect outliers in the consolidated totals that the dashboard would otherwise show as real changes."""
    return state_trends.find_outlier_totals(
        load_consolidated(spark, source), factor, reach
    )


def commodity_correlations(
    spark: SparkSession, source: str, min_years: int = 5
) -> DataFrame:
    """Compute pairwise correlations between annual commodity totals within each state."""
    return state_trends.compute_commodity_correlations(
        load_consolidated(spark, source), min_years
    )


def monthly_dairy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each state's monthly dairy series from monthly, quarterly and annual reports without double-counting."""
    inputs = Inputs(spark, data_dir)
    return monthly_series.build_monthly_series(
        inputs.facts(MONTHLY_COMMODITIES), inputs.states()
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly seasonal index for milk and cheese production."""
    inputs = Inputs(spark, data_dir)
    return state_trends.compute_seasonal_index(
        inputs.facts(MONTHLY_COMMODITIES), inputs.states()
    )


def growth_and_decline_eras(
    spark: SparkSession, source: str, min_points: int = 5, era_cost: float = 1.0
) -> DataFrame:
    """Segment the time series for each state and commodity into eras of steady growth or decline."""
    return eras.find_eras(load_consolidated(spark, source), min_points, era_cost)


def comoving_state_groups(
    spark: SparkSession,
    source: str,
    commodity: str = "Honey",
    min_correlation: float = 0.5,
    min_years: int = 10,
) -> DataFrame:
    """Group states with correlated movements in their production of a commodity."""
    annual = load_consolidated(spark, source).filter(F.col("commodity") == commodity)
    return comovement.find_comoving_groups(annual, min_correlation, min_years).drop(
        "commodity"
    )


def attention_suggestions(
    spark: SparkSession, data_dir: str, period_years: int = 5
) -> DataFrame:
    """Rank the states and commodities that may need more attention, with supporting evidence."""
    inputs = Inputs(spark, data_dir)
    return attention.build_suggestions(inputs.facts(), inputs.states(), period_years)
