"""Jobs that analyse production at site level (individual farms and plants).

Jobs that deduplicate to one value per site and period keep the latest value received, breaking ties by
the largest value.
"""

from pyspark.sql import DataFrame, SparkSession

from farmtally.models.production_index import compute_like_for_like_index
from farmtally.operators import site_months, sites
from farmtally.sources.tables import Inputs


def top_sites_per_state(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top contributing sites for each consolidated total."""
    inputs = Inputs(spark, data_dir)
    return sites.get_top_sites(inputs.facts(), inputs.states(), count)


def site_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure producer concentration per commodity and year."""
    return sites.compute_concentration(
        sites.compute_site_totals(Inputs(spark, data_dir).facts())
    )


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each commodity's year-over-year change into site entries, exits, growth and decline."""
    return sites.decompose_growth(
        sites.compute_site_totals(Inputs(spark, data_dir).facts())
    )


def site_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each commodity's sites keep reporting, treating active sites as right-censored."""
    return sites.estimate_survival(Inputs(spark, data_dir).reports())


def site_trend_lines(
    spark: SparkSession, data_dir: str, min_points: int = 3
) -> DataFrame:
    """Fit a growth trend to each site's annual values and forecast one year ahead."""
    return sites.fit_trend_lines(
        sites.get_latest_yearly_figures(Inputs(spark, data_dir).facts()), min_points
    )


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a long-run production index per commodity, controlling for site openings and closures."""
    return compute_like_for_like_index(
        sites.get_latest_yearly_figures(Inputs(spark, data_dir).facts())
    )


def cheese_to_milk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cheese-to-milk output ratio over matching months at sites that report both."""
    inputs = Inputs(spark, data_dir)
    return site_months.compute_cheese_to_milk_ratio(
        inputs.facts(["Cheese"]), inputs.facts(["Milk"])
    )


def rolling_twelve_month_milk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's rolling 12-month milk total and same-month prior-year value, to control for seasonality."""
    return site_months.compute_rolling_year_totals(
        _load_milk_site_years(spark, data_dir)
    ).drop("commodity")


def milk_figure_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 3, min_figures: int = 6
) -> DataFrame:
    """Detect outliers in monthly milk values within each site-year, such as magnitude errors and spurious zeros."""
    return site_months.detect_anomalies(
        _load_milk_site_years(spark, data_dir), factor, min_figures
    ).drop("commodity")


def interpolate_withheld_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each site's withheld and blank monthly milk values so they are not mistaken for zeros."""
    return site_months.interpolate_missing_months(
        _load_milk_site_years(spark, data_dir)
    ).drop("commodity")


def _load_milk_site_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_months.build_site_years(Inputs(spark, data_dir).facts(["Milk"]))
