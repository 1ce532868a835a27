"""Forecast each site's monthly production for the next year.

In log space, a forecast is the sum of the site's latest level, annual drift and seasonal component. Drift and
monthly effects are unreliable for short histories, so both are regularized: drift is shrunk toward zero, and
the seasonal component toward its best-fitting annual sinusoid.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import clip, median_of, or_zero
from farmtally.models.accuracy import median_errors
from farmtally.operators.site_months import explode_months

# Years of history at which a site's observed drift and seasonality get the same weight as the prior.
DRIFT_PRIOR_YEARS = 4
SHAPE_PRIOR_YEARS = 6
MAX_DRIFT = 0.1
# Values at least this far from the year's level in log space are treated as data entry errors.
OUTLIER_DISTANCE = math.log(3)


def forecast_next_year(site_years: DataFrame, last_year: int) -> DataFrame:
    """Forecast twelve months for each site with a positive monthly value in ``last_year``, ignoring later years."""
    site_window = Window.partitionBy("site_id")
    year, level = F.col("year"), F.col("level")
    positive_values = F.sort_array(F.filter("figures", lambda value: value > 0))
    year_level = F.when(level.isNotNull(), F.struct(year, level))
    first = F.min(year_level).over(site_window)
    last = F.max(year_level).over(site_window)
    active_site_years = (
        site_years.filter(year <= last_year)
        .withColumn("level", F.log(median_of(positive_values)))
        .withColumns({"first": first, "last": last})
        .filter(F.col("last.year") == last_year)
    )

    log_value = F.log("figure")
    inlier_log_value = F.when(F.abs(log_value - level) < OUTLIER_DISTANCE, log_value)
    year_span = last_year - F.col("first.year").cast("double")
    drift = (F.col("last.level") - F.col("first.level")) / (
        year_span + DRIFT_PRIOR_YEARS
    )
    monthly_stats = (
        explode_months(active_site_years)
        .groupBy("site_id", "month")
        .agg(
            F.avg(inlier_log_value - level).alias("own_shape"),
            F.count(inlier_log_value).alias("seen"),
            F.max(F.when(year == last_year, log_value)).alias("last_size"),
            clip(F.max(drift), MAX_DRIFT).alias("drift"),
        )
    )

    raw_seasonality = or_zero("own_shape")
    angle = F.col("month") * (2 * math.pi / 12)
    harmonic_fit = F.avg(raw_seasonality).over(site_window) + sum(
        2 * F.avg(raw_seasonality * basis).over(site_window) * basis
        for basis in (F.cos(angle), F.sin(angle))
    )
    weight = F.col("seen") / (F.col("seen") + SHAPE_PRIOR_YEARS)
    seasonality = F.col("shape")
    latest_level = F.median(F.col("last_size") - seasonality).over(site_window)
    return monthly_stats.withColumn(
        "shape", weight * raw_seasonality + (1 - weight) * harmonic_fit
    ).select(
        "site_id",
        "month",
        F.exp(latest_level + F.col("drift") + seasonality).alias("forecast"),
    )


def forecast_errors(
    forecasts: DataFrame, site_years: DataFrame, last_year: int
) -> DataFrame:
    """Evaluate the forecasts and a naive baseline that repeats ``last_year``, on months positive in both years."""

    def value_for_year(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col("figure")))

    actuals = (
        explode_months(
            site_years.filter(F.col("year").between(last_year, last_year + 1))
        )
        .groupBy("site_id", "month")
        .agg(
            value_for_year(last_year).alias("baseline"),
            value_for_year(last_year + 1).alias("figure"),
        )
        .filter((F.col("baseline") > 0) & (F.col("figure") > 0))
    )
    return median_errors(actuals.join(forecasts, ["site_id", "month"]), "forecast")
