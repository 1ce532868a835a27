"""Impute annual values that sites withheld or left blank.

In log space, a value is the site's local level plus a state-year effect (``conditions``) that captures factors
such as weather. The two components are fitted alternately. Some published values are held out from the fit and
imputed in the same way to measure accuracy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, checkpoint
from farmtally.functions.quantities import clip, or_zero, safe_divide
from farmtally.models.accuracy import median_errors

# Minimum number of positive values a site needs for a holdout, and the held-out value's 1-based position by year.
HOLD_OUT_FROM, HOLD_OUT_PLACE = 5, 3

# Window radius in rows -> weight. A site's level averages its other years, adding the weights where windows overlap.
WINDOW_WEIGHTS = {1: 100, 3: 50, Window.unboundedFollowing: 1}
# Prior strength, as a number of sites, for shrinking state-year effects toward the national effect.
NATIONAL_PRIOR_SITES = 0.3
# Log-space clipping limits for residuals and deviations from the site median, to guard against data entry errors.
MAX_SURPRISE, MAX_FROM_MEDIAN = 0.7, 1.2

_SITE_KEY = ("site_id", "commodity")


def estimate_missing(
    annual_values: DataFrame, num_partitions: int, num_iterations: int = 2
) -> DataFrame:
    """Return an ``estimate`` for each site-year that has a missing value or is ``held_out``.

    Holdout rows also include the actual ``figure`` and the site's previous positive value as a ``baseline``.
    The input is repartitioned by site into ``num_partitions`` partitions.
    """
    # Caching preserves the partitioning by site, which avoids a shuffle on each iteration.
    site_years = _mark_holdout_rows(
        annual_values.repartition(num_partitions, "site_id")
    ).persist()
    try:
        adjusted = site_years.withColumn("conditions", F.lit(0.0))
        for _ in range(num_iterations):
            adjusted = site_years.join(
                broadcast_if_small(
                    _estimate_state_year_effects(_with_site_level(adjusted))
                ),
                "state_year",
            )
        estimate = F.exp(F.coalesce("level", "usual_level") + F.col("conditions"))
        return checkpoint(
            _with_site_level(adjusted)
            .filter(F.col("held_out") | F.col("figure").isNull())
            .select(
                "commodity",
                "site_id",
                "year",
                "held_out",
                estimate.alias("estimate"),
                "figure",
                "baseline",
            )
        )
    finally:
        site_years.unpersist()


def compute_holdout_errors(estimates: DataFrame) -> DataFrame:
    return median_errors(estimates.filter(F.col("held_out")), "estimate")


def _mark_holdout_rows(annual_values: DataFrame) -> DataFrame:
    """Flag holdout rows and add ``size``, the clipped log value used for fitting, which is null on those rows."""
    site_window = Window.partitionBy(*_SITE_KEY)
    preceding_window = site_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    positive_value = F.when(F.col("figure") > 0, F.col("figure"))
    is_holdout = (
        positive_value.isNotNull()
        & (F.count(positive_value).over(site_window) >= HOLD_OUT_FROM)
        & (F.count(positive_value).over(preceding_window) == HOLD_OUT_PLACE - 1)
    )
    state_ansi = F.coalesce("state_ansi", F.max("state_ansi").over(site_window))
    flagged = annual_values.withColumns(
        {
            "held_out": is_holdout,
            "size": F.when(~is_holdout, F.log(positive_value)),
            "baseline": F.last(positive_value, ignorenulls=True).over(preceding_window),
            "state_year": F.struct("year", state_ansi.alias("state_ansi"), "commodity"),
        }
    )
    median = F.median("size").over(site_window)
    return flagged.withColumn(
        "size", median + clip(F.col("size") - median, MAX_FROM_MEDIAN)
    ).drop("state_ansi")


def _with_site_level(site_years: DataFrame) -> DataFrame:
    """Add ``level``, the weighted mean of the site's other years net of state-year effects; null if it has none."""
    site_window = Window.partitionBy(*_SITE_KEY).orderBy("year")
    frames = [
        (site_window.rowsBetween(-radius, radius), weight)
        for radius, weight in WINDOW_WEIGHTS.items()
    ]

    def leave_one_out_sum(col_name: str) -> Column:
        return sum(
            weight * (F.sum(col_name).over(frame) - F.col(col_name))
            for frame, weight in frames
        )

    terms = {
        "normal": or_zero(F.col("size") - F.col("conditions")),
        "known": F.col("size").isNotNull().cast("int"),
    }
    return site_years.withColumns(terms).withColumn(
        "level", F.try_divide(*map(leave_one_out_sum, terms))
    )


def _estimate_state_year_effects(site_years: DataFrame) -> DataFrame:
    """Estimate state-year effects from site residuals, along with a fallback level for sites that have none."""
    residual = clip(F.col("size") - F.col("level"), MAX_SURPRISE)
    state_year_stats = site_years.groupBy("state_year").agg(
        or_zero(F.sum(residual)).alias("surprise"),
        F.count(residual).alias("sites"),
        F.sum("size").alias("size"),
        F.count("size").alias("figures"),
    )
    commodity_window = Window.partitionBy("state_year.commodity")
    national_window = Window.partitionBy("state_year.commodity", "state_year.year")
    national_effect = F.sum("surprise").over(national_window) / (
        F.sum("sites").over(national_window) + 1
    )
    state_effect = (F.col("surprise") + NATIONAL_PRIOR_SITES * national_effect) / (
        F.col("sites") + NATIONAL_PRIOR_SITES
    )
    return state_year_stats.select(
        "state_year",
        state_effect.alias("conditions"),
        safe_divide(
            F.sum("size").over(commodity_window),
            F.sum("figures").over(commodity_window),
        ).alias("usual_level"),
    )
