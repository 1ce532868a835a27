"""Predict which sites will not report next year.

The model is a logistic regression on features for declining output, reporting that stops before year end,
and reports with missing values. Each year's features use only data from that year or earlier.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.functions import periods
from farmtally.functions.quantities import clip, median_of, or_zero
from farmtally.model import MONTHS, WHOLE_YEAR

FEATURES = (
    "change",
    "steep_fall",
    "earlier_change",
    "is_new",
    "fell_silent",
    "silent_months",
    "without_figure",
)
INTERCEPT = "intercept"

# Steep-decline threshold and clipping limit for year-over-year log changes.
STEEP_FALL, MAX_CHANGE = 0.1, 0.4


def build_site_features(facts: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` and the ``dropped_out`` label for each site and year with at least one report."""
    period, value = F.col("period"), F.col("figure")
    slots = (*MONTHS, WHOLE_YEAR)
    site_years = (
        facts.filter(F.col("site_id").isNotNull() & F.col("year").isNotNull())
        .withColumn("slot", F.array_position(F.lit(list(slots)), period))
        .groupBy("site_id", "year")
        .agg(
            # Quarters and any other period labels map to slot 0.
            F.array(
                *(
                    F.max(F.when(F.col("slot") == n, value))
                    for n in range(len(slots) + 1)
                )
            ).alias("figures"),
            periods.last_month(
                F.bit_or(periods.month_bit(periods.month_number(period)))
            ).alias("last_month"),
            (1 - F.count(value) / F.count("*")).alias("without_figure"),
        )
    )

    site_window = Window.partitionBy("site_id").orderBy("year")
    # Compare matching periods so that seasonality and missing months do not affect the change.
    log_changes = F.zip_with(
        "figures",
        "figures_before",
        lambda current, previous: F.log(current) - F.log(previous),
    )
    trailing_missing_months = or_zero(12 - F.col("last_month"))
    feature_exprs = {
        "change": or_zero("change"),
        "steep_fall": F.least(or_zero("change") + STEEP_FALL, F.lit(0.0)),
        "earlier_change": or_zero(F.lag("change").over(site_window)),
        "is_new": F.col("figures_before").isNull(),
        "fell_silent": trailing_missing_months > 0,
        "silent_months": trailing_missing_months,
        "without_figure": F.col("without_figure"),
    }
    reports_next_year = (F.lead("year").over(site_window) - 1).eqNullSafe(F.col("year"))
    return (
        site_years.withColumn("figures_before", F.lag("figures").over(site_window))
        .withColumn("changes", F.sort_array(F.array_compact(log_changes)))
        .withColumn("change", clip(median_of(F.col("changes")), MAX_CHANGE))
        .select(
            "site_id",
            "year",
            *(feature_exprs[name].cast("double").alias(name) for name in FEATURES),
            (~reports_next_year).alias("dropped_out"),
        )
    )


def fit_weights(site_features: DataFrame) -> dict[str, float]:
    """Fit the model on site-years with known outcomes and return the intercept and feature weights."""
    labeled = checkpoint(
        site_features.select(
            *FEATURES, F.col("dropped_out").cast("double").alias("label")
        )
    )
    # Add one all-zero example per class to keep the fit finite when the data is empty or has only one class.
    prior = site_features.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0) for _ in FEATURES), "id"
    )
    training = labeled.union(prior).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    model = LogisticRegression(family="binomial", regParam=0.01).fit(training)
    # Round off floating-point noise from task summation order so that identical inputs give identical scores.
    weights = zip((INTERCEPT, *FEATURES), (model.intercept, *model.coefficients))
    return {name: round(float(weight), 6) for name, weight in weights}


def risk(weights: Mapping[str, float]) -> Column:
    """Return the dropout probability, computed from the ``FEATURES`` columns."""
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights[INTERCEPT])
    )
    return 1 / (1 + F.exp(-log_odds))
