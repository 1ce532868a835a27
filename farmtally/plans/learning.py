"""Jobs that train models on site histories and store the results with their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import checkpoint, get_task_count
from farmtally.models import dropout, forecast, seasonal_clusters, withheld
from farmtally.models.accuracy import area_under_curve
from farmtally.operators.site_months import build_site_years
from farmtally.operators.sites import get_latest_yearly_figures
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import Inputs

CLUSTER_PROFILES = Table("cluster_profiles")
FORECASTS = Table("forecasts")
FORECAST_ERRORS = Table("forecast_errors")
ESTIMATES = Table("estimates")
ESTIMATE_ERRORS = Table("estimate_errors")
DROPOUT_WEIGHTS = Table("dropout_weights")
DROPOUT_ACCURACY = Table("dropout_accuracy")


def seasonal_site_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster milk sites by seasonal production profile, and store each cluster's mean profile."""
    profiles = seasonal_clusters.build_seasonal_profiles(
        build_site_years(Inputs(spark, data_dir).facts(["Milk"]))
    )
    clustered = seasonal_clusters.cluster_profiles(profiles, clusters, seed=seed)
    Store(spark, output_dir).commit(
        replace={CLUSTER_PROFILES: seasonal_clusters.summarize_clusters(clustered)}
    )
    return clustered.select("site_id", "complete_years", "cluster")


def forecast_monthly_milk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = 2022,
) -> DataFrame:
    """Forecast each active site's monthly milk production for the year after ``last_year``.

    Stores the forecasts, plus errors against the available actuals for the model and a seasonal naive baseline.
    """
    site_years = build_site_years(Inputs(spark, data_dir).facts(["Milk"]))
    store = Store(spark, output_dir)
    forecasts = checkpoint(forecast.forecast_next_year(site_years, last_year))
    errors = forecast.forecast_errors(forecasts, site_years, last_year)
    store.commit(replace={FORECASTS: forecasts, FORECAST_ERRORS: errors})
    return store.read(FORECASTS)


def estimate_withheld_honey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute withheld and missing honey figures, which otherwise bias totals and averages downward.

    The estimates are stored separately from the published figures, along with their error on a holdout set.
    """
    honey_facts = Inputs(spark, data_dir).facts(["Honey"])
    store = Store(spark, output_dir)
    estimates = withheld.estimate_missing(
        get_latest_yearly_figures(honey_facts), get_task_count(honey_facts)
    )
    store.commit(
        replace={
            ESTIMATES: estimates.select("site_id", "year", "held_out", "estimate"),
            ESTIMATE_ERRORS: withheld.compute_holdout_errors(estimates),
        }
    )
    return store.read(ESTIMATES)


def site_dropout_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_through: int = 2017,
    score_through: int = 2022,
) -> DataFrame:
    """Train a dropout model for milk sites, and return risk scores with actual outcomes for later years.

    Stores the model's ROC AUC, and its weights for use by ``score_dropout_risk``.
    """
    features = checkpoint(
        dropout.build_site_features(Inputs(spark, data_dir).facts(["Milk"]))
    )
    weights = dropout.fit_weights(features.filter(F.col("year") <= learn_through))
    scored = features.filter(
        F.col("year").between(learn_through + 1, score_through)
    ).select("site_id", "year", dropout.risk(weights).alias("risk"), "dropped_out")
    weights_df = spark.range(0, 1, 1, 1).select(
        *(F.lit(weight).alias(name) for name, weight in weights.items())
    )
    auc = area_under_curve(scored, "risk", "dropped_out")
    Store(spark, output_dir).commit(
        replace={DROPOUT_WEIGHTS: weights_df, DROPOUT_ACCURACY: auc}
    )
    return scored


def score_dropout_risk(
    spark: SparkSession, data_dir: str, model_dir: str, year: int
) -> DataFrame:
    """Score a year's milk sites with the model that ``site_dropout_risk`` stored in ``model_dir``."""
    weights = Store(spark, model_dir).read(DROPOUT_WEIGHTS).first().asDict()
    features = dropout.build_site_features(
        Inputs(spark, data_dir).facts(["Milk"])
    ).filter(F.col("year") == year)
    return features.select("site_id", "year", dropout.risk(weights).alias("risk"))
