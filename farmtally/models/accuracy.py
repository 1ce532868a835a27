"""Model evaluation metrics. Both are computed from small aggregates to avoid a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero, safe_divide

RISK_DECIMALS = 5


def median_errors(predictions: DataFrame, prediction_col: str) -> DataFrame:
    """Return one row with the median relative errors of the prediction and ``baseline`` against ``figure``."""

    def median_relative_error(col_name: str) -> Column:
        return F.percentile_approx(F.abs(F.col(col_name) / F.col("figure") - 1), 0.5)

    return predictions.agg(
        F.count("*").alias("cases"),
        median_relative_error(prediction_col).alias("model_error"),
        median_relative_error("baseline").alias("baseline_error"),
    )


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with the ROC AUC. Scores equal to five decimal places are ties and get half credit."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_bins = predictions.groupBy(
        F.round(score_col, RISK_DECIMALS).alias("step")
    ).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return score_bins.withColumn("outranked", negatives_below).agg(
        or_zero(F.sum(positives)).alias("positives"),
        or_zero(F.sum(negatives)).alias("negatives"),
        safe_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "area_under_curve"
        ),
    )
