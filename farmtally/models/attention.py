"""Rule-based suggestions for states and commodities that need attention, with supporting metrics.

A commodity's most recent years are compared with the preceding period of equal length. Each rule that a
state triggers produces a suggestion, and those affecting a larger share of national output rank higher.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero, safe_divide
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)


class Rule(NamedTuple):
    """Triggers when the ``signal`` column reaches ``threshold``. ``advice`` shows that value times ``scale``."""

    signal: str
    threshold: float
    advice: str
    scale: int = 100


RULES = (
    Rule(
        "gone_silent",
        1.0,
        "No reports for the last %.0f year(s): ask whether production has ended.",
        scale=1,
    ),
    Rule(
        "falling_output",
        0.15,
        "Output is down %.0f%% on the period before: look for the cause.",
    ),
    Rule(
        "losing_share",
        0.25,
        "The state lost %.0f%% of its national share: compare it with growing states.",
    ),
    Rule(
        "losing_sites",
        0.2,
        "Reporting sites are down %.0f%%: check for closures and lapsed reporters.",
    ),
    Rule(
        "one_site_dominates",
        0.6,
        "One site makes %.0f%% of the output: plan for its loss.",
    ),
    Rule(
        "unusable_reports",
        0.15,
        "%.0f%% of reports are withheld or blank, so totals run low: follow them up.",
    ),
)


def build_suggestions(
    facts: DataFrame, states: DataFrame, period_years: int = 5
) -> DataFrame:
    """Return one row per state, commodity and triggered rule, ranked by ``priority`` within each commodity.

    ``score`` is the ratio of the measure to its threshold, times the square root of the national share.
    """
    rule_results = F.array(
        *(
            F.struct(
                F.lit(rule.signal).alias("signal"),
                F.col(rule.signal).alias("measure"),
                F.lit(rule.threshold).alias("threshold"),
                F.format_string(rule.advice, or_zero(rule.signal) * rule.scale).alias(
                    "suggestion"
                ),
            )
            for rule in RULES
        )
    )
    score = F.round(F.col("measure") / F.col("threshold") * F.sqrt("national_share"), 6)
    priority = F.row_number().over(
        Window.partitionBy("commodity").orderBy(F.desc("score"), "state", "signal")
    )
    return (
        _compute_measures(_aggregate_state_years(facts, states), period_years)
        .select(
            "commodity",
            "state",
            "through_year",
            "national_share",
            F.inline(rule_results),
        )
        .filter(F.round("measure", 9) >= F.col("threshold"))
        .withColumn("score", score)
        .select(
            *(
                "commodity",
                priority.alias("priority"),
                "state",
                "signal",
                "measure",
                "threshold",
            ),
            *("national_share", "score", "through_year", "suggestion"),
        )
    )


def _aggregate_state_years(facts: DataFrame, states: DataFrame) -> DataFrame:
    site_years = (
        facts.filter(counts_toward_annual_total() & F.col("year").isNotNull())
        .groupBy("site_id", "year", "state_ansi", "commodity")
        .agg(
            F.sum("amount").alias("total"),
            F.count("*").alias("reports"),
            F.count("figure").alias("figures"),
        )
    )
    output = F.when(F.col("total") > 0, F.col("total").cast("double"))
    state_years = site_years.groupBy("commodity", "state_ansi", "year").agg(
        F.sum(output).alias("output"),
        F.max(F.when(F.col("site_id").isNotNull(), output)).alias("largest_site"),
        F.count("site_id").alias("sites"),
        F.sum("reports").alias("reports"),
        F.sum("figures").alias("figures"),
    )
    return join_state_names(state_years, states)


def _compute_measures(state_years: DataFrame, period_years: int) -> DataFrame:
    """Compute each rule's measure and the larger of the two periods' national shares, per state and commodity."""
    commodity_window = Window.partitionBy("commodity")
    years_ago = F.col("through_year").cast("bigint") - F.col("year")

    def current(col_name: str) -> Column:
        return F.when(years_ago < period_years, F.col(col_name))

    def previous(col_name: str) -> Column:
        return F.when(years_ago >= period_years, F.col(col_name))

    def national_share(col_name: str) -> Column:
        return safe_divide(F.col(col_name), F.sum(col_name).over(commodity_window))

    return (
        state_years.withColumn("through_year", F.max("year").over(commodity_window))
        .filter(years_ago < 2 * period_years)
        .groupBy("commodity", "state", "through_year")
        .agg(
            F.avg(current("output")).alias("output_now"),
            F.avg(previous("output")).alias("output_before"),
            F.min(years_ago).cast("double").alias("gone_silent"),
            (1 - safe_divide(F.avg(current("sites")), F.avg(previous("sites")))).alias(
                "losing_sites"
            ),
            safe_divide(F.sum(current("largest_site")), F.sum(current("output"))).alias(
                "one_site_dominates"
            ),
            (
                1 - safe_divide(F.sum(current("figures")), F.sum(current("reports")))
            ).alias("unusable_reports"),
        )
        .withColumns(
            {
                "falling_output": 1
                - safe_divide(F.col("output_now"), F.col("output_before")),
                "losing_share": 1
                - safe_divide(
                    national_share("output_now"), national_share("output_before")
                ),
                "national_share": or_zero(
                    F.greatest(
                        national_share("output_now"), national_share("output_before")
                    )
                ),
            }
        )
    )
