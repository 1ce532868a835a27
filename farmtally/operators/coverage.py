"""Reporting coverage checks: missing states per year and missing months per site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.functions import periods
from farmtally.functions.quantities import or_zero, safe_divide
from farmtally.model import COMMODITIES, MONTHS


def find_missing_states_by_year(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Return the states with no report for each commodity and year, with the latest prior year they reported.

    ``uncertain`` flags years that have a report with a null state code, which could belong to a missing state.
    """
    reported_keys = checkpoint(
        reports.select("commodity", "year", "state_ansi")
        .dropna(subset=["year"])
        .distinct()
    )
    commodity_years = reported_keys.groupBy("commodity").agg(
        F.collect_set("year").alias("years"),
        F.collect_set(F.when(F.col("state_ansi").isNull(), F.col("year"))).alias(
            "uncertain_years"
        ),
    )
    state_years = reported_keys.groupBy("commodity", "state_ansi").agg(
        F.collect_list("year").alias("reported")
    )
    return (
        states.withColumn("commodity", F.explode(F.lit(list(COMMODITIES))))
        .join(commodity_years, "commodity")
        .join(state_years, ["commodity", "state_ansi"], "left")
        .withColumn(
            "year", F.explode(F.coalesce(F.array_except("years", "reported"), "years"))
        )
        .select(
            "commodity",
            "year",
            "state",
            F.array_max(F.filter("reported", lambda year: year < F.col("year"))).alias(
                "last_reported"
            ),
            F.array_contains("uncertain_years", F.col("year")).alias("uncertain"),
        )
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Return each run of consecutive missing months between two reported months, per site and commodity.

    Each site year is first aggregated to a month bitmask, so the window holds only one row per year.
    """
    year = F.col("year")
    month_mask = F.col("months")
    month = F.col("month")
    site_years = (
        reports.dropna(subset=["site_id", "year"])
        .groupBy("site_id", "year", "commodity")
        .agg(
            F.bit_or(periods.month_bit(periods.month_number(F.col("period")))).alias(
                "months"
            )
        )
        .dropna(subset=["months"])
    )
    site_window = Window.partitionBy("site_id", "commodity").orderBy("year")
    prev_reported_month = periods.last_month(
        month_mask.bitwiseAND(periods.month_bit(month) - 1)
    )
    is_run_start = periods.has_month(
        month_mask.bitwiseAND(F.bitwise_not(F.shiftleft(month_mask, 1))), month
    )
    return (
        site_years.withColumn(
            "before_year",
            F.lag(periods.month_index(year, periods.last_month(month_mask))).over(
                site_window
            ),
        )
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .filter(is_run_start)
        .withColumn(
            "start",
            F.coalesce(periods.month_index(year, prev_reported_month), "before_year")
            + 1,
        )
        .select(
            "commodity",
            "site_id",
            periods.year_of(F.col("start")).alias("from_year"),
            periods.month_of(F.col("start")).alias("from_month"),
            (periods.month_index(year, month) - F.col("start")).alias("months_missing"),
        )
        .filter(F.col("months_missing") > 0)
    )


def compute_reporting_lag(facts: DataFrame, horizon: int = 12) -> DataFrame:
    """Aggregate each year's monthly reports by lag (``months_after``), with the cumulative share of the total.

    The lag is clamped to the range 0 to ``horizon``, so early reports count as 0.
    """
    lag_months = periods.months_late(
        F.col("year"), F.col("period"), F.col("received_at")
    )
    months_after = F.least(F.greatest(lag_months, F.lit(0)), F.lit(horizon)).cast("int")
    totals_by_lag = (
        facts.filter(F.col("year").isNotNull() & F.col("period").isin(*MONTHS))
        .groupBy("commodity", "year", months_after.alias("months_after"))
        .agg(F.count("*").alias("reports"), or_zero(F.sum("amount")).alias("total"))
    )
    year_window = Window.partitionBy("commodity", "year")
    running_total = F.sum("total").over(year_window.orderBy("months_after"))
    return totals_by_lag.withColumn(
        "share_known", safe_divide(running_total, F.sum("total").over(year_window))
    )


def pivot_monthly_arrivals(reports: DataFrame) -> DataFrame:
    """Pivot ``received_at`` into month columns, keeping one row per monthly report with a non-null site and year."""
    month = periods.month_number(F.col("period"))
    monthly_reports = reports.withColumn("month", month).dropna(
        subset=["site_id", "year", "month"]
    )
    arrival_cols = (
        F.when(F.col("month") == n, F.col("received_at")).alias(label)
        for n, label in enumerate(MONTHS, 1)
    )
    return monthly_reports.select("site_id", "year", *arrival_cols)


def year_completion(arrivals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the first arrival per month, the missing months and the completion time for each site and year.

    The result can be re-aggregated with new arrivals. ``within`` lists extra grouping columns, which avoids
    a shuffle if the input is already partitioned by them.
    """
    first_arrivals = arrivals.groupBy("site_id", "year", *within).agg(
        *(F.min(label).alias(label) for label in MONTHS)
    )
    months_seen = sum(F.col(label).isNotNull().cast("int") for label in MONTHS)
    return first_arrivals.withColumns(
        {
            "months_seen": months_seen,
            "missing_months": F.concat_ws(
                ",", *(F.when(F.col(label).isNull(), label) for label in MONTHS)
            ),
            "completed_at": F.when(months_seen == len(MONTHS), F.greatest(*MONTHS)),
        }
    )
