"""Aggregate facts into one total per state, year and commodity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.model import ANNUAL_COLUMNS, ANNUAL_KEY, MONTHLY_COMMODITIES, WHOLE_YEAR


def counts_toward_annual_total() -> Column:
    """Return a predicate matching the reports to include in annual totals.

    For monthly commodities, whole-year rows are excluded to avoid double counting, as are rows with a null
    period, which might be whole-year rows. All periods are included for other commodities.
    """
    return ~F.col("commodity").isin(*MONTHLY_COMMODITIES) | (
        F.col("period") != WHOLE_YEAR
    )


def join_state_names(df: DataFrame, states: DataFrame) -> DataFrame:
    """Replace ``state_ansi`` with the state name, dropping rows with null or unknown codes.

    Call this after aggregating by state code to avoid join skew: each state then has only a few rows.
    """
    return df.join(states, "state_ansi").drop("state_ansi")


def consolidate(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Build the consolidated table. Duplicate reports are included; a total is null only if all its amounts are."""
    totals = (
        facts.filter(counts_toward_annual_total())
        .groupBy("state_ansi", "year", "commodity")
        .agg(F.sum("amount").alias("total_production"))
    )
    return join_state_names(totals, states).select(*ANNUAL_COLUMNS)


def consolidate_with_source_stats(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Build the consolidated table with each total's report count, distinct site count and latest arrival time."""
    totals = (
        facts.filter(counts_toward_annual_total())
        .groupBy("state_ansi", "year", "commodity")
        .agg(
            F.sum("amount").alias("total_production"),
            F.count("*").alias("report_count"),
            F.count_distinct("site_id").alias("sites"),
            F.max("received_at").alias("last_received"),
        )
    )
    return join_state_names(totals, states).select(
        *ANNUAL_COLUMNS, "report_count", "sites", "last_received"
    )


def sum_by_batch(amounts: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``batch_no``, state code, year and commodity. The result can be re-aggregated with new facts."""
    return amounts.groupBy("batch_no", "state_ansi", "year", "commodity").agg(
        F.sum("amount").alias("amount")
    )


def merge_batch(annual: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a consolidated batch into the consolidated table, adding to existing totals.

    ``change_kind`` is ``insert`` or ``update`` for keys in the batch, and null otherwise.
    """
    combined = annual.select(
        *ANNUAL_COLUMNS, F.lit(False).alias("in_batch")
    ).unionByName(batch.select(*ANNUAL_COLUMNS, F.lit(True).alias("in_batch")))
    return combined.groupBy(*ANNUAL_KEY).agg(
        F.sum("total_production").alias("total_production"),
        F.when(F.bool_and("in_batch"), "insert")
        .when(F.bool_or("in_batch"), "update")
        .alias("change_kind"),
    )
