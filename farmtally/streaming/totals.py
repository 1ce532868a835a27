"""Streaming aggregations. The group count is small and independent of the site count, so they use the state store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.functions import periods
from farmtally.model import ANNUAL_KEY, MONTHS
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)
from farmtally.plans.questions import CHEESE_THRESHOLD
from farmtally.sources.store import Store, Table
from farmtally.streaming.runner import (
    FILES_PER_BATCH,
    StreamInputs,
    run_stream,
    create_stateful_session,
)

# A monthly report is late if it arrives at least this many calendar months after the month it covers.
LATE_AFTER_MONTHS = 3


def _merge_by_max_report_count(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that keeps the latest running total per key: the one with the highest report count."""

    def merge(versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*versions_df.drop(*keys).columns), "report_count"
        )
        return (
            versions_df.groupBy(*keys)
            .agg(latest_row.alias("newest"))
            .select(*keys, "newest.*")
        )

    return merge


LIVE_ANNUAL = Table("live_annual", merge=_merge_by_max_report_count(*ANNUAL_KEY))
WEEKLY_INTAKE = Table(
    "weekly_intake", merge=_merge_by_max_report_count("commodity", "week_start")
)
CHEESE_ALERTS = Table("cheese_alerts")


def stream_consolidate_annual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the consolidated table from all five commodities' reports, including any late data."""
    inputs = StreamInputs(create_stateful_session(spark), data_dir, files_per_batch)
    store = Store(spark, output_dir)
    annual_totals_df = (
        inputs.facts()
        .filter(counts_toward_annual_total())
        .groupBy("state_ansi", "year", "commodity")
        .agg(
            F.sum("amount").alias("total_production"),
            F.count("*").alias("report_count"),
            F.max("received_at").alias("last_received"),
        )
    )

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        store.commit(
            upsert={LIVE_ANNUAL: join_state_names(batch_df, inputs.states())},
            progress=progress,
        )

    run_stream(
        LIVE_ANNUAL.name, annual_totals_df, store, write_batch, every, stateful=True
    )
    return store.read(LIVE_ANNUAL)


def stream_cheese_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    threshold: int = CHEESE_THRESHOLD,
) -> DataFrame:
    """Maintain an alert for each state and month whose cheese production exceeds ``threshold``.

    An alert is written in the batch where the total first exceeds the threshold, and is removed if a negative
    amount brings the total back to or below it.
    """
    inputs = StreamInputs(create_stateful_session(spark), data_dir, files_per_batch)
    store = Store(spark, output_dir)
    monthly_totals_df = (
        inputs.facts(["Cheese"])
        .filter(F.col("year").isNotNull() & F.col("period").isin(*MONTHS))
        .groupBy("state_ansi", "year", "period")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("report_count"))
    )

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        versions_df = join_state_names(batch_df, inputs.states())
        if store.has(CHEESE_ALERTS):
            versions_df = versions_df.unionByName(store.read(CHEESE_ALERTS))
        latest_df = _merge_by_max_report_count("state", "year", "period")(versions_df)
        store.commit(
            replace={CHEESE_ALERTS: latest_df.filter(F.col("total") > threshold)},
            progress=progress,
        )

    run_stream(
        CHEESE_ALERTS.name, monthly_totals_df, store, write_batch, every, stateful=True
    )
    return store.read(CHEESE_ALERTS)


def stream_intake_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track weekly ingestion metrics per commodity: volume, late reports, missing state codes and unusable values."""
    inputs = StreamInputs(create_stateful_session(spark), data_dir, files_per_batch)
    store = Store(spark, output_dir)
    delay_months = periods.months_late(
        F.col("year"), F.col("period"), F.col("received_at")
    )
    weekly_metrics_df = (
        inputs.facts()
        .groupBy(
            "commodity", periods.week_start(F.col("received_at")).alias("week_start")
        )
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(F.col("state_ansi").isNull()).alias("without_code"),
            (F.count("*") - F.count("figure")).alias("without_figure"),
            F.count_if(delay_months >= LATE_AFTER_MONTHS).alias("late_reports"),
        )
    )

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        store.commit(upsert={WEEKLY_INTAKE: batch_df}, progress=progress)

    run_stream(
        WEEKLY_INTAKE.name, weekly_metrics_df, store, write_batch, every, stateful=True
    )
    return store.read(WEEKLY_INTAKE)
