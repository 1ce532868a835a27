"""Streaming jobs that maintain one row per file, report or site-year.

This state grows with the data and never expires, so it is not kept in Spark's state store. The stored table
is the only state: each micro-batch is merged into the affected years.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmtally.functions.quantities import parse_amount
from farmtally.model import REPORT_KEY
from farmtally.operators import coverage, revisions
from farmtally.plans.revisions import (
    INVALID_REVISIONS,
    KEYLESS_REPORTS,
    keep_latest_versions,
)
from farmtally.sources.deliveries import LEDGER, load_deliveries, read_inbox
from farmtally.sources.store import SHARD, Store, Table
from farmtally.streaming.runner import (
    FILES_PER_BATCH,
    StreamInputs,
    create_file_stream_reader,
    run_stream,
)

LATEST_MILK = Table(
    "latest_milk_reports", merge=keep_latest_versions, sliced_by="year", key=REPORT_KEY
)
REVISED_FIGURES = Table(
    "revised_figures", merge=keep_latest_versions, sliced_by="year", key=REPORT_KEY
)
YEAR_COMPLETION = Table(
    "year_completion",
    merge=partial(coverage.year_completion, within=[SHARD]),
    sliced_by="year",
    key=("site_id", "year"),
)


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV files as they are delivered, and return the ledger of per-file load results."""
    deliveries_df = StreamInputs(spark, data_dir, files_per_batch).deliveries()
    store = Store(spark, output_dir)
    run_stream(
        LEDGER.name, deliveries_df, store, partial(load_deliveries, store), every
    )
    return store.read(LEDGER).drop("file_name")


def stream_load_inbox(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV files as they are moved into the per-commodity folders, and return the ledger.

    The file source only detects new paths, so a corrected file must be given a new name.
    """
    deliveries_df = read_inbox(
        spark, inbox_dir, create_file_stream_reader(spark, files_per_batch)
    )
    store = Store(spark, output_dir)
    run_stream("inbox", deliveries_df, store, partial(load_deliveries, store), every)
    return store.read(LEDGER)


def stream_latest_milk_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate milk reports, keeping the latest version. Reports with an incomplete key are quarantined."""
    milk_df = StreamInputs(spark, data_dir, files_per_batch).reports(["Milk"])
    store = Store(spark, output_dir)

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        store.commit(
            upsert={LATEST_MILK: revisions.reports_to_versions(batch_df)},
            append={KEYLESS_REPORTS: revisions.get_keyless_reports(batch_df)},
            progress=progress,
        )

    run_stream(LATEST_MILK.name, milk_df, store, write_batch, every)
    return store.read(LATEST_MILK).select(
        "site_id",
        "year",
        "period",
        "state_ansi",
        "value",
        "received_at",
        "first_received",
    )


def stream_apply_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Apply upserts and deletes, which may arrive out of order, to the revised figures table."""
    revisions_df = StreamInputs(spark, data_dir, files_per_batch).revisions()
    store = Store(spark, output_dir)

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        store.commit(
            upsert={REVISED_FIGURES: revisions.revisions_to_versions(batch_df)},
            append={INVALID_REVISIONS: revisions.get_invalid_revisions(batch_df)},
            progress=progress,
        )

    run_stream(REVISED_FIGURES.name, revisions_df, store, write_batch, every)
    return revisions.drop_withdrawn(store.read(REVISED_FIGURES)).select(
        *REPORT_KEY, "revision_id", "state_ansi", parse_amount("value").alias("amount")
    )


def stream_year_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track which months each milk site has reported per year, and when each year became complete."""
    milk_df = StreamInputs(spark, data_dir, files_per_batch).reports(["Milk"])
    store = Store(spark, output_dir)

    def write_batch(batch_df: DataFrame, progress: dict) -> None:
        completion_df = coverage.year_completion(
            coverage.pivot_monthly_arrivals(batch_df)
        )
        store.commit(upsert={YEAR_COMPLETION: completion_df}, progress=progress)

    run_stream(YEAR_COMPLETION.name, milk_df, store, write_batch, every)
    return store.read(YEAR_COMPLETION).select(
        "site_id", "year", "months_seen", "missing_months", "completed_at"
    )
