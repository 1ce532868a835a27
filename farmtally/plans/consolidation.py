"""Jobs that produce the consolidated table: one total per state, year and commodity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import checkpoint, resolve_output_dir
from farmtally.operators.consolidation import (
    merge_batch,
    consolidate,
    consolidate_with_source_stats,
    counts_toward_annual_total,
    join_state_names,
    sum_by_batch,
)
from farmtally.operators.facts import union_reports, to_facts
from farmtally.plans.loading import import_csv_tables
from farmtally.sources.arrivals import (
    INGESTED_FILES,
    IncrementalInputs,
    fingerprint_files,
)
from farmtally.sources.csv_tables import (
    read_annual_csv,
    read_state_lookup,
    write_annual_csv,
)
from farmtally.sources.deliveries import FILE_FACTS, load_deliveries, read_inbox
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import IMPORT_COUNT, LOOKUP_TABLE, REPORT_TABLES, Inputs

ANNUAL_CSV = "annual.csv"
ANNUAL = Table("annual")
CHANGE_LOG = Table("annual_changes")
BATCH_SUMS = Table("batch_sums", merge=sum_by_batch)


def consolidate_annual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and consolidate the five commodity tables, and publish the result as ``annual.csv``.

    A table missing a required column is rejected instead of being published with null values.
    """
    inputs = Inputs(spark, data_dir)
    facts = to_facts(union_reports(inputs.whole_tables()))
    return _publish_annual_csv(
        consolidate(facts, inputs.states()), resolve_output_dir(spark, output_dir)
    )


def files_to_annual_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files and publish the consolidated totals as ``annual.csv``.

    The job is idempotent: rerun it with the same output directory to resume without double-counting files.
    """
    inputs = Inputs(spark, data_dir)
    return _load_and_publish(
        inputs.deliveries(), inputs.states(), Store(spark, output_dir)
    )


def inbox_to_annual_csv(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Go from a folder with ``state_lookup.csv`` and a folder of CSV files per commodity to ``annual.csv``."""
    states = read_state_lookup(spark, f"{inbox_dir}/{LOOKUP_TABLE}.csv")
    return _load_and_publish(
        read_inbox(spark, inbox_dir), states, Store(spark, output_dir)
    )


def import_and_consolidate(
    spark: SparkSession, csv_dir: str, data_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Import the tables found in ``csv_dir`` and consolidate all commodities imported so far.

    Each total includes the import number and its report and site counts. The state lookup must be present in this
    or an earlier import. Commodities that are still missing are logged; ``absent_commodities`` lists them.
    """
    facts = to_facts(import_csv_tables(spark, csv_dir, data_dir, line_breaks))
    inputs = Inputs(spark, data_dir)
    import_no = F.lit(inputs.imports.progress(IMPORT_COUNT)).alias("import_no")
    return consolidate_with_source_stats(facts, inputs.states()).select(import_no, "*")


def refresh_annual_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2022-01-01", "2023-01-01", "2024-01-01"),
) -> DataFrame:
    """Merge reports from new files into the stored consolidated table and return its change log.

    The cutoffs split reports into batches by ``received_at``. New files are read once and aggregated into stored
    per-batch sums; ingested files are not reread. Batches are then replayed in order from the earliest one with
    new reports, so the table and log always match a full recomputation, even with late-arriving data. Changes to
    previously ingested files or to the cutoffs trigger a full refresh.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    arrivals = IncrementalInputs(
        inputs,
        store,
        REPORT_TABLES,
        start_over=store.progress("cutoffs") != list(cutoffs),
    )
    if arrivals.any_in(REPORT_TABLES):
        _ingest_arrivals(store, arrivals, cutoffs)
    if store.progress("lookup") != (
        lookup_fingerprint := fingerprint_files(spark, [inputs.path_of(LOOKUP_TABLE)])
    ):
        # The sums are keyed by state code, so a lookup change only requires replaying the batches.
        store.commit(progress={"lookup": lookup_fingerprint, "batch_no": -1})
    for batch_no in range(len(cutoffs) + 1):
        apply_batch(store, batch_no, inputs.states())
    return store.read(CHANGE_LOG)


def apply_batch(store: Store, batch_no: int, states: DataFrame) -> None:
    """Merge a batch's stored sums into the consolidated table and log the changes. No-op if already applied."""
    if batch_no <= store.progress("batch_no"):
        return
    # When late reports cause an earlier batch to be replayed, the table retains the later batches already applied.
    batch_col = F.col("batch_no")
    max_batch_no = max(batch_no, store.progress("furthest_batch_no"))
    sums = join_state_names(store.read(BATCH_SUMS), states).withColumnRenamed(
        "amount", "total_production"
    )
    batch = sums.filter(batch_col == batch_no)
    annual = merge_batch(
        sums.filter((batch_col != batch_no) & (batch_col <= max_batch_no)), batch
    ).drop("change_kind")
    changes = merge_batch(sums.filter(batch_col < batch_no), batch).dropna(
        subset=["change_kind"]
    )
    log = changes.select(F.lit(batch_no).alias("batch_no"), "*")
    if store.has(CHANGE_LOG):
        log = log.unionByName(store.read(CHANGE_LOG).filter(batch_col < batch_no))
    store.commit(
        {ANNUAL: annual, CHANGE_LOG: log},
        progress={"batch_no": batch_no, "furthest_batch_no": max_batch_no},
    )


def _ingest_arrivals(
    store: Store, arrivals: IncrementalInputs, cutoffs: Sequence[str]
) -> None:
    cutoff_flags = (
        (F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")).cast("int")
        for cutoff in cutoffs
    )
    eligible = arrivals.inputs().facts().filter(counts_toward_annual_total())
    sums = checkpoint(
        sum_by_batch(eligible.withColumn("batch_no", sum(cutoff_flags, F.lit(0))))
    )
    if arrivals.starts_over:
        progress = {"cutoffs": list(cutoffs), "batch_no": -1, "furthest_batch_no": -1}
    else:
        (last_unaffected_batch,) = sums.agg(
            F.least(F.min("batch_no") - 1, F.lit(store.progress("batch_no")))
        ).first()
        progress = {"batch_no": last_unaffected_batch}
    store.commit(
        upsert={BATCH_SUMS: sums},
        append=arrivals.taken(REPORT_TABLES),
        progress=progress,
        emptied=(BATCH_SUMS, INGESTED_FILES) if arrivals.starts_over else (),
    )


def _load_and_publish(
    deliveries: DataFrame, states: DataFrame, store: Store
) -> DataFrame:
    load_deliveries(store, deliveries)
    return _publish_annual_csv(
        consolidate(store.read(FILE_FACTS), states), store.folder.path
    )


def _publish_annual_csv(annual: DataFrame, output_dir: str) -> DataFrame:
    path = f"{output_dir}/{ANNUAL_CSV}"
    write_annual_csv(annual, path)
    return read_annual_csv(annual.sparkSession, path)
