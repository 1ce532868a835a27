"""Jobs that apply revisions to the reports and track their history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.model import REPORT_KEY
from farmtally.operators import revisions
from farmtally.sources.arrivals import INGESTED_FILES, IncrementalInputs
from farmtally.sources.store import SHARD, Store, Table
from farmtally.sources.tables import REPORT_TABLES, REVISIONS_TABLE, Inputs

keep_latest_versions = partial(revisions.newest_versions, within=[SHARD])

CURRENT_REPORTS = Table(
    "current_reports", merge=keep_latest_versions, sliced_by="year", key=REPORT_KEY
)
KEYLESS_REPORTS = Table("keyless_reports")
INVALID_REVISIONS = Table("invalid_revisions")
HISTORY = Table("revision_history")


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current report per site and period by upserting corrections, additions and withdrawals.

    Each run ingests only new files, reports first and then revisions, and rewrites only the affected years.
    Changes to previously ingested files trigger a full refresh. Reports with incomplete keys and invalid
    revisions are quarantined in separate tables.
    """
    store = Store(spark, output_dir)
    incremental = IncrementalInputs(
        Inputs(spark, data_dir), store, [*REPORT_TABLES, REVISIONS_TABLE]
    )
    if incremental.any_in(REPORT_TABLES):
        reports = incremental.inputs().reports()
        store.commit(
            upsert={CURRENT_REPORTS: revisions.reports_to_versions(reports)},
            append={KEYLESS_REPORTS: revisions.get_keyless_reports(reports)}
            | incremental.taken(REPORT_TABLES),
            emptied=(
                (CURRENT_REPORTS, KEYLESS_REPORTS, INVALID_REVISIONS, INGESTED_FILES)
                if incremental.starts_over
                else ()
            ),
        )
    if incremental.any_in([REVISIONS_TABLE]):
        new_revisions = incremental.inputs().revisions()
        store.commit(
            upsert={CURRENT_REPORTS: revisions.revisions_to_versions(new_revisions)},
            append={INVALID_REVISIONS: revisions.get_invalid_revisions(new_revisions)}
            | incremental.taken([REVISIONS_TABLE]),
        )
    return revisions.drop_withdrawn(store.read(CURRENT_REPORTS)).select(
        *REPORT_KEY, "state_ansi", "value", "revision_id"
    )


def restated_annual(
    spark: SparkSession, data_dir: str, known_at: str | None = None
) -> DataFrame:
    """Compute the change in each consolidated total after deduplicating reports and applying revisions.

    If ``known_at`` is set, e.g. to ``"2020-07-01"``, only records received as of that time are used.
    """
    inputs = Inputs(spark, data_dir)
    as_of_filter = (
        F.col("received_at") <= F.lit(known_at).cast("timestamp_ntz")
        if known_at
        else F.lit(True)
    )
    return revisions.restate_totals(
        inputs.reports().filter(as_of_filter),
        inputs.revisions().filter(as_of_filter),
        inputs.states(),
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each revised report with its validity interval, so past values can be audited."""
    return Store(spark, output_dir).save(
        HISTORY, revisions.build_revision_history(Inputs(spark, data_dir).revisions())
    )
