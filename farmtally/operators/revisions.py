"""Report versioning: resolve the current version and track each version's validity interval.

Reports and revisions are mapped to a common *version* schema, and a single rule selects the latest per key.
The rule is order-independent and idempotent, so batch merges and streaming jobs share it.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.functions.quantities import parse_amount, or_zero
from farmtally.model import ANNUAL_KEY, COMMODITIES, REPORT_KEY
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)
from farmtally.operators.ordering import with_lag_and_lead

UPSERT, DELETE = "UPSERT", "DELETE"

# Compared in this order, with nulls lowest: any revision overrides any report, the latest revision wins,
# and among reports the most recently received wins.
_PRECEDENCE_COLUMNS = (
    "revised_at",
    "revision_id",
    "received_at",
    "value",
    "state_ansi",
    "withdrawn",
)


def get_keyless_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a null key column, which can't be matched to their other versions."""
    return reports.filter(~_has_full_key())


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that fail validation, each with its first rejection ``reason``."""
    return revisions.filter(_rejection_reason().isNotNull()).withColumn(
        "reason", _rejection_reason()
    )


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.filter(_has_full_key() & _rejection_reason().isNull())


def reports_to_versions(reports: DataFrame) -> DataFrame:
    """Convert reports with a complete key to the version schema."""
    return reports.filter(_has_full_key()).select(
        *REPORT_KEY,
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
        "received_at",
        "value",
        "state_ansi",
        F.lit(False).alias("withdrawn"),
        F.col("received_at").alias("first_received"),
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert valid revisions to the version schema."""
    flagged = get_valid_revisions(revisions).withColumn(
        "withdrawn", F.col("change_kind") == DELETE
    )
    return flagged.select(
        *REPORT_KEY, *_PRECEDENCE_COLUMNS, F.col("received_at").alias("first_received")
    )


def newest_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each key.

    Withdrawals are kept as tombstones so that a late-arriving older version can't undo them.
    ``within`` adds grouping columns, which avoids a shuffle if the input is already partitioned by them.
    """
    # This is a sort-based aggregation; putting site_id first lets Spark compare most rows by sort prefix alone.
    latest_versions = versions.groupBy(
        "site_id", "year", "period", "commodity", *within
    ).agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("newest"),
        F.min("first_received").alias("first_received"),
    )
    return latest_versions.select(*REPORT_KEY, "newest.*", "first_received")


def drop_withdrawn(latest_versions: DataFrame) -> DataFrame:
    """Filter withdrawals (tombstones) out of the latest versions."""
    return latest_versions.filter(~F.col("withdrawn"))


def restate_totals(
    reports: DataFrame, revisions: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each consolidated total as ``published``, and as ``restated`` after deduplication and revisions.

    Reports with an incomplete key can't be deduplicated, so they are included unchanged in both totals.
    """
    current = drop_withdrawn(
        newest_versions(
            reports_to_versions(reports).unionByName(revisions_to_versions(revisions))
        )
    )
    amount_columns = {
        "published": parse_amount("value"),
        "restated": F.when(~_has_full_key(), parse_amount("value")),
    }
    combined = reports.withColumns(amount_columns).unionByName(
        current.withColumn("restated", parse_amount("value")), allowMissingColumns=True
    )
    totals = (
        combined.filter(counts_toward_annual_total())
        .groupBy("state_ansi", "year", "commodity")
        .agg(*(F.sum(name).alias(name) for name in amount_columns))
    )
    difference = or_zero("restated") - or_zero("published")
    return join_state_names(totals, states).select(
        *ANNUAL_KEY, *amount_columns, difference.alias("difference")
    )


def build_revision_history(revisions: DataFrame) -> DataFrame:
    """Return each distinct valid revision with its per-report version number, validity interval and amount change."""
    versions = (
        get_valid_revisions(revisions)
        .withColumn("value", F.when(F.col("change_kind") == UPSERT, F.col("value")))
        .select(
            "revision_id",
            *REPORT_KEY,
            "change_kind",
            "revised_at",
            parse_amount("value").alias("amount"),
        )
        .distinct()
    )
    with_neighbors = with_lag_and_lead(
        versions,
        keys=["site_id", "year", "period", "commodity"],
        order=["revised_at", "revision_id"],
        carry=["revised_at", "amount"],
    )
    return with_neighbors.select(
        "revision_id",
        *REPORT_KEY,
        F.col("position").cast("int").alias("version_no"),
        "change_kind",
        F.col("revised_at").alias("valid_from"),
        F.col("next.revised_at").alias("valid_to"),
        "amount",
        (F.col("amount") - F.col("previous.amount")).alias("amount_change"),
    )


def _has_full_key() -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in REPORT_KEY))


def _rejection_reason() -> Column:
    def is_null_or_not_in(name: str, allowed: tuple[str, ...]) -> Column:
        return F.col(name).isNull() | ~F.col(name).isin(*allowed)

    return (
        F.when(is_null_or_not_in("commodity", COMMODITIES), "unknown_commodity")
        .when(~_has_full_key(), "incomplete_key")
        .when(is_null_or_not_in("change_kind", (UPSERT, DELETE)), "unknown_change_kind")
    )
