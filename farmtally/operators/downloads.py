"""Detect changes between previously downloaded totals and current totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.functions.quantities import or_zero
from farmtally.model import ANNUAL_KEY
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)
from farmtally.operators.dashboard import DEFAULT_STATE_COUNT
from farmtally.operators.ordering import compute_running_sums
from farmtally.operators.requests import matching_rows, normalize_commodities

_SUM_COLUMNS = ("total", "amounts", "reports")


def compare_with_current_totals(
    facts: DataFrame, states: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each download's currently matching rows, with their as-of total, ``status`` and ``later_reports``.

    A download with no state filter defaults to the first three states, alphabetically, that had reported by then.
    As-of totals are running sums over a per-key timeline of downloads and reports, which avoids joining every report
    to every download. Rows with no reports after the download skip the timeline.
    """
    downloads = normalize_commodities(
        requests.filter(F.col("request_kind") == "download")
    )
    arrivals = checkpoint(
        join_state_names(_aggregate_arrivals(facts, downloads), states)
    )
    current_totals = checkpoint(
        arrivals.groupBy(*ANNUAL_KEY).agg(
            F.when(F.sum("amounts") > 0, F.sum("total")).alias("total_production"),
            F.sum("reports").alias("reports_now"),
            F.min("moment").alias("first_moment"),
            F.max("moment").alias("last_moment"),
        )
    )
    requested_rows = matching_rows(
        _with_states_as_of_download(downloads, current_totals), current_totals
    ).select(
        "request_id",
        *ANNUAL_KEY,
        F.col("requested_at").alias("moment"),
        F.col("total_production").alias("total_now"),
        "reports_now",
        (F.col("last_moment") <= F.col("requested_at")).alias("is_settled"),
    )
    unchanged = requested_rows.filter("is_settled").withColumns(
        {"total_then": F.col("total_now"), "reports": F.col("reports_now")}
    )
    combined = unchanged.unionByName(
        _compute_totals_as_of(requested_rows.filter(~F.col("is_settled")), arrivals),
        allowMissingColumns=True,
    )

    as_of_total = F.col("total_then")
    status = (
        F.when(as_of_total.isNull(), "added")
        .when(as_of_total != F.col("total_now"), "changed")
        .otherwise("current")
    )
    later_reports = F.col("reports_now") - F.col("reports")
    return combined.select(
        "request_id",
        *ANNUAL_KEY,
        as_of_total,
        "total_now",
        status.alias("status"),
        later_reports.alias("later_reports"),
    )


def _aggregate_arrivals(facts: DataFrame, downloads: DataFrame) -> DataFrame:
    """Aggregate eligible reports by key and ``moment``. Reports received before the first download use its timestamp."""
    event_time = F.greatest(
        "received_at", downloads.agg(F.min("requested_at")).scalar()
    )
    return (
        facts.filter(counts_toward_annual_total())
        .withColumn("moment", event_time)
        .groupBy("state_ansi", "year", "commodity", "moment")
        .agg(
            or_zero(F.sum("amount")).alias("total"),
            F.count("amount").alias("amounts"),
            F.count("*").alias("reports"),
        )
    )


def _with_states_as_of_download(
    downloads: DataFrame, current_totals: DataFrame
) -> DataFrame:
    first_arrivals = current_totals.groupBy("state").agg(
        F.min("first_moment").alias("since")
    )
    sorted_states = first_arrivals.agg(
        F.sort_array(F.collect_list(F.struct("state", "since")))
    ).scalar()
    available_states = F.filter(
        "all_states", lambda state: state.since <= F.col("requested_at")
    )["state"]
    selected_states = F.when(F.size("states") > 0, F.array_distinct("states"))
    default_states = F.slice(available_states, 1, DEFAULT_STATE_COUNT)
    return downloads.withColumn("all_states", sorted_states).withColumn(
        "states", selected_states.otherwise(default_states)
    )


def _compute_totals_as_of(requested_rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute totals as of each download, including reports with the same timestamp as the download."""
    timeline = requested_rows.withColumn("is_download", F.lit(True)).unionByName(
        arrivals, allowMissingColumns=True
    )
    filled = timeline.fillna(
        {"is_download": False} | dict.fromkeys(("request_id", *_SUM_COLUMNS), 0)
    )
    running_sums = compute_running_sums(
        checkpoint(filled),
        ANNUAL_KEY,
        ("moment", "is_download", "request_id"),
        _SUM_COLUMNS,
    )
    return running_sums.filter("is_download").withColumn(
        "total_then", F.when(F.col("amounts") > 0, F.col("total"))
    )
