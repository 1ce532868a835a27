"""Data quality checks on the raw reports, and the impact of each issue on the totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, count_duplicates
from farmtally.functions.quantities import or_zero, safe_divide
from farmtally.model import (
    ANNUAL_KEY,
    MONTHLY_COMMODITIES,
    MONTHS,
    QUARTERS,
    REPORT_KEY,
    WHOLE_YEAR,
)
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)
from farmtally.operators.facts import to_facts
from farmtally.operators.site_months import timestamped_figure


def profile(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Return row counts, the year range and data quality issue counts for each commodity.

    A row counts as a duplicate if it matches another in every column of ``reports``.
    """
    distinct_rows = to_facts(count_duplicates(reports))
    conditions = {
        "null_years": F.col("year").isNull(),
        "annual_rows": F.col("period") == WHOLE_YEAR,
        "monthly_rows": F.col("period").isin(*MONTHS),
        "blank_values": F.col("amount").isNull(),
        "withheld_values": F.col("is_suppressed"),
    }
    stats_by_code = distinct_rows.groupBy("commodity", "state_ansi").agg(
        F.sum("copies").alias("row_count"),
        *(
            F.sum(F.when(condition, F.col("copies"))).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    flagged = _with_code_fault(stats_by_code, states).withColumns(
        {
            "null_codes": F.when(
                F.col("code_fault") == "null_code", F.col("row_count")
            ),
            "unknown_codes": F.when(
                F.col("code_fault") == "unknown_code", F.col("row_count")
            ),
        }
    )
    count_columns = (
        *(
            "row_count",
            "null_years",
            "null_codes",
            "unknown_codes",
            "annual_rows",
            "monthly_rows",
        ),
        *("blank_values", "withheld_values", "repeated_rows"),
    )
    return flagged.groupBy("commodity").agg(
        *(or_zero(F.sum(name)).alias(name) for name in count_columns),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def audit_consolidation_losses(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Count rows and sum amounts by commodity, year and ``outcome`` (``kept`` or the first drop reason)."""
    period_outcome = (
        F.when(counts_toward_annual_total(), "kept")
        .when(F.col("period").isNull(), "null_period")
        .otherwise("annual_row")
    )
    stats_by_code = facts.groupBy(
        "commodity", "year", "state_ansi", period_outcome.alias("by_period")
    ).agg(F.count("*").alias("row_count"), F.sum("amount").alias("total"))
    return (
        _with_code_fault(stats_by_code, states)
        .groupBy(
            "commodity", "year", F.coalesce("code_fault", "by_period").alias("outcome")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            or_zero(F.sum("total")).alias("total"),
        )
    )


def compute_withheld_impact(facts: DataFrame) -> DataFrame:
    """Compare averages with withheld values zero-filled and excluded, per commodity, state code and year."""
    totals = facts.groupBy("commodity", "state_ansi", "year").agg(
        F.count("figure").alias("published"),
        F.count_if("is_suppressed").alias("withheld"),
        or_zero(F.sum(F.col("figure").cast("double"))).alias("total"),
    )
    return totals.withColumns(
        {
            "average_as_zero": safe_divide(
                F.col("total"), F.col("published") + F.col("withheld")
            ),
            "average_left_out": safe_divide(F.col("total"), F.col("published")),
        }
    ).drop("total")


def find_duplicate_reports(facts: DataFrame) -> DataFrame:
    """Find duplicate reports, flag conflicting amounts and compute the ``excess`` the duplicates add."""
    stats_by_key = (
        facts.dropna(subset=list(REPORT_KEY))
        .groupBy("site_id", "year", "period", "commodity")
        .agg(
            F.count("*").alias("copies"),
            F.count("amount").alias("amounts"),
            (F.min("amount") < F.max("amount")).alias("amounts_differ"),
            F.sum("amount").alias("total"),
            F.max(F.struct("received_at", "amount"))["amount"].alias("latest_amount"),
        )
    )
    has_null_amounts = F.col("amounts") < F.col("copies")
    return stats_by_key.filter(F.col("copies") > 1).select(
        *REPORT_KEY,
        "copies",
        ((F.col("amounts") > 0) & (has_null_amounts | F.col("amounts_differ"))).alias(
            "conflict"
        ),
        "latest_amount",
        (or_zero("total") - or_zero("latest_amount")).alias("excess"),
    )


def find_recoverable_codes(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Count and sum, per state, the reports whose null or unknown state code can be inferred from the site.

    A site's state is inferred only if all its valid state codes for the commodity agree.
    """
    stats_by_code = (
        facts.filter(counts_toward_annual_total() & F.col("site_id").isNotNull())
        .groupBy("site_id", "year", "state_ansi", "commodity")
        .agg(F.count("*").alias("reports"), F.sum("amount").alias("total"))
    )
    site_window = Window.partitionBy("site_id", "commodity")
    valid_code = F.when(F.col("code_fault").isNull(), F.col("state_ansi"))
    min_code = F.min(valid_code).over(site_window)
    max_code = F.max(valid_code).over(site_window)
    recovered = (
        _with_code_fault(stats_by_code, broadcast_if_small(states))
        .withColumn("state_ansi", F.when(min_code == max_code, min_code))
        .dropna(subset=["code_fault"])
        .groupBy("state_ansi", "year", "commodity")
        .agg(F.sum("reports").alias("reports"), or_zero(F.sum("total")).alias("total"))
    )
    return join_state_names(recovered, states).select(*ANNUAL_KEY, "reports", "total")


def compute_annual_only_output(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the output missing from each consolidated total because sites reported only an annual figure.

    ``missed_total`` sums those sites' latest figures, and ``missed_share`` is its fraction of the state's
    output. A state with only such sites has no consolidated row and gets a share of 1.
    """
    is_counted = counts_toward_annual_total()
    site_totals = (
        facts.filter(F.col("year").isNotNull())
        .groupBy("site_id", "year", "state_ansi", "commodity")
        .agg(
            F.count_if(is_counted).alias("counted_reports"),
            F.sum(F.when(is_counted, F.col("amount"))).alias("counted"),
            F.max(F.when(~is_counted, timestamped_figure()))["figure"].alias(
                "annual_figure"
            ),
        )
    )
    missed_figure = F.when(
        F.col("site_id").isNotNull() & (F.col("counted_reports") == 0),
        F.col("annual_figure"),
    )
    state_totals = site_totals.groupBy("state_ansi", "year", "commodity").agg(
        F.count(missed_figure).alias("sites"),
        F.sum(missed_figure).alias("missed_total"),
        or_zero(F.sum("counted")).alias("counted_total"),
    )
    missed_share = safe_divide(
        F.col("missed_total"), F.col("missed_total") + F.col("counted_total")
    )
    return join_state_names(state_totals.filter(F.col("sites") > 0), states).select(
        *ANNUAL_KEY,
        "sites",
        "missed_total",
        "counted_total",
        missed_share.alias("missed_share"),
    )


def find_misspelt_periods(facts: DataFrame) -> DataFrame:
    """Count and sum the reports for each invalid period label, suggesting a fix if only case or padding is wrong.

    ``counted_twice`` is the number of misspelt annual reports that consolidation adds on top of another counted
    report for the same site and year. Pooled output (null ``site_id``) is treated as one site per state.
    """
    valid_periods = (WHOLE_YEAR, *MONTHS, *QUARTERS)
    normalized_period = F.upper(F.trim("period"))
    site_year = F.struct(
        "commodity", "site_id", F.when(F.isnull("site_id"), F.col("state_ansi")), "year"
    )
    keyed_facts = facts.withColumn("site_year", site_year)
    counted_facts = keyed_facts.filter(
        F.col("commodity").isin(*MONTHLY_COMMODITIES) & counts_toward_annual_total()
    )
    is_double_counted = (normalized_period == WHOLE_YEAR) & (F.col("count") > 1)
    return (
        keyed_facts.filter(~F.col("period").isin(*valid_periods))
        .groupBy("site_year", "commodity", "period")
        .agg(F.count("*").alias("reports"), or_zero(F.sum("amount")).alias("total"))
        .join(counted_facts.groupBy("site_year").count(), "site_year", "left")
        .groupBy("commodity", "period")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("total").alias("total"),
            F.when(normalized_period.isin(*valid_periods), normalized_period).alias(
                "meant"
            ),
            or_zero(F.sum(F.when(is_double_counted, F.col("reports")))).alias(
                "counted_twice"
            ),
        )
    )


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find files delivered more than once with the same name and content. Content is hashed before the shuffle."""
    return (
        deliveries.groupBy(
            "commodity", "file_name", F.sha2("csv_text", 256).alias("sha256")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min(F.struct("received_at", "file_id"))["file_id"].alias("first_file_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )


def _with_code_fault(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``code_fault``: ``null_code``, ``unknown_code``, or null for a code in the lookup."""
    known_codes = states.select("state_ansi", F.lit(True).alias("known")).distinct()
    code_fault = F.when(F.col("state_ansi").isNull(), "null_code").when(
        F.col("known").isNull(), "unknown_code"
    )
    return (
        df.join(known_codes, "state_ansi", "left")
        .withColumn("code_fault", code_fault)
        .drop("known")
    )
