"""Data quality jobs for the raw reports: profiling, loss audits, coverage, reconciliation and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from farmtally.model import MONTHLY_COMMODITIES
from farmtally.operators import coverage, quality, site_months, sketches
from farmtally.operators.facts import union_reports
from farmtally.operators.sampling import stratified_sample
from farmtally.sources.tables import Inputs


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table: row count, time range, invalid keys, blanks, withheld values and duplicates."""
    inputs = Inputs(spark, data_dir)
    return quality.profile(union_reports(inputs.whole_tables()), inputs.states())


def consolidation_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw row and quantity that consolidation keeps or silently drops."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_consolidation_losses(inputs.facts(), inputs.states())


def withheld_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare averages with withheld values treated as zero and with them excluded."""
    return quality.compute_withheld_impact(Inputs(spark, data_dir).facts())


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports and measure how much they inflate the totals."""
    return quality.find_duplicate_reports(Inputs(spark, data_dir).facts())


def recoverable_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data that consolidation drops for an invalid state code recoverable from the site's other reports."""
    inputs = Inputs(spark, data_dir)
    return quality.find_recoverable_codes(inputs.facts(), inputs.states())


def annual_only_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milk and cheese output that consolidation misses from sites reporting only an annual value."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_annual_only_output(
        inputs.facts(MONTHLY_COMMODITIES), inputs.states()
    )


def misspelt_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nonstandard period labels to canonical ones and flag those that make consolidation double-count a year."""
    return quality.find_misspelt_periods(Inputs(spark, data_dir).facts())


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files delivered more than once. The loaders do not deduplicate their lines."""
    return quality.find_duplicate_deliveries(Inputs(spark, data_dir).deliveries())


def reporting_lag(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Measure the completeness of monthly milk and cheese totals by lag in months, to show when they stabilise."""
    return coverage.compute_reporting_lag(
        Inputs(spark, data_dir).facts(MONTHLY_COMMODITIES), horizon
    )


def reconcile_year_with_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's annual milk and cheese values with the sums of its monthly values."""
    facts = Inputs(spark, data_dir).facts(MONTHLY_COMMODITIES)
    return site_months.reconcile_with_annual(site_months.build_site_years(facts))


def missing_states_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing states for each commodity and year, and when each last reported."""
    inputs = Inputs(spark, data_dir)
    return coverage.find_missing_states_by_year(inputs.reports(), inputs.states())


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive unreported months between a milk or cheese site's reports."""
    return coverage.find_reporting_gaps(
        Inputs(spark, data_dir).reports(MONTHLY_COMMODITIES)
    )


def approx_figure_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of reported values per commodity and year to show their distribution."""
    return sketches.compute_figure_quantiles(
        Inputs(spark, data_dir).facts(), rank_error
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample a fixed number of raw reports per commodity and state code, with sampling weights."""
    reports = Inputs(spark, data_dir).reports()
    audit_df = reports.select(
        "commodity", "state_ansi", "site_id", "year", "period", "value", "received_at"
    )
    return stratified_sample(audit_df, ["commodity", "state_ansi"], size, seed)
