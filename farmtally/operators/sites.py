"""Site-level analytics: top sites, concentration, growth decomposition, survival and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions import periods
from farmtally.functions.quantities import magnitude_bucket, or_zero
from farmtally.model import WHOLE_YEAR
from farmtally.operators.consolidation import (
    counts_toward_annual_total,
    join_state_names,
)
from farmtally.operators.site_months import timestamped_figure

BANDS_PER_DOUBLING = 16
_TOP_SITE_COUNT = 10


def compute_site_totals(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each site's positive ``site_total`` per commodity and year, using the same rules as consolidation."""
    keys = ["site_id", "year", "commodity", *extra_keys]
    eligible = facts.filter(counts_toward_annual_total())
    for key in keys:
        eligible = eligible.filter(F.col(key).isNotNull())
    return (
        eligible.groupBy(*keys)
        .agg(F.sum("amount").alias("site_total"))
        .filter(F.col("site_total") > 0)
    )


def get_latest_yearly_figures(facts: DataFrame) -> DataFrame:
    """Return the latest whole-year ``figure`` (if any) and state code received per commodity, site and year."""
    timestamped_state = F.when(
        F.col("state_ansi").isNotNull(), F.struct("received_at", "state_ansi")
    )
    return (
        facts.filter(
            F.col("site_id").isNotNull()
            & F.col("year").isNotNull()
            & (F.col("period") == WHOLE_YEAR)
        )
        .groupBy("site_id", "year", "commodity")
        .agg(
            F.max(timestamped_figure())["figure"].alias("figure"),
            F.max(timestamped_state)["state_ansi"].alias("state_ansi"),
        )
    )


def get_top_sites(facts: DataFrame, states: DataFrame, count: int = 3) -> DataFrame:
    """Return the top sites per state, commodity and year, with each site's share of the group total.

    Group totals are aggregated separately from the ranking. This lets Spark apply the top-N limit in each task
    before the shuffle, so no single task has to process all of a large state's sites.
    """
    group_keys = ["year", "state_ansi", "commodity"]
    site_totals = compute_site_totals(facts, "state_ansi")
    group_totals = site_totals.groupBy(*group_keys).agg(
        F.sum(F.col("site_total").cast("double")).alias("group_total")
    )
    position = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("site_total"), "site_id")
    )
    top_sites = site_totals.withColumn("position", position).filter(
        F.col("position") <= count
    )
    return join_state_names(top_sites.join(group_totals, group_keys), states).select(
        "commodity",
        "state",
        "year",
        "position",
        "site_id",
        "site_total",
        (F.col("site_total") / F.col("group_total")).alias("share"),
    )


def compute_concentration(
    site_totals: DataFrame, bands_per_doubling: int = BANDS_PER_DOUBLING
) -> DataFrame:
    """Compute the top-ten share, HHI, median and number of sites producing half the total, per commodity and year.

    All four metrics are exact without sorting all of a year's sites. A histogram of site totals locates the narrow
    bands containing the tenth site, the median and the 50% cumulative total; only those bands are refined.
    """
    total = F.col("site_total")
    site_count = F.col("sites")
    # Each row (a band, later a distinct total) covers n sites summing to mass; *_above covers all larger sites.
    n, mass, n_above, mass_above = map(F.col, ("n", "mass", "n_above", "mass_above"))
    top_n = F.least(site_count, F.lit(_TOP_SITE_COUNT))
    mid_ranks = (_ceil_half(site_count), _ceil_half(site_count + 1))
    half_total = _ceil_half(F.col("year_total"))
    spans_half = (mass_above < half_total) & (half_total <= mass_above + mass)

    def spans_rank(rank: Column) -> Column:
        return (n_above < rank) & (rank <= n_above + n)

    banded = site_totals.withColumn("band", magnitude_bucket(total, bands_per_doubling))
    target_bands = _build_histogram(banded).filter(
        spans_rank(top_n)
        | spans_rank(mid_ranks[0])
        | spans_rank(mid_ranks[1])
        | spans_half
    )
    # Safe to broadcast: at most four bands per commodity and calendar year, regardless of the site count.
    distinct_totals = _refine_bands(banded, F.broadcast(target_bands.drop("n", "mass")))

    top_ten_total = F.max(
        F.when(spans_rank(top_n), mass_above + (top_n - n_above) * total)
    )
    median = (
        sum(F.max(F.when(spans_rank(rank), total.cast("double"))) for rank in mid_ranks)
        / 2
    )
    additional_sites = F.call_function("div", half_total - mass_above - 1, total) + 1
    return distinct_totals.groupBy("commodity", "year", "sites").agg(
        (top_ten_total / F.max("year_total")).alias("top_ten_share"),
        (F.max("squares") / F.pow(F.max("year_total"), 2)).alias("hhi"),
        median.alias("median_total"),
        F.max(F.when(spans_half, n_above + additional_sites)).alias("sites_for_half"),
    )


def decompose_growth(site_totals: DataFrame) -> DataFrame:
    """Decompose each commodity's year-over-year change by new, stopped, growing and declining sites."""
    total = F.col("site_total")
    previous_total = F.col("before")
    yearly_totals = (
        site_totals.withColumn(
            "before", periods.previous_year_value(total, "site_id", "commodity")
        )
        .groupBy("commodity", "year")
        .agg(
            F.sum(total).alias("year_total"),
            or_zero(F.sum(previous_total)).alias("carried_over"),
            or_zero(F.sum(F.when(previous_total.isNull(), total))).alias("from_new"),
            or_zero(
                F.sum(F.when(total > previous_total, total - previous_total))
            ).alias("from_growth"),
            or_zero(
                F.sum(F.when(total < previous_total, total - previous_total))
            ).alias("from_decline"),
        )
    )
    # Stopped sites account for the previous year's total minus the continuing sites' contribution to it.
    return (
        yearly_totals.withColumn(
            "before", periods.previous_year_value("year_total", "commodity")
        )
        .filter(previous_total.isNotNull())
        .select(
            "commodity",
            "year",
            "from_new",
            (F.col("carried_over") - previous_total).alias("from_stopped"),
            "from_growth",
            "from_decline",
            (F.col("year_total") - previous_total).alias("total_change"),
        )
    )


def estimate_survival(reports: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of sites surviving beyond ``years_active``, per commodity.

    A site is active from its first reported year to its last. Sites that report in the commodity's latest year
    are treated as right-censored rather than closed.
    """
    lifespans = (
        reports.filter(F.col("site_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("site_id", "commodity")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .groupBy("commodity", "first_year", "last_year")
        .agg(F.count("*").alias("sites"))
    )
    window = Window.partitionBy("commodity")
    closed = F.col("closed")
    at_risk = F.col("at_risk")
    return (
        lifespans.withColumn(
            "closed",
            F.when(
                F.col("last_year") < F.max("last_year").over(window), F.col("sites")
            ),
        )
        .groupBy(
            "commodity",
            (F.col("last_year").cast("bigint") - F.col("first_year") + 1).alias(
                "years_active"
            ),
        )
        .agg(F.sum("sites").alias("sites"), or_zero(F.sum(closed)).alias("closed"))
        .withColumn(
            "at_risk", F.sum("sites").over(window.orderBy(F.desc("years_active")))
        )
        .withColumn(
            "surviving",
            F.product(1 - closed / at_risk).over(window.orderBy("years_active")),
        )
        .select("commodity", "years_active", "at_risk", "closed", "surviving")
    )


def fit_trend_lines(figures: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a log-linear trend to each site's positive yearly figures and project it one year ahead."""
    log_figure = F.log("figure")
    year = F.col("year").cast("double")
    fits = (
        figures.filter(F.col("figure") > 0)
        .groupBy("commodity", "site_id")
        .agg(
            F.count("*").cast("int").alias("points"),
            F.max("year").alias("last_year"),
            F.regr_slope(log_figure, year).alias("slope"),
            F.avg(log_figure).alias("mean_size"),
            F.avg(year).alias("mean_year"),
        )
    )
    years_from_mean = F.col("last_year") - F.col("mean_year") + 1
    return fits.filter(F.col("points") >= min_points).select(
        "commodity",
        "site_id",
        "points",
        "last_year",
        F.exp("slope").alias("growth_factor"),
        F.exp(F.col("mean_size") + F.col("slope") * years_from_mean).alias(
            "projection"
        ),
    )


def _build_histogram(banded: DataFrame) -> DataFrame:
    """Compute the site count and sum per band, along with running totals over higher bands and yearly totals."""
    year_window = Window.partitionBy("year", "commodity")
    preceding_window = year_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        banded.groupBy("year", "commodity", "band")
        .agg(
            F.count("*").alias("n"),
            F.sum("site_total").alias("mass"),
            F.sum(F.pow("site_total", 2)).alias("squares"),
        )
        .withColumns(
            {
                "sites": F.sum("n").over(year_window),
                "year_total": F.sum("mass").over(year_window),
                "squares": F.sum("squares").over(year_window),
                "n_above": or_zero(F.sum("n").over(preceding_window)),
                "mass_above": or_zero(F.sum("mass").over(preceding_window)),
            }
        )
    )


def _refine_bands(banded: DataFrame, target_bands: DataFrame) -> DataFrame:
    """Expand the given histogram bands to one row per distinct total, so tied sites share a row."""
    band_keys = ["year", "commodity", "band"]
    preceding_window = (
        Window.partitionBy(*band_keys)
        .orderBy(F.desc("site_total"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        banded.join(target_bands, band_keys)
        .groupBy(*target_bands.columns, "site_total")
        .agg(F.count("*").alias("n"), F.sum("site_total").alias("mass"))
        .withColumns(
            {
                "n_above": F.col("n_above")
                + or_zero(F.sum("n").over(preceding_window)),
                "mass_above": F.col("mass_above")
                + or_zero(F.sum("mass").over(preceding_window)),
            }
        )
    )


def _ceil_half(number: Column) -> Column:
    return number - F.shiftright(number, 1)
