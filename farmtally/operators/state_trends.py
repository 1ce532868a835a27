"""State-level comparisons across commodities and years.

These operators work on per-state totals, so window and group sizes are bounded by the number of states or
years, regardless of the number of reports.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions import periods
from farmtally.functions.quantities import clip, median_of, or_zero, safe_divide
from farmtally.model import COMMODITIES
from farmtally.operators.consolidation import join_state_names


def filter_positive_totals(annual: DataFrame) -> DataFrame:
    """Keep rows with a non-null year and a positive total. Zero usually means that all figures were withheld."""
    return annual.filter(F.col("year").isNotNull() & (F.col("total_production") > 0))


def pivot_by_commodity(annual: DataFrame) -> DataFrame:
    """Pivot to one row per state and year, with a column per commodity and a count of non-null totals."""
    columns = (
        F.max(_commodity_total(commodity)).alias(commodity.lower())
        for commodity in COMMODITIES
    )
    return (
        annual.dropna(subset=["year"])
        .groupBy("state", "year")
        .agg(*columns, F.count("total_production").cast("int").alias("commodity_count"))
    )


def co_producer_matrix(annual: DataFrame) -> DataFrame:
    """Compute each commodity's yearly production in the states that also produce each ``other`` commodity."""
    total = F.col("total_production")
    state_commodities = F.collect_set("commodity").over(
        Window.partitionBy("state", "year")
    )

    def compute_overlap(other_commodity: str) -> Column:
        is_co_producer = F.array_contains("made", other_commodity)
        return F.struct(
            F.lit(other_commodity).alias("other"),
            F.count_if(is_co_producer).alias("shared_states"),
            or_zero(F.sum(F.when(is_co_producer, total))).alias("shared_total"),
        )

    return (
        annual.dropna(subset=["year"])
        .withColumn("made", state_commodities)
        .groupBy("year", "commodity")
        .agg(
            F.array(*map(compute_overlap, COMMODITIES)).alias("overlaps"),
            or_zero(F.sum(total)).alias("national_total"),
        )
        .select("year", "commodity", F.inline("overlaps"), "national_total")
        .filter((F.col("other") != F.col("commodity")) & (F.col("shared_states") > 0))
    )


def compute_subtotals(annual: DataFrame) -> DataFrame:
    """Compute each commodity's total by state and decade, by state, by decade and overall."""
    by_state = F.grouping("state") == 0
    by_decade = F.grouping("decade") == 0
    level = (
        F.when(by_state & by_decade, "state_decade")
        .when(by_state, "state")
        .when(by_decade, "decade")
    )
    grouping_sets = [
        ["commodity", "state", "decade"],
        ["commodity", "state"],
        ["commodity", "decade"],
        ["commodity"],
    ]
    return (
        annual.dropna(subset=["year", "total_production"])
        .withColumn("decade", periods.decade(F.col("year")))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("total_production").alias("total_production"),
            F.count("*").alias("state_years"),
        )
        .select(
            "commodity", "level", "state", "decade", "total_production", "state_years"
        )
    )


def compute_share_and_rank(annual: DataFrame) -> DataFrame:
    """Compute each state's rank, national share and year-over-year rank gain per commodity and year."""
    total = F.col("total_production")
    national_window = Window.partitionBy("commodity", "year")
    ranked = filter_positive_totals(annual).select(
        "commodity",
        "year",
        "state",
        total,
        F.rank().over(national_window.orderBy(total.desc())).alias("state_rank"),
        (total / F.sum(total.cast("double")).over(national_window)).alias("share"),
    )
    previous_rank = periods.previous_year_value("state_rank", "state", "commodity")
    return ranked.withColumn("places_gained", previous_rank - F.col("state_rank"))


def compute_yearly_growth(annual: DataFrame, average_years: int = 5) -> DataFrame:
    """Compute each total's year-over-year change, growth rate and moving average. Missing years are not filled."""
    total = F.col("total_production")
    previous_total = periods.previous_year_value(total, "state", "commodity")
    window = Window.partitionBy("state", "commodity").orderBy(
        F.col("year").cast("bigint")
    )
    return annual.dropna(subset=["year", "total_production"]).select(
        "state",
        "commodity",
        "year",
        total,
        (total - previous_total).alias("yearly_change"),
        safe_divide(total - previous_total, previous_total).alias("growth"),
        F.avg(total)
        .over(window.rangeBetween(1 - average_years, 0))
        .alias("moving_average"),
    )


def find_declining_runs(annual: DataFrame, min_years: int = 3) -> DataFrame:
    """Find runs of consecutive declining years. A run is ``ongoing`` if it includes the commodity's latest year."""
    total = F.col("total_production")
    declining_years = (
        filter_positive_totals(annual)
        .withColumn("latest", F.max("year").over(Window.partitionBy("commodity")))
        .withColumn("before", periods.previous_year_value(total, "state", "commodity"))
        .filter(total < F.col("before"))
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    run_id = F.col("year").cast("bigint") - F.row_number().over(
        Window.partitionBy("state", "commodity").orderBy("year")
    )
    return (
        declining_years.withColumn("run", run_id)
        .groupBy("state", "commodity", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("before").alias("total_before"),
            F.min(total).alias("total_after"),
            F.bool_or(F.col("year") == F.col("latest")).alias("ongoing"),
        )
        .filter(F.col("last_year") - F.col("first_year") + 1 >= min_years)
        .drop("run")
    )


def find_outlier_totals(
    annual: DataFrame, factor: float = 2, radius: int = 2
) -> DataFrame:
    """Find totals more than ``factor`` times above or below the centred rolling median.

    The window covers the current year and ``radius`` calendar years on each side, all of which must have a total.
    This flags spikes and dips but not sustained level shifts.
    """
    total = F.col("total_production")
    median = F.col("usual_total")
    window = (
        Window.partitionBy("state", "commodity")
        .orderBy(F.col("year").cast("bigint"))
        .rangeBetween(-radius, radius)
    )
    outlier_kind = F.when(total > median * factor, "spike").when(
        total < median / factor, "dip"
    )
    return (
        annual.dropna(subset=["year", "total_production"])
        .withColumn("nearby", F.sort_array(F.collect_list(total).over(window)))
        .filter(F.size("nearby") == 2 * radius + 1)
        .select(*annual.columns, median_of(F.col("nearby")).alias("usual_total"))
        .withColumn("kind", outlier_kind)
        .filter((median > 0) & F.col("kind").isNotNull())
    )


def compute_commodity_correlations(annual: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute the Pearson correlation of each commodity pair per state, over years when both totals are positive."""

    def correlate(commodity_a: str, commodity_b: str) -> Column:
        total_a = F.col(commodity_a.lower())
        total_b = F.col(commodity_b.lower())
        x = F.when(total_b.isNotNull(), total_a)
        y = F.when(total_a.isNotNull(), total_b)
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(commodity_a).alias("commodity_a"),
            F.lit(commodity_b).alias("commodity_b"),
            F.count(x).cast("int").alias("shared_years"),
            F.when(both_vary, clip(pearson, 1.0)).alias("correlation"),
        )

    correlations = F.array(
        *(correlate(*pair) for pair in combinations(sorted(COMMODITIES), 2))
    )
    return (
        pivot_by_commodity(filter_positive_totals(annual))
        .groupBy("state")
        .agg(correlations.alias("comparisons"))
        .select("state", F.inline("comparisons"))
        .filter(F.col("shared_years") >= min_years)
    )


def compute_seasonal_index(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each month's output relative to the monthly mean, over a state's years with twelve positive months."""
    monthly_totals = (
        facts.dropna(subset=["year"])
        .groupBy(
            "commodity",
            "state_ansi",
            "year",
            periods.month_number(F.col("period")).alias("month"),
        )
        .agg(F.sum("amount").alias("total"))
        .filter(F.col("month").isNotNull() & (F.col("total") > 0))
    )
    window = Window.partitionBy("commodity", "state_ansi", "year")
    indexes = (
        monthly_totals.withColumns(
            {"months": F.count("*").over(window), "mean": F.avg("total").over(window)}
        )
        .filter(F.col("months") == 12)
        .withColumn("relative", F.col("total") / F.col("mean"))
        .groupBy("commodity", "state_ansi", "month")
        .agg(
            F.count("*").cast("int").alias("complete_years"),
            F.avg("relative").alias("month_index"),
        )
    )
    return join_state_names(indexes, states).select(
        "commodity", "state", "month", "complete_years", "month_index"
    )


def _commodity_total(commodity: str) -> Column:
    return F.when(F.col("commodity") == commodity, F.col("total_production"))
