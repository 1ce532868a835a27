"""Monthly figures per site, and the checks and time series derived from them.

Reports are first aggregated into *site years*: one row per commodity, site and year with an array of twelve
monthly figures. This takes one shuffle, with partial aggregation, and leaves even the highest-volume site
with one row per calendar year for downstream window functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions import periods
from farmtally.functions.quantities import median_of, or_zero, safe_divide
from farmtally.model import MONTHS, WHOLE_YEAR

MONTH_NUMBERS = range(1, 13)


def timestamped_figure() -> Column:
    """Return a ``(received_at, figure)`` struct, or null if the figure is null.

    Taking its maximum selects the most recently received figure, with ties broken by the largest.
    """
    return F.when(F.col("figure").isNotNull(), F.struct("received_at", "figure"))


def build_site_years(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per commodity, site and year, keeping the latest figure for each period.

    ``figures`` holds January to December, null where missing, and ``annual_figure`` holds the whole-year figure.
    ``reported`` is a bitmask of the months with any report, including withheld or blank ones.
    """
    valid_facts = facts.filter(
        F.col("site_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("period").isin(WHOLE_YEAR, *MONTHS)
    ).withColumns(
        {"month": periods.month_number(F.col("period")), "dated": timestamped_figure()}
    )

    def latest_figure(period_filter: Column) -> Column:
        return F.max(F.when(period_filter, F.col("dated")))["figure"]

    month = F.col("month")
    keys = [key for key in ("site_id", "year", "commodity") if key in facts.columns]
    return valid_facts.groupBy(*keys).agg(
        F.array(
            *(latest_figure(month == month_number) for month_number in MONTH_NUMBERS)
        ).alias("figures"),
        latest_figure(month.isNull()).alias("annual_figure"),
        F.bit_or(periods.month_bit(month)).alias("reported"),
    )


def explode_months(site_years: DataFrame) -> DataFrame:
    """Explode each site year into twelve rows, each with a ``month`` and a nullable ``figure``."""
    site_months = site_years.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return site_months.withColumn("figure", F.element_at("figures", F.col("month")))


def sum_figures(figures: Column) -> Column:
    """Sum an array of figures, treating nulls as 0."""
    return F.aggregate(
        figures, F.lit(0).cast("bigint"), lambda total, figure: total + or_zero(figure)
    )


def reconcile_with_annual(site_years: DataFrame) -> DataFrame:
    """Compare each site's annual figure with the sum of its monthly figures."""
    annual_figure = F.col("annual_figure")
    month_count = F.col("months")
    month_sum = F.col("month_sum")
    status = (
        F.when(annual_figure.isNull(), "months_only")
        .when(month_count == 0, "annual_only")
        .when(month_count < 12, "incomplete")
        .when(month_sum == annual_figure, "equal")
        .otherwise("differs")
    )
    return (
        site_years.withColumn("months", F.size(F.array_compact("figures")))
        .filter(annual_figure.isNotNull() | (month_count > 0))
        .withColumn("month_sum", F.when(month_count > 0, sum_figures(F.col("figures"))))
        .select(
            "commodity",
            "site_id",
            "year",
            annual_figure,
            month_count,
            month_sum,
            status.alias("status"),
        )
    )


def compute_cheese_to_milk_ratio(cheese: DataFrame, milk: DataFrame) -> DataFrame:
    """Compute the cheese-to-milk ratio per site and year, using only months with a figure in both inputs."""

    def get_monthly_figures(facts: DataFrame, alias: str) -> DataFrame:
        # Grouping by site and year alone leaves both sides partitioned on the join key.
        return build_site_years(facts.drop("commodity")).select(
            "site_id", "year", F.col("figures").alias(alias)
        )

    pairs = F.filter(
        F.arrays_zip("milk", "cheese"),
        lambda pair: pair.milk.isNotNull() & pair.cheese.isNotNull(),
    )
    return (
        get_monthly_figures(milk, "milk")
        .join(get_monthly_figures(cheese, "cheese"), ["site_id", "year"])
        .withColumn("shared", pairs)
        .select(
            "site_id",
            "year",
            F.size("shared").alias("months"),
            sum_figures(F.col("shared.milk")).alias("milk_total"),
            sum_figures(F.col("shared.cheese")).alias("cheese_total"),
        )
        .filter(F.col("months") > 0)
        .withColumn("ratio", safe_divide(F.col("cheese_total"), F.col("milk_total")))
    )


def compute_rolling_year_totals(site_years: DataFrame) -> DataFrame:
    """Return each monthly figure with its trailing 12-calendar-month total and the figure from a year earlier."""
    null_figures = F.array_repeat(F.lit(None).cast("bigint"), 12)
    prior_year_figures = F.coalesce(
        periods.previous_year_value("figures", "site_id", "commodity"), null_figures
    )
    site_months = explode_months(
        site_years.withColumn("two_years", F.concat(prior_year_figures, "figures"))
    )

    year_ago, *trailing_figures = (
        F.element_at("two_years", F.col("month") + offset) for offset in range(13)
    )
    return site_months.filter(F.col("figure").isNotNull()).select(
        "commodity",
        "site_id",
        "year",
        "month",
        "figure",
        sum(or_zero(figure) for figure in trailing_figures).alias("rolling_total"),
        sum(figure.isNotNull().cast("int") for figure in trailing_figures).alias(
            "months_present"
        ),
        year_ago.alias("year_ago"),
    )


def detect_anomalies(
    site_years: DataFrame, factor: float = 3, min_figures: int = 6
) -> DataFrame:
    """Return the monthly figures more than ``factor`` times above or below the median for their site and year."""
    figure = F.col("figure")
    median = F.col("median_figure")
    with_median = site_years.withColumn(
        "ascending", F.sort_array(F.array_compact("figures"))
    ).withColumn(
        "median_figure",
        F.when(F.size("ascending") >= min_figures, median_of(F.col("ascending"))),
    )
    direction = F.when(
        median > 0,
        F.when(figure > median * factor, "high").when(figure * factor < median, "low"),
    )
    return (
        explode_months(with_median)
        .select(
            "commodity",
            "site_id",
            "year",
            "month",
            figure,
            median,
            direction.alias("direction"),
        )
        .dropna(subset=["direction"])
    )


def interpolate_missing_months(site_years: DataFrame) -> DataFrame:
    """Linearly interpolate each month reported without a figure from the site's previous and next figures."""
    year, month = F.col("year"), F.col("month")

    def to_point(figure: Column, index: Column) -> Column:
        month_index = periods.month_index(year, index + 1)
        return F.when(
            figure.isNotNull(),
            F.struct(month_index.alias("at"), figure.alias("figure")),
        )

    def nearest_in_other_years(boundary_point: Column, order: Column) -> Column:
        window = (
            Window.partitionBy("site_id", "commodity")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(boundary_point, ignorenulls=True).over(window)

    with_neighbors = site_years.withColumn(
        "points", F.transform("figures", to_point)
    ).withColumns(
        {
            "back": nearest_in_other_years(F.array_max("points"), year.asc()),
            "ahead": nearest_in_other_years(F.array_min("points"), year.desc()),
        }
    )
    missing_months = (
        explode_months(with_neighbors)
        .filter(F.col("figure").isNull() & periods.has_month(F.col("reported"), month))
        .withColumns(
            {
                "back": F.coalesce(F.array_max(F.slice("points", 1, month)), "back"),
                "ahead": F.coalesce(F.array_min(F.slice("points", month, 12)), "ahead"),
            }
        )
    )
    current_index = periods.month_index(year, month)
    months_back = current_index - F.col("back.at")
    months_ahead = F.col("ahead.at") - current_index
    delta = (F.col("ahead.figure") - F.col("back.figure")).cast("double")
    return missing_months.select(
        "commodity",
        "site_id",
        "year",
        "month",
        months_back.alias("months_back"),
        months_ahead.alias("months_ahead"),
        (
            F.col("back.figure") + delta * months_back / (months_back + months_ahead)
        ).alias("estimate"),
    )
