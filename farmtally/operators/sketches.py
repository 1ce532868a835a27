"""Approximate aggregations using mergeable sketches: quantiles of reported figures and distinct site counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, repartition_by_key
from farmtally.functions.quantities import or_zero
from farmtally.model import WHOLE_YEAR
from farmtally.operators.requests import compute_per_distinct_choice

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_figure_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of published figures per commodity and year, separately for annual and other reports."""

    def build_summary(is_annual: bool) -> Column:
        figure = F.when(
            F.col("period").eqNullSafe(WHOLE_YEAR) == is_annual, F.col("figure")
        )
        return F.struct(
            F.lit(is_annual).alias("is_annual"),
            F.count(figure).alias("figures"),
            F.percentile_approx(
                figure, list(QUANTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
        )

    # Build two sketches per group instead of doubling the group count. This keeps each task below the threshold
    # at which Spark falls back from hash-based to sort-based aggregation.
    return (
        facts.filter(F.col("year").isNotNull())
        .groupBy("year", "commodity")
        .agg(F.array(build_summary(True), build_summary(False)).alias("summaries"))
        .select("commodity", "year", F.inline("summaries"))
        .filter(F.col("figures") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def build_site_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the reporting sites per commodity and year."""
    return (
        reports.filter(F.col("year").isNotNull() & F.col("site_id").isNotNull())
        .groupBy("year", "commodity")
        .agg(F.hll_sketch_agg("site_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_sites_per_request(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate the distinct ``sites`` count for each request's commodities and years, using only the sketches."""
    commodity_years = sketches.groupBy("commodity").agg(
        F.collect_list("year").alias("years")
    )
    range_sketches = broadcast_if_small(_precompute_range_sketches(sketches))

    def estimate_site_counts(choices: DataFrame) -> DataFrame:
        num_years_before = F.size(
            F.filter("years", lambda year: year < F.col("choice.year_from"))
        )
        num_years_after = F.size(
            F.filter("years", lambda year: year > F.col("choice.year_to"))
        )
        first, last = F.col("first"), F.col("last")
        return (
            repartition_by_key(choices.withColumn("lane", F.hash("choice")), "lane")
            .withColumn("commodity", F.explode_outer("choice.commodities"))
            .join(broadcast_if_small(commodity_years), "commodity", "left")
            .withColumns(
                {
                    "first": num_years_before,
                    "last": F.size("years") - num_years_after - 1,
                }
            )
            .withColumn("level", _highest_bit(first.bitwiseXOR(last)))
            .withColumn(
                "place",
                F.explode_outer(
                    F.when(first <= last, F.array_distinct(F.array(first, last)))
                ),
            )
            .join(range_sketches, ["commodity", "level", "place"], "left")
            .groupBy("lane", "choice")
            .agg(
                or_zero(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias("sites")
            )
            .drop("lane")
        )

    return compute_per_distinct_choice(
        requests, ["commodities", "year_from", "year_to"], estimate_site_counts
    )


def _precompute_range_sketches(sketches: DataFrame) -> DataFrame:
    """Build a disjoint sparse table, so that any year range is the union of at most two sketches.

    A commodity's years are indexed from 0 in ``place``. Each ``level`` splits them into blocks of 2**(level + 1)
    and stores the union from each index to the midpoint of its block. A range's endpoints lie on opposite sides
    of one such midpoint, at the level of the highest bit in which they differ.
    """
    commodity_window = Window.partitionBy("commodity")
    index, level = F.col("place"), F.col("level")
    half_block = F.call_function("shiftright", index, level)
    midpoint_window = Window.partitionBy("commodity", level, half_block).orderBy(
        F.when(half_block % 2 == 1, index).otherwise(-index)
    )
    return (
        sketches.withColumn(
            "place", F.row_number().over(commodity_window.orderBy("year")) - 1
        )
        .withColumn("top_level", _highest_bit(F.max(index).over(commodity_window)))
        .withColumn("level", F.explode(F.sequence(F.lit(0), "top_level")))
        .select(
            "commodity",
            level,
            index,
            F.hll_union_agg("sketch").over(midpoint_window).alias("sketch"),
        )
    )


def _highest_bit(number: Column) -> Column:
    return F.length(F.bin(number)) - 1
