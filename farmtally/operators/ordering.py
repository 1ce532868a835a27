"""Skew-resistant window operations that avoid sorting an entire DataFrame or hot key in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import or_zero

MAX_RANGE_BOUNDARIES = 4_096


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last in either direction."""

    column: str
    descending: bool = False

    def expression(self) -> Column:
        return (
            F.desc_nulls_last(self.column)
            if self.descending
            else F.asc_nulls_last(self.column)
        )


def sort_expressions(order: Sequence[SortKey]) -> list[Column]:
    return [key.expression() for key in order]


def number_rows(
    df: DataFrame, order: Sequence[SortKey], bucket: Column | None = None
) -> DataFrame:
    """Prepend a ``position`` column with each row's 1-based global row number under a total ordering.

    Rows are sorted within buckets, and only the bucket counts are summed in a single partition. ``bucket``
    defaults to the first sort column and can be any coarser expression that is non-decreasing in that column.
    """
    bucketed = df.withColumn(
        "_band", F.col(order[0].column) if bucket is None else bucket
    )
    offset_window = Window.orderBy(
        SortKey("_same_band", order[0].descending).expression()
    )
    offsets = (
        bucketed.groupBy(F.col("_band").alias("_same_band"))
        .count()
        .select(
            "_same_band",
            (F.sum("count").over(offset_window) - F.col("count")).alias("_offset"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("_band").orderBy(*sort_expressions(order))
    )
    return (
        bucketed.withColumn("_place", row_number)
        .join(offsets, F.col("_band").eqNullSafe(F.col("_same_band")))
        .select(
            (F.col("_offset") + F.col("_place")).cast("int").alias("position"),
            *df.columns,
        )
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    num_boundaries: int | None = None,
) -> DataFrame:
    """Add each row's ``position`` within its key, and the ``carry`` columns of the ``previous`` and ``next`` rows.

    Equivalent to ``row_number``, ``lag`` and ``lead``, but hot keys are range-partitioned across tasks. Each
    range is windowed independently, then the results are corrected at the range boundaries. The ``keys`` and
    ``order`` columns must be non-null, and ``order`` must be unique within a key.
    """
    ranged = _assign_ranges(df, keys, order, num_boundaries)
    range_key = [*keys, "_range"]
    sort_key = F.struct(*order)
    payload = F.struct(*carry)

    cross_range_window = Window.partitionBy(*keys).orderBy("_range")
    range_stats = (
        ranged.filter(F.col("_is_cut"))
        .groupBy(*range_key)
        .agg(
            F.count("*").alias("size"),
            F.min_by(payload, sort_key).alias("first"),
            F.max_by(payload, sort_key).alias("last"),
        )
        .select(
            *range_key,
            (F.sum("size").over(cross_range_window) - F.col("size")).alias("_offset"),
            F.lag("last").over(cross_range_window).alias("_before"),
            F.lead("first").over(cross_range_window).alias("_after"),
        )
    )
    local_window = Window.partitionBy(*range_key).orderBy(*order)
    windowed = ranged.withColumns(
        {
            "position": F.row_number().over(local_window),
            "previous": F.lag(payload).over(local_window),
            "next": F.lead(payload).over(local_window),
        }
    )
    # Safe to broadcast: each boundary adds at most two ranges, so there are at most 2 * num_boundaries rows.
    return windowed.join(F.broadcast(range_stats), range_key, "left").select(
        *df.columns,
        (or_zero("_offset") + F.col("position")).alias("position"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )


def compute_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    num_boundaries: int | None = None,
) -> DataFrame:
    """Replace each of ``columns`` with its running sum per key, including the current row.

    Hot keys are handled as in ``with_lag_and_lead``, with the same preconditions. ``columns`` must be non-null.
    """
    ranged = _assign_ranges(df, keys, order, num_boundaries)
    range_key = [*keys, "_range"]
    cross_range_window = Window.partitionBy(*keys).orderBy("_range")
    range_offsets = (
        ranged.filter(F.col("_is_cut"))
        .groupBy(*range_key)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *range_key,
            *(
                (F.sum(name).over(cross_range_window) - F.col(name)).alias(
                    f"_earlier_{name}"
                )
                for name in columns
            ),
        )
    )
    local_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: or_zero(f"_earlier_{name}") + F.sum(name).over(local_window)
        for name in columns
    }
    # Safe to broadcast: each boundary adds at most two ranges, so there are at most 2 * num_boundaries rows.
    return (
        ranged.join(F.broadcast(range_offsets), range_key, "left")
        .withColumns(running_sums)
        .select(*df.columns)
    )


def _assign_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_boundaries: int | None
) -> DataFrame:
    """Assign each row a ``_range`` index within its key.

    Range boundaries are sampled by taking the rows with the smallest hashes. Each key gets boundaries in proportion
    to its row count, most keys get none, and the sample is deterministic across task retries.
    """
    if num_boundaries is None:
        num_boundaries = min(
            MAX_RANGE_BOUNDARIES,
            8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    sort_key = F.struct(*order)
    boundaries = (
        df.orderBy(F.xxhash64(*df.columns), *keys, *order)
        .limit(num_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_points"))
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at("_points", index + step) <= sort_key, index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in reversed(range(num_boundaries.bit_length()))])
    has_boundaries = F.col("_points").isNotNull()
    return df.join(F.broadcast(boundaries), list(keys), "left").select(
        *df.columns,
        has_boundaries.alias("_is_cut"),
        F.when(has_boundaries, F.aggregate(steps, F.lit(0), bisect))
        .otherwise(0)
        .alias("_range"),
    )
