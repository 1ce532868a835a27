"""Split each key's rows into bounded-size blocks for pairwise comparison.

A key with few rows forms one group. A skewed key is salted into a grid of groups in which each required pair of
rows is compared exactly once, so no pairs are dropped and no task holds more than two blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small, repartition_by_key


def group_build_and_probe_blocks(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    build_block_size: int,
    probe_block_size: int,
    max_scale: int = 1,
) -> GroupedData:
    """Group rows so each probe row is paired with every build row for its key. ``is_member`` marks the build side.

    Build rows are replicated once per probe block. Many build blocks already provide enough parallelism, so
    ``probe_block_size`` is scaled by the number of full build blocks, up to a factor of ``max_scale``.
    """
    is_build = F.col("is_member")
    build_blocks = F.count_if(is_build) / build_block_size
    scale = F.least(F.greatest(F.floor(build_blocks), F.lit(1)), F.lit(max_scale))
    count_exprs = {
        "member_blocks": build_blocks,
        "visitor_blocks": F.count_if(~is_build) / (scale * probe_block_size),
    }
    num_blocks = F.when(is_build, F.col("member_blocks")).otherwise(
        F.col("visitor_blocks")
    )
    num_replicas = F.when(is_build, F.col("visitor_blocks")).otherwise(
        F.col("member_blocks")
    )
    build_block_id = F.when(is_build, F.col("block")).otherwise(F.col("other_block"))
    probe_block_id = F.when(is_build, F.col("other_block")).otherwise(F.col("block"))
    replicated_df = _replicate_across_blocks(
        _with_block_counts(df, keys, count_exprs), id_col, num_blocks, num_replicas
    ).select(
        *df.columns,
        (build_block_id * F.col("visitor_blocks") + probe_block_id).alias("meeting"),
    )
    # A key's groups are equal in size, so round-robin assignment balances the partitions, which hashing would not.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*keys) + F.col("meeting"), F.lit(num_partitions)).cast(
        "int"
    )
    return (
        replicated_df.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .groupBy("task", *keys, "meeting")
    )


def group_block_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, block_size: int
) -> GroupedData:
    """Group rows by block pair for an all-pairs comparison within each key.

    Each group contains the blocks ``low_block`` and ``high_block``. If these differ, only pairs of rows with
    different ``block`` values should be compared in that group.
    """
    counted_df = _with_block_counts(df, keys, {"blocks": F.count("*") / block_size})
    replicated_df = _replicate_across_blocks(
        counted_df, id_col, F.col("blocks"), F.col("blocks")
    ).select(
        *df.columns,
        "block",
        F.least("block", "other_block").alias("low_block"),
        F.greatest("block", "other_block").alias("high_block"),
    )
    return _repartition_and_group(replicated_df, *keys, "low_block", "high_block")


def _with_block_counts(
    df: DataFrame, keys: Sequence[str], count_exprs: Mapping[str, Column]
) -> DataFrame:
    counts_df = df.groupBy(*keys).agg(
        *(F.ceil(expr).alias(name) for name, expr in count_exprs.items())
    )
    skewed_df = broadcast_if_small(
        counts_df.filter(F.array_max(F.array(*count_exprs)) > 1)
    )
    return df.join(skewed_df, list(keys), "left").withColumns(
        {name: F.greatest(name, F.lit(1)) for name in count_exprs}
    )


def _replicate_across_blocks(
    df: DataFrame, id_col: str, num_blocks: Column, num_replicas: Column
) -> DataFrame:
    return df.select(
        "*",
        F.pmod(F.xxhash64(id_col), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("other_block"),
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return repartition_by_key(df, *keys).groupBy(*keys)
