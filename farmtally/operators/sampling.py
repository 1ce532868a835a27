"""Exact stratified samples that depend only on the rows and the seed.

Chance comes from hashes of the rows' content. So neither file layout, partitioning nor a task run twice
changes the sample, and copies of a row are still drawn one by one, each as likely as any other row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.execution import broadcast_if_small

CELLS_PER_STRATUM = 512


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Draw ``size`` rows without replacement from each stratum, or all if it has fewer. Nulls form strata too.

    Adds ``stratum_rows`` and ``weight``, the number of rows that each drawn one stands for.

    A first pass counts the rows in each of a stratum's hash cells and settles how many draws each cell gets.
    The second draws inside those few cells, so most rows are never shuffled.
    """
    # A hash skips nulls, so a flag beside each value keeps (null, 1) apart from (1, null).
    content = [part for name in rows.columns for part in (F.col(name), F.isnull(name))]
    cell_key = [*strata, "_cell"]
    celled = rows.withColumn(
        "_cell", F.pmod(F.hash(F.lit(seed), *content), F.lit(CELLS_PER_STRATUM))
    )

    cells = celled.groupBy(*cell_key).agg(F.count("*").alias("_members"))
    cells = cells.withColumn(
        "stratum_rows", F.sum("_members").over(Window.partitionBy(*strata))
    )
    quotas = (
        _sample_from_pools(
            cells, strata, [F.col(name) for name in cell_key], size, seed
        )
        .groupBy(*cell_key, "stratum_rows")
        .agg(F.count("*").alias("_quota"))
        .withColumnsRenamed({name: f"_drawn_{name}" for name in cell_key})
    )
    same_cell = [F.col(name).eqNullSafe(F.col(f"_drawn_{name}")) for name in cell_key]
    candidates = (
        celled.join(broadcast_if_small(quotas), same_cell)
        .groupBy(*celled.columns, "stratum_rows", "_quota")
        .agg(F.count("*").alias("_members"))
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        _sample_from_pools(candidates, cell_key, content, size, seed)
        .filter(F.col("_turn") <= F.col("_quota"))
        .select(*rows.columns, "stratum_rows", weight.alias("weight"))
    )


def _sample_from_pools(
    groups: DataFrame,
    pool: Sequence[str],
    identity: Sequence[Column],
    size: int,
    seed: int,
) -> DataFrame:
    """Draw up to ``size`` members from each pool of groups: one row per draw, with its ``_turn``.

    Every member waits an exponentially distributed time, and the earliest are drawn. Among m members the
    first waits 1/m as long, the next a further 1/(m - 1), and so on, so large groups are never spelt out.
    """

    def wait(member: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), member, *identity), 12) + 0.5
        ) / 2.0**52
        return -F.log(uniform) / (F.col("_members") - member + 1)

    def earliest(rows: DataFrame, time: Column) -> DataFrame:
        turn = F.row_number().over(
            Window.partitionBy(*pool).orderBy("_time", *identity)
        )
        return (
            rows.withColumn("_time", time)
            .withColumn("_turn", turn)
            .filter(F.col("_turn") <= size)
        )

    members = F.sequence(F.lit(1), F.least("_members", F.lit(size)).cast("int"))
    contenders = earliest(groups, wait(F.lit(1))).withColumn(
        "_member", F.explode(members)
    )
    in_group = Window.partitionBy(*pool, "_turn").orderBy("_member")
    return earliest(contenders, F.sum(wait(F.col("_member"))).over(in_group))
