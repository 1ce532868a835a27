import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farmtally.operators.ordering import (
    SortKey,
    with_lag_and_lead,
    number_rows,
    compute_running_sums,
    sort_expressions,
)
from tests.building import make_df
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where two thirds of the rows share a ``key`` and half share a ``time``."""
    rng = random.Random(1)
    records = [
        (
            0 if n % 3 else rng.randrange(300),
            rng.choice([5, rng.randrange(50)]),
            n,
            rng.choice([None, n % 7]),
        )
        for n in range(3_000)
    ]
    return make_df(spark, records, "key int, time int, id int, load int")


@pytest.mark.parametrize("descending", [False, True])
def test_bucketed_row_numbers_match_global_window(rows, descending):
    sort_keys = [SortKey("load", descending), SortKey("id")]
    expected_df = rows.select(
        F.row_number().over(Window.orderBy(*sort_expressions(sort_keys))), "*"
    )
    assert collect_rows(number_rows(rows, sort_keys)) == collect_rows(expected_df)
    assert collect_rows(
        number_rows(rows, sort_keys, F.floor(F.col("load") / 3))
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("cuts", [1, 64, 4_000])
def test_range_partitioned_lag_and_lead_match_per_key_window(rows, cuts):
    window = Window.partitionBy("key").orderBy("time", "id")
    payload = F.struct("load")
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.lag(payload).over(window),
        F.lead(payload).over(window),
    )
    assert collect_rows(
        with_lag_and_lead(rows, ["key"], ["time", "id"], ["load"], cuts)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("cuts", [1, 64])
def test_range_partitioned_running_sums_match_per_key_window(rows, cuts):
    filled_df = rows.fillna(0)
    expected_df = filled_df.withColumn(
        "load", F.sum("load").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_rows(
        compute_running_sums(filled_df, ["key"], ["time", "id"], ["load"], cuts)
    ) == collect_rows(expected_df)


def test_lag_and_lead_spread_hot_key_across_partitions(spark, rows):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        result_df = with_lag_and_lead(rows, ["key"], ["time", "id"], ["load"])
        partition_ids = result_df.select(
            "position", F.spark_partition_id().alias("task")
        ).toPandas()["task"]
    finally:
        spark.conf.unset(conf_key)
    assert partition_ids.value_counts().max() < 1_000
