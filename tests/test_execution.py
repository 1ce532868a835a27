from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farmtally import execution
from tests.building import make_df
from tests.comparing import assert_rows, get_query_plan, sum_stage_metric


def test_default_output_dirs_are_unique_and_under_checkpoint_root(spark):
    output_dirs = {execution.resolve_output_dir(spark, None) for _ in range(2)}
    assert len(output_dirs) == 2
    assert all(
        output_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        for output_dir in output_dirs
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_root(cluster_session)


@pytest.mark.parametrize(
    ("load", "is_hinted"),
    [
        ("'short'", True),
        ("repeat('x', 100)", False),
        ("array_repeat(struct(id), 10)", False),
        ("string(null)", True),
    ],
)
def test_broadcast_hint_depends_on_byte_size_not_row_count(spark, load, is_hinted):
    right_df = execution.broadcast_if_small(
        spark.range(10).selectExpr("id", f"{load} AS load"), byte_limit=1_000
    )
    joined_df = spark.range(100).join(right_df, "id")
    assert ("strategy=broadcast" in get_query_plan(joined_df, "extended")) == is_hinted
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    ("words", "most_matches"), [(execution.BITMAP_WORDS, 30), (1, 500)]
)
def test_split_by_keys_preserves_all_rows_without_false_negatives(
    spark, words, most_matches
):
    df = spark.range(1_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = spark.range(60).selectExpr("int(nullif(id % 30, 0)) AS key")
    splits = execution.split_by_keys(df, keys_df, ["key"], words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1_000))
    assert set(range(30)) <= set(candidate_ids) and len(candidate_ids) <= most_matches


def test_false_positive_rate_is_low_at_one_key_per_bitmap_word(spark):
    df = spark.range(100_000)
    keys_df = spark.range(-1_000, 0)
    candidates_df, _ = execution.split_by_keys(df, keys_df, ["id"], words=1_000)
    assert candidates_df.count() < 300


@pytest.mark.parametrize("keys", [100, 1_000, 10_000])
def test_false_positive_rate_stays_within_bound_as_bitmap_fills(spark, keys):
    candidates_df, _ = execution.split_by_keys(
        spark.range(20_000), spark.range(-keys, 0), ["id"], words=100
    )
    assert candidates_df.count() <= 20_000 * execution.false_match_bound(
        keys, words=100
    )


def test_count_duplicates_distinguishes_rows_with_hash_collisions(spark):
    # Spark's hash functions skip nulls, so the first two rows collide.
    counts = {
        ("x", None): 2,
        (None, "x"): 1,
        (None, None): 3,
        ("", None): 1,
        ("x", "x"): 1,
        ("x", "x "): 1,
    }
    df = make_df(
        spark,
        [row for row, count in counts.items() for _ in range(count)],
        "a string, b string",
    )
    assert_rows(
        execution.count_duplicates(df), [(*row, count) for row, count in counts.items()]
    )
    assert_rows(execution.count_duplicates(df.limit(0)), [])


@pytest.mark.parametrize(("count", "width"), [(4_000, 26), (16_000, 26), (4_000, 176)])
def test_count_duplicates_bounds_partition_size_as_input_grows(
    spark, monkeypatch, count, width
):
    monkeypatch.setattr(execution, "TASK_BYTES", 20_000)
    counts_df = execution.count_duplicates(
        spark.range(count).withColumn("text", F.lit("x" * width))
    )
    rows_per_partition = [
        row["count"]
        for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_partition) == count
        and max(rows_per_partition) * (24 + width) < 30_000
    )


@pytest.mark.parametrize("copies", [500, 10_000])
def test_count_duplicates_preaggregates_hot_key_before_shuffle(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(execution, "TASK_BYTES", 20_000)
    counts_df = execution.count_duplicates(
        spark.range(100 + copies, numPartitions=4).selectExpr("least(id, 100) AS n")
    )
    expected = [(n, 1) for n in range(100)] + [(100, copies)]
    assert (
        sum_stage_metric(
            spark, "shuffleWriteRecords", lambda: assert_rows(counts_df, expected)
        )
        < 200
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    cloned_session = execution.clone_session(
        parent_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (parent_session, cloned_session)
    ] == ["8", "3"]
