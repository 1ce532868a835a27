from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farmtally import execution, jobs
from farmtally.sources.deliveries import LEDGER
from farmtally.sources.files import Folder
from farmtally.sources.store import GRACE_SETTING, SHARD, SLICES, Store, Table
from tests.building import make_df
from tests.comparing import assert_rows, get_query_plan, count_rows_read

PLAIN, OTHER = Table("plain"), Table("other")
MAX_BY_KEY_TABLE = Table(
    "highest",
    merge=lambda rows: rows.groupBy("key").agg(F.max("n").alias("n")),
    sliced_by="key",
)


def create_key_value_df(spark, *rows):
    return make_df(spark, rows, "key int, n bigint").coalesce(1)


def test_replace_and_append_are_seen_by_a_later_reader(spark, out):
    store = Store(spark, out)
    store.commit(
        replace={PLAIN: create_key_value_df(spark, (1, 1))},
        append={OTHER: create_key_value_df(spark, (1, 1))},
        progress={"a": 1},
    )
    store.commit(
        replace={PLAIN: create_key_value_df(spark, (2, 2))},
        append={OTHER: create_key_value_df(spark, (None, 2))},
        progress={"b": 2},
    )

    later = Store(spark, out)
    assert_rows(later.read(PLAIN), [(2, 2)])
    assert_rows(later.read(OTHER), [(1, 1), (None, 2)])
    assert (later.progress("a"), later.progress("b"), later.progress("c")) == (
        1,
        2,
        None,
    )


def test_a_failed_write_changes_no_table(spark, out):
    store = Store(spark, out)
    store.commit(replace={PLAIN: create_key_value_df(spark, (1, 1))})
    failing = spark.range(1).select(
        F.lit(1).alias("key"), F.raise_error("broken").cast("bigint").alias("n")
    )
    with pytest.raises(Exception, match="broken"):
        store.commit(
            replace={PLAIN: create_key_value_df(spark, (2, 2)), OTHER: failing},
            progress={"a": 1},
        )

    later = Store(spark, out)
    assert_rows(later.read(PLAIN), [(1, 1)])
    assert not later.has(OTHER) and later.progress("a") is None
    with pytest.raises(FileNotFoundError):
        later.read(OTHER)


def test_a_writer_that_missed_a_commit_is_refused(spark, out):
    first = Store(spark, out)
    second = Store(spark, out)
    first.commit(replace={PLAIN: create_key_value_df(spark, (1, 1))})
    with pytest.raises(FileExistsError):
        second.commit(replace={PLAIN: create_key_value_df(spark, (2, 2))})
    assert_rows(Store(spark, out).read(PLAIN), [(1, 1)])


def test_an_upsert_rewrites_only_the_slices_it_touches_and_is_read_by_a_plain_scan(
    spark, out
):
    store = Store(spark, out)
    store.commit(
        upsert={
            MAX_BY_KEY_TABLE: create_key_value_df(
                spark, (1, 5), (2, 5), (2 + SLICES, 5), (12, 5), (-1, 5)
            )
        }
    )
    before = set(store.read(MAX_BY_KEY_TABLE).inputFiles())
    store.commit(
        upsert={
            MAX_BY_KEY_TABLE: create_key_value_df(
                spark, (2, 9), (2, 7), (-1, 1), (3, 0)
            )
        }
    )
    store.commit(upsert={MAX_BY_KEY_TABLE: create_key_value_df(spark)})

    stored = Store(spark, out).read(MAX_BY_KEY_TABLE)
    assert_rows(stored, [(1, 5), (2, 9), (2 + SLICES, 5), (12, 5), (-1, 5), (3, 0)])
    assert sorted(
        file.split("/")[-2] for file in before & set(stored.inputFiles())
    ) == ["slice=1", "slice=12"]
    assert not any(
        step in get_query_plan(stored) for step in ("Exchange", "Aggregate", "Join")
    )


def test_an_upsert_merges_only_the_changed_keys_and_the_slice_whose_turn_it_is(
    spark, out
):
    def count_merges(rows):
        return rows.groupBy("key").agg((F.max("n") + 1).alias("n"))

    table = Table("counted", merge=count_merges, sliced_by="key", key=("key",))
    store = Store(spark, out)
    store.commit(
        upsert={table: create_key_value_df(spark, (2, 0), (2 + SLICES, 0), (3, 0))}
    )
    store.commit(
        upsert={table: create_key_value_df(spark, (2, 0), (2 + 2 * SLICES, 0))}
    )
    assert_rows(
        store.read(table), [(2, 2), (2 + SLICES, 1), (2 + 2 * SLICES, 1), (3, 1)]
    )

    store.commit(upsert={table: create_key_value_df(spark, (2, 0), (3 + SLICES, 0))})
    assert_rows(
        store.read(table),
        [(2, 3), (2 + SLICES, 2), (2 + 2 * SLICES, 2), (3, 1), (3 + SLICES, 1)],
    )
    assert sum("/slice=2/" in file for file in store.read(table).inputFiles()) == 1


def test_a_large_slice_is_merged_in_shards_of_bounded_size(spark, out, monkeypatch):
    def highest(rows):
        return rows.groupBy("year", "site", SHARD).agg(F.max("n").alias("n"))

    monkeypatch.setattr("farmtally.sources.store.SHARD_ROWS", 500)
    table = Table("sites", merge=highest, sliced_by="year", key=("year", "site"))
    store = Store(spark, out)
    rows = spark.range(4_010).selectExpr(
        "if(id < 4000, 2, 3) AS year", "id % 2000 AS site", "id AS n"
    )
    store.commit(upsert={table: rows})
    files = store.read(table).groupBy(F.input_file_name()).count().collect()
    assert len(files) == 8 + 1 and max(file["count"] for file in files) < 300

    store.commit(
        upsert={table: rows.filter("site < 1000").withColumn("n", F.col("n") + 1)}
    )
    expected = [(2, site, 2_000 + site + (site < 1_000)) for site in range(2_000)]
    assert_rows(
        store.read(table), expected + [(3, site, 4_001 + site) for site in range(10)]
    )


def test_an_upsert_reads_stored_rows_only_to_match_and_to_copy_them(spark, out):
    def highest(rows):
        return rows.groupBy("year", "site", SHARD).agg(F.max("n").alias("n"))

    table = Table("sites", merge=highest, sliced_by="year", key=("year", "site"))
    store = Store(spark, out)
    store.commit(
        upsert={
            table: spark.range(1_000).selectExpr(
                "2 AS year", "nullif(id, 0) AS site", "5L AS n"
            )
        }
    )
    odd = [(2, None, 6), (2, 1, 7), (2, 1, 7), (2, 2, None), (3, 1, None)]
    changes = make_df(spark, odd, "year int, site bigint, n bigint")

    assert (
        count_rows_read(spark, lambda: store.commit(upsert={table: changes}))
        == 2 * 1_000
    )
    assert (
        count_rows_read(spark, lambda: store.commit(upsert={table: changes.limit(0)}))
        == 0
    )
    assert_rows(
        store.read(table),
        [
            (2, None, 6),
            (2, 1, 7),
            (3, 1, None),
            *((2, site, 5) for site in range(2, 1_000)),
        ],
    )


def test_shards_stay_bounded_when_most_stored_rows_are_mistaken_for_matches(
    spark, out, monkeypatch
):
    def note_shard(rows):
        return rows.groupBy("year", "site", SHARD).agg(F.max(SHARD).alias("shard"))

    def sites(count: int):
        return spark.range(count).selectExpr("9 AS year", "id AS site", "0 AS shard")

    monkeypatch.setattr("farmtally.sources.store.SHARD_ROWS", 500)
    # With this setting, one task copies all of the slice's files.
    store = Store(
        execution.clone_session(spark, {"spark.sql.files.minPartitionNum": "1"}), out
    )
    table = Table("sites", merge=note_shard, sliced_by="year", key=("year", "site"))
    store.commit(upsert={table: sites(5_000)})
    store.commit(upsert={table: sites(1)})

    for helper in (execution.split_by_keys, execution.false_match_bound):
        monkeypatch.setattr(
            f"farmtally.sources.store.{helper.__name__}", partial(helper, words=1)
        )
    store.commit(upsert={table: sites(300)})
    sizes = [
        shard["count"] for shard in store.read(table).groupBy("shard").count().collect()
    ]
    assert sum(sizes) == 5_000 and max(sizes) <= 500


def test_a_very_frequent_key_is_reduced_before_it_reaches_its_shard(
    spark, out, monkeypatch
):
    def highest_of_how_many(rows):
        return rows.groupBy("key", SHARD).agg(
            F.max("n").alias("n"), F.count("*").alias("met")
        )

    monkeypatch.setattr("farmtally.sources.store.SHARD_ROWS", 500)
    table = Table("met", merge=highest_of_how_many, sliced_by="key", key=("key",))
    store = Store(spark, out)
    store.commit(
        upsert={
            table: spark.range(2_000).selectExpr(
                "if(id < 3, 1, 2) AS key", "id AS n", "1L AS met"
            )
        }
    )
    assert_rows(store.read(table), [(1, 2, 3), (2, 1_999, 1)])


def test_a_table_can_be_emptied_and_refilled_in_one_commit(spark, out):
    store = Store(spark, out)
    store.commit(
        upsert={MAX_BY_KEY_TABLE: create_key_value_df(spark, (1, 5), (2, 5))},
        append={PLAIN: create_key_value_df(spark, (1, 1))},
    )
    store.commit(
        upsert={MAX_BY_KEY_TABLE: create_key_value_df(spark, (1, 0))},
        emptied=(MAX_BY_KEY_TABLE, PLAIN, OTHER),
    )
    assert_rows(store.read(MAX_BY_KEY_TABLE), [(1, 0)])
    assert_rows(store.read(PLAIN), [])


@pytest.fixture
def end_grace(spark):
    yield lambda: spark.conf.set(GRACE_SETTING, 0)
    spark.conf.unset(GRACE_SETTING)


def test_superseded_parts_go_by_age_and_a_writer_removes_only_its_own(
    spark, out, end_grace
):
    def versions() -> list[int]:
        return sorted(
            int(part.name[:10]) for part in Path(out, "plain", "_versions").iterdir()
        )

    Store(spark, out).commit(replace={PLAIN: create_key_value_df(spark, (0, 0))})
    store = Store(spark, out)
    (earlier_run,) = store.paths(PLAIN)
    for n in range(3):
        store.commit(replace={PLAIN: create_key_value_df(spark, (n, n))})
    for _ in range(30):
        store.commit()
    assert versions() == [1, 2, 3, 4] and store.expired_paths() == []

    end_grace()
    store.commit()
    assert versions() == [1, 4]
    assert_rows(jobs.expired_versions(spark, out), [(earlier_run,)])


def test_what_a_stopped_run_wrote_expires_with_the_next_commit(
    spark, out, stopped_at_commit
):
    store = Store(spark, out)
    store.commit(append={PLAIN: create_key_value_df(spark, (0, 0))})
    with stopped_at_commit(1):
        Store(spark, out).commit(append={PLAIN: create_key_value_df(spark, (1, 1))})
    assert store.expired_paths() == []
    store.commit(append={PLAIN: create_key_value_df(spark, (2, 2))})
    assert_rows(spark.read.parquet(*store.expired_paths()), [(1, 1)])


def test_a_plain_parquet_reader_cannot_add_versions_together(spark, out):
    for _ in range(3):
        Store(spark, out).commit(replace={PLAIN: create_key_value_df(spark, (1, 1))})
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.option("recursiveFileLookup", True).parquet(f"{out}/plain")
    assert_rows(spark.read.parquet(*Store(spark, out).paths(PLAIN)), [(1, 1)])


def test_appended_parts_can_be_compacted(spark, out):
    for n in range(3):
        Store(spark, out).commit(append={LEDGER: create_key_value_df(spark, (n, n))})
    assert_rows(jobs.compact_table(spark, out, LEDGER.name), [(0, 0), (1, 1), (2, 2)])
    assert len(Store(spark, out).paths(LEDGER)) == 1


def test_a_folder_never_discards_what_it_did_not_make(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()
