"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A numbered JSON manifest then records the folders, or *parts*, that
make up each table, along with each job's progress. Readers see the previous snapshot until the manifest exists,
so a job can be interrupted at any point and rerun. A store supports only one writer at a time.

Parts live under ``<table>/_versions``. Parquet readers skip underscore-prefixed names, so they can't mix versions.
"""

import json
import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farmtally.execution import (
    false_match_bound,
    resolve_output_dir,
    run_concurrently,
    clone_session,
    split_by_keys,
)
from farmtally.sources.files import Folder

# Session config key and default for the grace period during which superseded parts remain readable.
GRACE_SETTING = "spark.farmtally.graceSeconds"
GRACE_SECONDS = 3_600
# Values map to slices (on-disk partitions) modulo this number, so mistyped years can't create unbounded folders.
SLICES = 32
# Slices are merged in shards of about this many rows, so a task can sort one in memory. Also the row limit per file.
SHARD, SHARD_ROWS = "_shard", 1_000_000
# Number of hash buckets per slice. Row counts per bucket are used to detect hot keys.
BUCKETS = 64


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Overwrite-only tables can be partitioned with ``partition_by``.

    Tables that support upserts define a ``merge`` function that reduces its input to one row per key, with the same
    result regardless of row order or batching. If ``sliced_by`` names an integer key column, an upsert rewrites
    only the affected slices; the key must then be non-null. If ``key`` is also set, unchanged rows in those slices
    are copied without a shuffle, except in one slice per commit.

    For sliced tables, the input to ``merge`` is partitioned by an extra ``SHARD`` column derived from the key.
    A merge that also groups by this column needs no additional shuffle.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    sliced_by: str | None = None
    key: tuple[str, ...] = ()


Changes = Mapping[Table, DataFrame] | None
_TableEntry = tuple[str, dict]


class Store:
    """The tables under one folder, as of the latest commit. Uses a new folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_dir(spark, path))
        self._state = {"number": 0, "tables": {}, "progress": {}, "superseded": {}}
        if latest_manifest := self.folder.last_name("_commits"):
            self._state |= json.loads(
                self.folder.read_text(f"_commits/{latest_manifest}")
            )

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def progress(self, name: str, default=None):
        """Return the most recently committed progress value for ``name``."""
        return self._state["progress"].get(name, default)

    def paths(self, table: Table) -> list[str]:
        """Return the Parquet folders that make up the table's current snapshot."""
        return [self.folder.path_of(part) for part in self._entry(table)["parts"]]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot with a plain Parquet scan."""
        return self._scan(table, self._entry(table)["parts"])

    def commit(
        self,
        replace: Changes = None,
        append: Changes = None,
        upsert: Changes = None,
        progress: Mapping[str, object] | None = None,
        emptied: Iterable[Table] = (),
    ) -> None:
        """Write all changes concurrently, then commit them atomically together with ``progress``.

        Tables in ``emptied`` have their existing rows truncated as part of the same commit.
        """
        tables = self._state["tables"] | {
            t.name: self._entry(t) | {"parts": []} for t in emptied if self.has(t)
        }
        parts = {name: entry["parts"] for name, entry in tables.items()}
        writes = [
            partial(self._add, table, df, []) for table, df in (replace or {}).items()
        ]
        for write_fn, changes in ((self._add, append), (self._upsert, upsert)):
            writes += [
                partial(write_fn, table, changes[table], parts.get(table.name, []))
                for table in changes or ()
            ]
        tables |= dict(run_concurrently(self.spark, writes))

        superseded = self._in_grace() | dict.fromkeys(
            _versions(self._state["tables"]) - _versions(tables), time.time()
        )
        for version in self._state["superseded"].keys() - superseded.keys():
            self.folder.discard(version)
        progress = self._state["progress"] | dict(progress or {})
        state = {
            "number": self._state["number"] + 1,
            "tables": tables,
            "progress": progress,
            "superseded": superseded,
        }
        self.folder.create_text(
            f"_commits/{self._next_number()}.json", json.dumps(state)
        )
        logging.getLogger(__name__).info(
            "Commit %d in %s", state["number"], self.folder.path
        )
        self._state = state

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a single table and read it back."""
        self.commit(replace={table: df})
        return self.read(table)

    def expired_paths(self) -> list[str]:
        """Return unreferenced version folders outside the grace period. A writer deletes only those it created."""
        retained = {*_versions(self._state["tables"]), *self._in_grace()}
        next_commit = self._next_number()
        folders = (f"{table}/_versions" for table in self._state["tables"])
        versions = (
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.names(folder)
            if name < next_commit
        )
        return [
            self.folder.path_of(version)
            for version in versions
            if version not in retained
        ]

    def _in_grace(self) -> dict[str, float]:
        cutoff = time.time() - float(
            self.spark.conf.get(GRACE_SETTING, str(GRACE_SECONDS))
        )
        return {
            version: timestamp
            for version, timestamp in self._state["superseded"].items()
            if timestamp > cutoff
        }

    def _next_number(self) -> str:
        return f"{self._state['number'] + 1:010d}"

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table.name} has been committed in {self.folder.path}"
            )
        return self._state["tables"][table.name]

    @cached_property
    def _copying_session(self) -> SparkSession:
        """A session whose tasks keep one file writer open per slice, which avoids sorting and spilling their input."""
        return clone_session(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(SLICES + 1)}
        )

    def _scan(
        self, table: Table, parts: list[str], spark: SparkSession | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        return (
            (spark or self.spark)
            .read.schema(schema)
            .parquet(*map(self.folder.path_of, parts))
            .select(*schema.names)
        )

    def _add(self, table: Table, df: DataFrame, parts: list[str]) -> _TableEntry:
        df = (
            _with_slice(table, df).hint("rebalance", "slice").drop("slice")
            if table.sliced_by
            else df
        )
        return self._write(table, df, parts)

    def _write(self, table: Table, df: DataFrame, parts: list[str]) -> _TableEntry:
        version = self.folder.reserve(f"{table.name}/_versions/{self._next_number()}-")
        if table.sliced_by:
            writer = (
                _with_slice(table, df)
                .write.partitionBy("slice")
                .option("maxRecordsPerFile", SHARD_ROWS)
            )
            writer.parquet(self.folder.path_of(version))
            new_parts = [
                f"{version}/{name}"
                for name in self.folder.names(version)
                if name.startswith("slice=")
            ]
        else:
            df.write.partitionBy(*table.partition_by).parquet(
                self.folder.path_of(version)
            )
            new_parts = [version]
        return table.name, {"schema": df.schema.jsonValue(), "parts": parts + new_parts}

    def _upsert(
        self, table: Table, changes_df: DataFrame, parts: list[str]
    ) -> _TableEntry:
        affected_parts, bucket_counts = parts, _count_rows_per_bucket(table, changes_df)
        if table.sliced_by:
            slice_suffixes = tuple(
                {f"/slice={bucket // BUCKETS}" for bucket in bucket_counts}
            )
            affected_parts = [part for part in parts if part.endswith(slice_suffixes)]
        # Copying keeps increasing a slice's file count, so slices are compacted round-robin with a full merge.
        compaction_suffix = f"/slice={self._state['number'] % SLICES}"
        incremental_parts = [
            part
            for part in affected_parts
            if table.key and not part.endswith(compaction_suffix)
        ]
        unchanged_df = None
        if incremental_parts:
            existing_df = self._scan(table, incremental_parts, self._copying_session)
            matched_df, unchanged_df = split_by_keys(existing_df, changes_df, table.key)
            changes_df = changes_df.unionByName(matched_df)
            bucket_counts += _estimate_max_matches(
                bucket_counts, existing_df.inputFiles()
            )
        if full_merge_parts := [
            part for part in affected_parts if part not in incremental_parts
        ]:
            existing_df = self._scan(table, full_merge_parts)
            changes_df = changes_df.unionByName(existing_df)
            bucket_counts += _count_rows_per_bucket(table, existing_df)
        merged_df = (
            _merge_in_shards(table, changes_df, bucket_counts)
            if table.sliced_by
            else table.merge(changes_df)
        )
        # Order matters: a union runs in the session of its left DataFrame.
        result_df = (
            merged_df if unchanged_df is None else unchanged_df.unionByName(merged_df)
        )
        return self._write(
            table, result_df, [part for part in parts if part not in affected_parts]
        )


def _count_rows_per_bucket(table: Table, df: DataFrame) -> Counter[int]:
    """Count the rows in each bucket. Unsliced tables have no buckets."""
    if not table.sliced_by:
        return Counter()
    return Counter(
        dict(df.groupBy(_bucket_id(table)).count().dropna().take(SLICES * BUCKETS))
    )


def _estimate_max_matches(
    change_counts: Counter[int], files: list[str]
) -> Counter[int]:
    """Estimate an upper bound on the existing rows matched in each bucket, without reading the files.

    Each change matches at most one row, and a fraction of the remaining rows are false positives.
    """
    false_positive_rate = false_match_bound(change_counts.total())
    match_counts = Counter()
    files_per_slice = Counter(file.split("/")[-2] for file in files)
    for bucket in range(SLICES * BUCKETS):
        estimated_rows = (
            files_per_slice[f"slice={bucket // BUCKETS}"] * SHARD_ROWS / BUCKETS
        )
        match_counts[bucket] = math.ceil(
            min(
                estimated_rows,
                change_counts[bucket] + false_positive_rate * estimated_rows,
            )
        )
    return match_counts


def _merge_in_shards(
    table: Table, df: DataFrame, bucket_counts: Counter[int]
) -> DataFrame:
    """Merge rows with a single shuffle that co-locates each key's rows and limits each task to one slice.

    ``bucket_counts`` determines the number of shards per slice; the counts may be overestimates.
    """
    slice_id = _slice_id(table).cast("int")
    key_hash = _key_hash(table)
    bucket_id = _bucket_id(table)
    slice_sizes = [
        sum(bucket_counts[n * BUCKETS + offset] for offset in range(BUCKETS))
        for n in range(SLICES)
    ]
    shard_counts = [math.ceil(size / SHARD_ROWS) for size in slice_sizes]
    *shard_offsets, num_partitions = accumulate(shard_counts, initial=0)
    shard_id = (
        F.lit(shard_offsets)[slice_id]
        + F.pmod(key_hash, F.greatest(F.lit(shard_counts)[slice_id], F.lit(1)))
    ).cast("int")

    # Pre-aggregate buckets with hot keys map-side, so that they don't skew their shards.
    if skewed_buckets := [
        bucket
        for bucket, count in bucket_counts.items()
        if count > slice_sizes[bucket // BUCKETS] / BUCKETS + SHARD_ROWS
    ]:
        preaggregated_df = table.merge(
            df.filter(bucket_id.isin(skewed_buckets)).withColumn(SHARD, shard_id)
        ).drop(SHARD)
        df = df.filter(~bucket_id.isin(skewed_buckets)).unionByName(preaggregated_df)
    return table.merge(
        df.withColumn(SHARD, shard_id).repartitionById(
            max(num_partitions, 1), F.col(SHARD)
        )
    ).drop(SHARD)


def _slice_id(table: Table) -> Column:
    return F.pmod(table.sliced_by, F.lit(SLICES))


def _key_hash(table: Table) -> Column:
    return F.xxhash64(*(table.key or [table.sliced_by]))


def _bucket_id(table: Table) -> Column:
    return _slice_id(table).cast("int") * BUCKETS + F.pmod(
        _key_hash(table), F.lit(BUCKETS)
    )


def _with_slice(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumn("slice", _slice_id(table))


def _versions(tables: dict) -> set[str]:
    return {
        part.partition("/slice=")[0]
        for entry in tables.values()
        for part in entry["parts"]
    }
