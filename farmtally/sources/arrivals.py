"""File tracking for incremental ingestion.

Reports arrive late and out of order, so new rows are identified by source file rather than by a timestamp
watermark. A job records the files it has ingested in the same commit as its output.
"""

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally import __version__
from farmtally.sources.files import Folder
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import Inputs

INGESTED_FILES = Table("taken_files")

_FILE_SCHEMA = pa.schema(
    {
        "table": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)


class _FileInfo(NamedTuple):
    """Input file metadata. ``name`` is relative to the table path, and empty for a single-file table."""

    table: str
    name: str
    size: int
    modified: int


class IncrementalInputs:
    """Tracks input files not yet ingested into a store. Like Spark's file index, it holds one entry per file.

    Rows from an ingested file cannot be retracted if that file is later modified or deleted. This triggers a full
    refresh: ``starts_over`` is true and every file is treated as new. Pass ``start_over`` to force one.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        tables: Sequence[str],
        start_over: bool = False,
    ):
        self._inputs = inputs
        available_tables = [
            table
            for table in tables
            if not inputs.imports or inputs.imports.has(Table(table))
        ]
        current_files = _list_files(
            inputs.spark,
            {table: inputs.path_of(table) for table in available_tables or tables},
        )
        ingested_files = (
            _collect_files(store.read(INGESTED_FILES))
            if store.has(INGESTED_FILES)
            else set()
        )
        self.starts_over = (
            start_over or not ingested_files or not ingested_files <= current_files
        )
        self._new = sorted(
            current_files if self.starts_over else current_files - ingested_files
        )

    def any_in(self, tables: Sequence[str]) -> bool:
        """Return whether any of the tables has new files or a full refresh is required."""
        return self.starts_over or any(file.table in tables for file in self._new)

    def inputs(self) -> Inputs:
        """Return the input tables restricted to their new files."""
        return _FileSubsetInputs(self._inputs.spark, self._inputs.data_dir, self._new)

    def taken(self, tables: Sequence[str]) -> dict[Table, DataFrame]:
        """Return the rows a commit must append to mark the tables' new files as ingested."""
        files = pa.Table.from_pylist(
            [file._asdict() for file in self._new if file.table in tables], _FILE_SCHEMA
        )
        return {INGESTED_FILES: self._inputs.spark.createDataFrame(files).coalesce(1)}


def fingerprint_files(
    spark: SparkSession, paths: Sequence[str], *settings: object
) -> str:
    """Hash the settings and the name, size and modification time of every file under the paths."""
    files = sorted(
        _list_files(spark, {str(index): path for index, path in enumerate(paths)})
    )
    return hashlib.sha256(repr((files, settings)).encode()).hexdigest()


def save_if_stale(
    store: Store,
    table: Table,
    build: Callable[[], DataFrame],
    paths: Sequence[str],
    *settings: object
) -> DataFrame:
    """Overwrite a table unless its input files, settings and package version are unchanged since the last build.

    This avoids recomputing the table and storing a duplicate copy on a no-op rerun.
    """
    fingerprint = fingerprint_files(store.spark, paths, __version__, *settings)
    if store.progress(table.name) != fingerprint:
        store.commit(replace={table: build()}, progress={table.name: fingerprint})
    return store.read(table)


@dataclass(frozen=True)
class _FileSubsetInputs(Inputs):
    files: Sequence[_FileInfo] = ()

    def _read(self, name: str, schema: str) -> DataFrame:
        root = self.path_of(name)
        file_names = [file.name for file in self.files if file.table == name]
        reader = self.spark.read.schema(schema).options(
            **({"basePath": root} if any(file_names) else {})
        )
        # Spark treats paths as glob patterns, so escape special characters in file names.
        return reader.parquet(
            *(
                root + re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file_name)
                for file_name in file_names
            )
        )


def _list_files(spark: SparkSession, paths: Mapping[str, str]) -> set[_FileInfo]:
    def list_table_files(table: str, path: str) -> DataFrame:
        root = Folder(spark, path).path
        relative_path = F.substr(F.col("path"), F.lit(len(root) + 1))
        files = spark.read.format("binaryFile").load(root)
        return files.select(
            F.lit(table), relative_path, "length", F.unix_millis("modificationTime")
        )

    return _collect_files(
        reduce(DataFrame.union, map(list_table_files, paths, paths.values()))
    )


def _collect_files(files_df: DataFrame) -> set[_FileInfo]:
    return set(map(_FileInfo, *files_df.toArrow().to_pydict().values()))
