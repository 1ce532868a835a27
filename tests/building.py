"""Helpers for building small test DataFrames and data directories."""

import os
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farmtally import model
from farmtally.operators.facts import to_facts
from farmtally.sources.tables import REPORT_TABLES, REVISIONS_TABLE, production_table

STATES = (("ALDER", 1), ("BIRCH", 2), ("CEDAR", 3), ("DOGWOOD", 4))

_TABLES = {
    c.lower(): (production_table(c), model.REPORT_SCHEMA) for c in model.COMMODITIES
} | {
    "states": ("state_lookup", model.STATE_SCHEMA),
    "files": ("production_files", model.DELIVERY_SCHEMA),
    "revisions": ("production_revisions", model.REVISION_SCHEMA),
    "requests": ("dashboard_requests", model.REQUEST_SCHEMA),
}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_report(year, period, value, state=1, site=1, received="2020-01-01") -> tuple:
    return (
        year,
        period,
        state,
        None if value is None else str(value),
        site,
        at(received),
    )


def make_revision(
    revision_id,
    kind,
    value,
    revised_at,
    site=1,
    commodity="Milk",
    year=2020,
    period="JAN",
    state=1,
) -> tuple:
    return (
        revision_id,
        commodity,
        site,
        year,
        period,
        state,
        kind,
        value,
        at(revised_at),
        at(revised_at),
    )


def make_delivery(
    file_id, text, commodity="Honey", name=None, received="2020-01-01"
) -> tuple:
    return (file_id, name or f"{file_id}.csv", commodity, at(received), text)


def make_request(
    request_id,
    states=None,
    commodities=None,
    years=(None, None),
    grid=None,
    kind="view",
) -> tuple:
    return (request_id, at("2024-01-01"), kind, states, commodities, *years, grid)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def facts(spark: SparkSession, **reports: Iterable[tuple]) -> DataFrame:
    """Build a facts DataFrame from reports keyed by commodity, e.g. ``facts(spark, milk=[...])``."""
    rows = [
        (commodity.title(), *row)
        for commodity, report_rows in reports.items()
        for row in report_rows
    ]
    return to_facts(make_df(spark, rows, f"commodity string, {model.REPORT_SCHEMA}"))


def annual(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, model.ANNUAL_SCHEMA)


def states(spark: SparkSession, rows: Iterable[tuple] = STATES) -> DataFrame:
    return make_df(spark, rows, model.STATE_SCHEMA)


def make_data_dir(parent_dir: Path, **tables: Iterable[tuple]) -> str:
    """Create a data directory with the given rows. Other tables are empty, except for a small state lookup."""
    data_dir = str(parent_dir / "data")
    append_rows(
        data_dir, **({name: [] for name in _TABLES} | {"states": STATES} | tables)
    )
    return data_dir


def append_rows(data_dir: str, **tables: Iterable[tuple]) -> None:
    """Append rows to each given table as a new Parquet file."""
    for key, rows in tables.items():
        name, schema = _TABLES[key]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(_to_arrow_table(rows, schema), table_dir / "_arriving")
        (table_dir / "_arriving").rename(file)


def write_sample_in_two_batches(sample_dir: Path, data_dir: str) -> Iterator[None]:
    """Write the first 90% of a sample's reports and revisions, then the rest, yielding after each batch."""
    for file in ("most.parquet", "the rest [1].parquet"):
        for name in (*REPORT_TABLES, REVISIONS_TABLE):
            rows = pq.read_table(sample_dir / f"{name}.parquet")
            table_dir = Path(data_dir, f"{name}.parquet")
            split_index = len(rows) * 9 // 10
            batch = rows[split_index:] if table_dir.exists() else rows[:split_index]
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(batch, table_dir / file)
        shutil.copyfile(
            sample_dir / "state_lookup.parquet", Path(data_dir, "state_lookup.parquet")
        )
        yield


@contextmanager
def unreadable(file: Path) -> Iterator[None]:
    """Temporarily zero out a file, preserving its size and mtime, so that a job fails if it rereads the file."""
    content = file.read_bytes()
    file_stat = file.stat()

    def overwrite(replacement: bytes) -> None:
        file.write_bytes(replacement)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite(bytes(len(content)))
    yield
    overwrite(content)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
