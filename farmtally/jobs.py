"""Job registry and the SQL specifications of job results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farmtally.plans import (
    consolidation,
    dashboard,
    learning,
    loading,
    quality,
    questions,
    revisions,
    sites,
    states,
)
from farmtally.sources.store import Store, Table
from farmtally.streaming import reports, totals

_MODULES = (
    loading,
    consolidation,
    questions,
    dashboard,
    quality,
    revisions,
    states,
    sites,
    learning,
    totals,
    reports,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return discover_jobs(*_MODULES) | {
        job.__name__: job for job in (stored_table, compact_table, expired_versions)
    }


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def stored_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read a table from a job's output directory, such as a quarantine, ledger or model error table."""
    return Store(spark, output_dir).read(_get_table(table))


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a table appended to by many runs or micro-batches into a few large files. Stop its job first."""
    if _get_table(table).merge:
        raise ValueError(f"{table} is already rewritten whenever it changes")
    return Store(spark, output_dir).save(
        _get_table(table), stored_table(spark, output_dir, table)
    )


def expired_versions(spark: SparkSession, output_dir: str) -> DataFrame:
    """List directories from earlier runs that no table or reader still needs, so they can be cleaned up."""
    return spark.createDataFrame(
        [(path,) for path in Store(spark, output_dir).expired_paths()], "path string"
    )


def load_sql_specifications() -> dict[str, str]:
    """Map job names to DuckDB queries over the input tables that reproduce each job's result with default parameters.

    Sampling, approximation and ML jobs have no specification. A SQL file may select from the CTEs in ``_terms.sql``
    and from other jobs; both are inlined in the returned queries.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("farmtally.plans", "farmtally.streaming")
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
    shared_ctes = sql_by_name.pop("_terms")
    job_ref_pattern = re.compile(rf"FROM ({'|'.join(sql_by_name)})\b")

    def expand_query(name: str) -> str:
        return job_ref_pattern.sub(
            lambda match: f"FROM (\n{expand_query(match[1])})", sql_by_name[name]
        )

    return {
        name: f"{shared_ctes}SELECT * FROM (\n{expand_query(name)})"
        for name in sorted(sql_by_name)
    }


def _get_table(name: str) -> Table:
    tables = {
        obj.name: obj
        for module in _MODULES
        for obj in vars(module).values()
        if isinstance(obj, Table)
    }
    tables |= {table.name: table for table in loading.WORKING_COPIES.values()}
    if name not in tables:
        raise ValueError(
            f"No job keeps a table {name!r}; choose from {', '.join(sorted(tables))}"
        )
    return tables[name]
