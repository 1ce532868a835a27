"""Jobs that ingest delivered files and clean the stored tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farmtally.model import COMMODITIES
from farmtally.operators import delivery_lines
from farmtally.operators.facts import (
    FACT_COLUMNS,
    clean_values,
    union_reports,
    to_facts,
)
from farmtally.sources.arrivals import save_if_stale
from farmtally.sources.csv_tables import read_production_csv, read_state_lookup
from farmtally.sources.deliveries import (
    FILE_FACTS,
    REJECTED_LINES,
    load_deliveries,
    read_inbox,
)
from farmtally.sources.files import Folder
from farmtally.sources.store import Store, Table
from farmtally.sources.tables import (
    IMPORT_COUNT,
    LOOKUP_TABLE,
    REPORT_TABLES,
    Inputs,
    production_table,
)

STATE_LOOKUP = Table(LOOKUP_TABLE)
FACTS = Table("facts", partition_by=("commodity",))
WORKING_COPIES = {
    commodity: Table(production_table(commodity)) for commodity in COMMODITIES
}

_log = logging.getLogger(__name__)


def import_csv_tables(
    spark: SparkSession, csv_dir: str, data_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Import any of ``state_lookup.csv``, ``milk_production.csv`` and so on, and return the data folder's reports.

    Each delivered table replaces the stored one, all of them in one step, and the others stay as they are. A data
    folder that holds plain Parquet tables is refused. Without ``line_breaks`` in values, files are read faster.
    """
    csv_folder = Folder(spark, csv_dir)
    store = Store(spark, data_dir)
    if any(
        store.folder.exists(f"{name}.parquet")
        for name in (LOOKUP_TABLE, *REPORT_TABLES)
    ):
        raise FileExistsError(f"{data_dir} holds tables that weren't imported")
    readers = dict.fromkeys(
        REPORT_TABLES, partial(read_production_csv, line_breaks=line_breaks)
    )
    tables = {
        Table(name): read(spark, csv_folder.path_of(f"{name}.csv"))
        for name, read in (readers | {LOOKUP_TABLE: read_state_lookup}).items()
        if csv_folder.exists(f"{name}.csv")
    }
    if not tables:
        raise FileNotFoundError(f"{csv_dir} has no CSV file named after a table")
    store.commit(
        replace=tables, progress={IMPORT_COUNT: store.progress(IMPORT_COUNT, 0) + 1}
    )
    if missing_commodities := _find_absent_commodities(spark, data_dir):
        _log.warning(
            "Still absent from %s: %s", data_dir, ", ".join(missing_commodities)
        )
    return Inputs(spark, data_dir).reports()


def absent_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities not yet imported into ``data_dir`` and therefore missing from its totals."""
    return spark.createDataFrame(
        [(name,) for name in _find_absent_commodities(spark, data_dir)],
        "commodity string",
    )


def load_production_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files with varying schemas into one typed fact table.

    Rejected lines are quarantined. Reruns against the same output are incremental and load only new deliveries.
    """
    store = Store(spark, output_dir)
    load_deliveries(store, Inputs(spark, data_dir).deliveries())
    return store.read(FILE_FACTS)


def load_inbox(
    spark: SparkSession, inbox_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files like ``load_production_files``, but from per-commodity directories instead of a table."""
    store = Store(spark, output_dir)
    load_deliveries(store, read_inbox(spark, inbox_dir))
    return store.read(FILE_FACTS)


def quarantine_file_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate delivered files without loading them, and save each rejected line with its location and reason."""
    lines = delivery_lines.parse_and_validate_lines(
        Inputs(spark, data_dir).deliveries()
    )
    return Store(spark, output_dir).save(REJECTED_LINES, delivery_lines.rejected(lines))


def load_lookup_file(
    spark: SparkSession, lookup_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Load the state lookup from a CSV file into a table."""
    return Store(spark, output_dir).save(
        STATE_LOOKUP, read_state_lookup(spark, lookup_csv)
    )


def clean_production_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save working copies of the five production tables, then strip thousands separators from their values.

    Each step is one atomic commit, so an interrupted run leaves no partial tables and the next run resumes.
    """
    store = Store(spark, output_dir)
    if store.progress("working_copies") is None:
        tables = Inputs(spark, data_dir).whole_tables()
        copies = {WORKING_COPIES[commodity]: df for commodity, df in tables.items()}
        store.commit(replace=copies, progress={"working_copies": "copied"})
    if store.progress("working_copies") == "copied":
        cleaned = {
            table: clean_values(store.read(table)) for table in WORKING_COPIES.values()
        }
        store.commit(replace=cleaned, progress={"working_copies": "cleaned"})
    reports = union_reports(
        {commodity: store.read(table) for commodity, table in WORKING_COPIES.items()}
    )
    return reports.select(
        "commodity", "year", "period", "state_ansi", "site_id", "received_at", "value"
    )


def build_production_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    withheld_as_zero: bool = True,
) -> DataFrame:
    """Union the five raw tables into a typed fact table, partitioned by commodity, with withheld values flagged.

    A rerun overwrites the table if any input has changed.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    facts = to_facts(union_reports(inputs.whole_tables()), withheld_as_zero).select(
        *FACT_COLUMNS
    )
    return save_if_stale(
        store, FACTS, lambda: facts, inputs.report_paths(), withheld_as_zero
    )


def _find_absent_commodities(spark: SparkSession, data_dir: str) -> list[str]:
    stored = Inputs(spark, data_dir).commodities()
    return [commodity for commodity in COMMODITIES if commodity not in stored]
