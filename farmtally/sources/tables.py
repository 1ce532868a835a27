"""Read a data folder's input tables, stored either as ``<table>.parquet`` files or folders, or as imported tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from farmtally import model
from farmtally.execution import run_concurrently
from farmtally.operators.consolidation import consolidate
from farmtally.operators.facts import union_reports, to_facts
from farmtally.sources.csv_tables import read_annual_csv
from farmtally.sources.store import Store, Table

LOOKUP_TABLE = "state_lookup"
REQUESTS_TABLE = "dashboard_requests"
REVISIONS_TABLE = "production_revisions"
# A data folder populated by imports is a table store; this progress key holds its import count.
IMPORT_COUNT = "import_no"


def production_table(commodity: str) -> str:
    """Return the name of a commodity's report table."""
    if commodity not in model.COMMODITIES:
        raise ValueError(
            f"Unknown commodity {commodity!r}; choose from {', '.join(model.COMMODITIES)}"
        )
    return f"{commodity.lower()}_production"


REPORT_TABLES = tuple(map(production_table, model.COMMODITIES))


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over a data folder. Schemas are explicit, so building a plan triggers no Spark job."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def imports(self) -> Store | None:
        """The underlying table store if the data folder was populated by imports, otherwise None."""
        store = Store(self.spark, self.data_dir)
        return store if store.progress(IMPORT_COUNT) else None

    def commodities(self) -> list[str]:
        """Return the commodities imported so far, or all five if the folder does not use imports."""
        return [
            c
            for c in model.COMMODITIES
            if not self.imports or self.imports.has(Table(production_table(c)))
        ]

    def reports(self, commodities: Sequence[str] = ()) -> DataFrame:
        """Return raw reports for the given commodities (default: all available), with a commodity column."""
        tables = {
            c: self._read(production_table(c), model.REPORT_SCHEMA)
            for c in commodities or self.commodities()
        }
        if not tables:
            return self.spark.createDataFrame(
                [], f"commodity string, {model.REPORT_SCHEMA}"
            )
        return union_reports(tables)

    def facts(self, commodities: Sequence[str] = ()) -> DataFrame:
        """Return the reports with their values parsed as numbers."""
        return to_facts(self.reports(commodities))

    def annual(self, commodities: Sequence[str] = ()) -> DataFrame:
        """Compute the consolidated annual table from the reports."""
        return consolidate(self.facts(commodities), self.states())

    def states(self) -> DataFrame:
        return self.spark.read.schema(model.STATE_SCHEMA).parquet(
            self.path_of(LOOKUP_TABLE)
        )

    def deliveries(self) -> DataFrame:
        return self._read("production_files", model.DELIVERY_SCHEMA)

    def revisions(self) -> DataFrame:
        return self._read(REVISIONS_TABLE, model.REVISION_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read(REQUESTS_TABLE, model.REQUEST_SCHEMA)

    def whole_table(self, commodity: str) -> DataFrame:
        """Read all columns of a commodity's table. Raises ValueError if a required column is missing."""
        name = production_table(commodity)
        df = self.spark.read.parquet(self.path_of(name))
        actual_columns = {column.lower() for column in df.columns}
        if missing := [
            column for column in model.REQUIRED_COLUMNS if column not in actual_columns
        ]:
            raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
        return df

    def whole_tables(self) -> dict[str, DataFrame]:
        if not (commodities := self.commodities()):
            raise FileNotFoundError(
                f"No commodity has been imported into {self.data_dir}"
            )
        return dict(
            zip(
                commodities,
                run_concurrently(
                    self.spark, (partial(self.whole_table, c) for c in commodities)
                ),
            )
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    def report_paths(self) -> list[str]:
        return [
            self.path_of(production_table(commodity))
            for commodity in self.commodities()
        ]

    def path_of(self, name: str) -> str:
        """Resolve a table's path. Tables that can't be imported, such as requests, are always plain Parquet."""
        if name in (LOOKUP_TABLE, *REPORT_TABLES) and self.imports:
            return self.imports.paths(Table(name))[0]
        return f"{self.data_dir}/{name}.parquet"


def load_consolidated(spark: SparkSession, source: str) -> DataFrame:
    """Read the consolidated table from a published ``.csv`` file, or compute it from a data folder."""
    return (
        read_annual_csv(spark, str(source))
        if str(source).endswith(".csv")
        else Inputs(spark, source).annual()
    )
