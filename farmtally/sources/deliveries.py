"""Ingest delivered CSV files into a fact table, a quarantine table and an ingestion ledger."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from farmtally.execution import broadcast_if_small, get_task_count
from farmtally.model import COMMODITIES
from farmtally.operators import delivery_lines
from farmtally.sources.files import Folder
from farmtally.sources.store import Store, Table

FILE_FACTS = Table("file_facts")
REJECTED_LINES = Table("rejected_lines")
LEDGER = Table("ledger")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECURSIVE_CSV_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]",
}


def read_inbox(
    spark: SparkSession, inbox_dir: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read the CSV files under ``<inbox_dir>/milk``, ``<inbox_dir>/cheese``, etc., one row per delivery.

    ``file_id`` is a hash of the file's relative path and content, so the inbox can be moved or reprocessed
    without creating duplicates, while new content under an existing name counts as a new delivery.
    If ``stream_reader`` is given, return a stream over the commodity folders that exist at startup.
    """
    inbox = Folder(spark, inbox_dir)
    available_commodities = [
        commodity for commodity in COMMODITIES if inbox.exists(commodity.lower())
    ]
    if not available_commodities:
        raise FileNotFoundError(f"{inbox_dir} has no folder named after a commodity")
    reader = (
        (stream_reader or spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_RECURSIVE_CSV_OPTIONS)
    )
    delivery_dfs = (
        _to_deliveries(reader.load(inbox.path_of(name.lower())), inbox, name)
        for name in available_commodities
    )
    return reduce(DataFrame.unionByName, delivery_dfs)


def load_deliveries(
    store: Store, deliveries: DataFrame, progress: Mapping[str, object] | None = None
) -> None:
    """Load the deliveries that are not yet recorded in the ledger.

    Each file is parsed once and staged in the store's folder, so the result survives executor loss. Facts, rejected
    lines and ledger entries are derived from the staged data and committed together, so each file loads atomically.
    """
    num_tasks = get_task_count(deliveries)
    if store.has(LEDGER):
        deliveries = _filter_new_deliveries(deliveries, store.read(LEDGER))
    validated_df = delivery_lines.parse_and_validate_lines(deliveries, num_tasks)
    with store.folder.draft() as staging_name:
        validated_df.write.parquet(
            path := store.folder.path_of(f"{staging_name}/lines")
        )
        staged_df = store.spark.read.schema(validated_df.schema).parquet(path)
        tables = {
            FILE_FACTS: delivery_lines.get_accepted_facts(staged_df),
            REJECTED_LINES: delivery_lines.rejected(staged_df),
            LEDGER: delivery_lines.build_ledger(staged_df),
        }
        store.commit(append=tables, progress=progress)


def _filter_new_deliveries(deliveries: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return deliveries missing from the ledger. The anti-join uses only the keys to avoid shuffling file contents."""
    join_keys = ["file_id", "file_name"]
    new_keys_df = deliveries.select(*join_keys).join(ledger_df, join_keys, "left_anti")
    return deliveries.join(broadcast_if_small(new_keys_df), join_keys, "left_semi")


def _to_deliveries(files_df: DataFrame, inbox: Folder, commodity: str) -> DataFrame:
    relative_path = F.substr(F.col("path"), F.lit(len(inbox.path) + 2))
    return files_df.select(
        F.xxhash64(relative_path, "content").alias("file_id"),
        relative_path.alias("file_name"),
        F.lit(commodity).alias("commodity"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )
