"""Read the input tables as streams and write each micro-batch to a table store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farmtally.execution import clone_session
from farmtally.sources.store import Store
from farmtally.sources.tables import REPORT_TABLES, Inputs

FILES_PER_BATCH = 1_000

# Running totals have low-cardinality keys (e.g. state and year), so a few state store partitions suit any cluster.
STATE_PARTITIONS = 4

# Writes a micro-batch to the store in one commit that includes the given progress.
BatchWriter = Callable[[DataFrame, Mapping[str, int]], None]

_active_queries: list[StreamingQuery] = []


@dataclass(frozen=True)
class StreamInputs(Inputs):
    """The input tables as streaming file sources. The state lookup remains a static DataFrame."""

    files_per_batch: int = FILES_PER_BATCH

    def _read(self, name: str, schema: str) -> DataFrame:
        if name in REPORT_TABLES and self.imports:
            raise ValueError(
                f"The tables in {self.data_dir} are replaced by imports; a stream needs files to be added"
            )
        # The file source rejects a path to a single file, but accepts a glob that matches a file or a folder.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return (
            create_file_stream_reader(self.spark, self.files_per_batch)
            .schema(schema)
            .parquet(pattern)
        )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that includes old files. By default Spark skips any a week older than the latest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a streaming aggregation, so its low shuffle partition count doesn't affect other jobs."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    every: str | None,
    stateful: bool = False,
) -> None:
    """Pass micro-batches to ``write_batch`` until all available data is processed or, with ``every``, until stopped.

    Spark replays interrupted micro-batches, so the batch ID is committed with the tables to make writes
    idempotent. Set ``stateful`` for aggregations, which run in update mode and emit only the changed groups.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress(name, -1)
        if batch_id > last_committed_id:
            write_batch(batch_df, {name: batch_id})
        elif batch_id == last_committed_id:
            # Spark only saves aggregation state if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {name} is behind the tables in {store.folder.path}"
            )

    writer = (
        stream_df.writeStream.foreachBatch(write_idempotently)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", store.folder.path_of(f"_checkpoints/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    query = writer.start()
    _active_queries.append(query)
    try:
        query.awaitTermination()
    finally:
        query.stop()
        _active_queries.remove(query)
    if store.progress(name) is None:
        # No files have arrived yet. Write an empty batch to create the tables with their schemas.
        write_batch(store.spark.createDataFrame([], stream_df.schema), {name: -1})


def get_active_streams() -> list[StreamingQuery]:
    """Return the jobs' active queries across all sessions in this process, so they can be monitored or stopped."""
    return list(_active_queries)
