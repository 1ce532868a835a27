"""Cluster execution helpers: the shared working directory, reliable checkpoints and size-checked broadcasts."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from statistics import median
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 << 20
# Maximum number of 64-bit words in a Bloom filter bitmap, stored one per row.
BITMAP_WORDS = 1 << 20
# Approximate maximum input bytes per deduplication task, small enough to sort in memory.
TASK_BYTES = 128 << 20
# Row sizes are summed per hash bucket. A bucket above the median by this fraction of TASK_BYTES contains a hot key.
ROW_BUCKETS, CROWDED_SHARE = 1_024, 1 / 16

T = TypeVar("T")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="farmtally-"))
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint root."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_checkpoint_root(spark).rstrip('/')}/farmtally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, so it survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its estimated size is within ``byte_limit``.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    checkpointed_df = checkpoint(rows)
    (size_bytes,) = checkpointed_df.agg(
        F.sum(_estimate_size_bytes(F.struct("*"), checkpointed_df.schema))
    ).first()
    return (
        F.broadcast(checkpointed_df)
        if (size_bytes or 0) <= byte_limit
        else checkpointed_df
    )


def split_by_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str], words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``others`` and definite non-matches.

    The keys of ``others`` are broadcast as a fixed-size Bloom filter, in which each key sets two bits of one word.
    The false positive rate grows as the filter fills: about 0.2% for a million keys.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in key)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(words))
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = F.broadcast(
        others.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def false_match_bound(keys: int, words: int = BITMAP_WORDS) -> float:
    """Bound the expected false positive rate of ``split_by_keys`` by the maximum fraction of bits set."""
    return min(1.0, 2 * keys / (64 * words))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare equal.

    A plain ``groupBy`` would hold every distinct row of an input split in memory before the shuffle. Instead, a first
    scan estimates the data size to choose a partition count, and rows are shuffled without map-side aggregation.
    """
    row_hash = F.xxhash64(*rows.columns)
    bucket = F.pmod(row_hash, F.lit(ROW_BUCKETS))
    bytes_by_bucket = dict(
        rows.groupBy(bucket)
        .agg(F.sum(_estimate_size_bytes(F.struct("*"), rows.schema)))
        .take(ROW_BUCKETS)
    )
    bucket_sizes = [
        bytes_by_bucket.get(bucket_id, 0) for bucket_id in range(ROW_BUCKETS)
    ]
    min_partitions = min(
        get_task_count(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_partitions = max(min_partitions, math.ceil(sum(bucket_sizes) / TASK_BYTES))

    # A heavily duplicated row would overload its partition, so skewed buckets use map-side aggregation.
    skew_threshold = median(bucket_sizes) + CROWDED_SHARE * TASK_BYTES
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in enumerate(bucket_sizes)
            if size > skew_threshold
        ]
    )
    skewed_counts_df = (
        rows.filter(is_skewed).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )

    non_skewed_df = rows.filter(~is_skewed).withColumn(
        "_task", F.pmod(row_hash, F.lit(num_partitions)).cast("int")
    )
    partitioned_df = non_skewed_df.repartitionById(num_partitions, F.col("_task"))
    # A window buffers a partition's rows once; an aggregation would do so twice. The hash only speeds up the sort.
    window = Window.partitionBy(row_hash, "_task", *rows.columns).orderBy(F.lit(0))
    copies = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = partitioned_df.withColumns(
        {"copies": copies, "_copy_no": F.row_number().over(window)}
    )
    return (
        numbered_df.filter(F.col("_copy_no") == 1)
        .drop("_task", "_copy_no")
        .unionByName(skewed_counts_df)
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so other jobs in the original session aren't affected."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a step that is compute-intensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def get_task_count(df: DataFrame) -> int:
    """Return the DataFrame's partition count or the default parallelism, whichever is larger."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte word plus any variable-length data."""
    word_size = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, MapType):
        return _estimate_size_bytes(value.cast("string"), StringType())
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            ),
            word_size,
        )
    return (
        word_size + F.zeroifnull(F.octet_length(value))
        if isinstance(kind, (StringType, BinaryType))
        else word_size
    )
