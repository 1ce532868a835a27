"""Splittable reader for CSV files with multiline quoted values.

Spark's built-in reader uses one task per multiline file, because it cannot tell whether a split starts inside
quotes. That depends only on the number of preceding lines with an odd quote count ("odd lines"), which can be
counted per split. A file with no odd lines has one record per line and needs just one more pass. For other files,
only the lines that belong to multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farmtally.execution import (
    broadcast_if_small,
    checkpoint,
    clone_session,
    register_pickle_by_value,
)
from farmtally.functions.text import has_unclosed_quote

register_pickle_by_value(__name__)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` under a path, headers included, without its line ending. Fails on an unclosed quote."""
    lines = _read_lines(spark, path)
    splits = checkpoint(
        lines.groupBy("file", "file_size", "split", "length").agg(
            F.count_if("is_odd").alias("odd")
        )
    )
    # Collects at most one path per file, like Spark's file index. Filtering on the path enables file pruning.
    multiline_files = (
        splits.filter(F.col("odd") > 0)
        .select("file")
        .distinct()
        .toArrow()["file"]
        .to_pylist()
    )
    in_multiline_file = F.col("file").isin(multiline_files)

    session = _session_with_fixed_splits(splits) if multiline_files else spark
    assembled = _assemble_records(
        _read_lines(session, path).filter(in_multiline_file),
        splits.filter(in_multiline_file),
    )
    records = assembled.union(lines.filter(~in_multiline_file).select("line"))
    return records.select(F.rtrim("record", F.lit("\r")).alias("record"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").alias("line"),
        has_unclosed_quote(F.col("value")).alias("is_odd"),
    )


def _session_with_fixed_splits(splits: DataFrame) -> SparkSession:
    """Clone the session with a fixed split size, since file pruning would otherwise shift the split boundaries."""
    max_partial_split_length = F.max(
        F.when(F.col("length") < F.col("file_size"), F.col("length"))
    )
    (split_size,) = splits.agg(
        F.coalesce(max_partial_split_length, F.max("length"))
    ).first()
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_size),
        "spark.sql.files.minPartitionNum": "1",
    }
    return clone_session(splits.sparkSession, settings)


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble the lines of complete files into records, using each split's ``odd`` line count."""
    count_preceding_udf = F.arrow_udf(
        _count_preceding_marked_rows, "long"
    ).asNondeterministic()
    numbered_lines = lines.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "in_split": count_preceding_udf(F.xxhash64("file", "split"), "is_odd"),
        }
    )
    preceding_odd_count = F.col("before_split") + F.col("in_split")
    tagged_lines = numbered_lines.join(
        _count_odd_lines_before_splits(splits), ["file", "split"]
    ).withColumn(
        "long_record_no",
        F.when(
            F.col("is_odd") | (preceding_odd_count % 2 == 1),
            F.shiftright(preceding_odd_count, 1),
        ),
    )

    single_line_records = tagged_lines.filter(F.col("long_record_no").isNull()).select(
        F.col("line").alias("record")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))[
        "line"
    ]
    lines_by_record = tagged_lines.dropna(subset=["long_record_no"]).groupBy(
        "file", "long_record_no"
    )
    multiline_records = lines_by_record.agg(
        F.array_join(sorted_lines, "\n").alias("record")
    ).select("record")
    return single_line_records.union(multiline_records)


def _count_odd_lines_before_splits(splits: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file")
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("A quote is never closed in "), "file")
    )
    preceding_odd_count = F.sum("odd").over(file_window.orderBy("split")) - F.col("odd")
    validated_count = F.when(
        F.sum("odd").over(file_window) % 2 == 0, preceding_odd_count
    ).otherwise(unclosed_quote_error)
    return broadcast_if_small(
        splits.select("file", "split", validated_count.alias("before_split"))
    )


def _count_preceding_marked_rows(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """For each row, count the preceding flagged rows in the same split. Rows must be in read order."""
    current_split, carried_count = None, 0
    for split_ids, flags in batches:
        split_ids = split_ids.to_numpy()
        flags = flags.to_numpy(zero_copy_only=False)
        preceding_counts = np.empty(len(flags), np.int64)
        for indices in np.split(
            np.arange(len(flags)), np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
        ):
            running_counts = flags[indices].cumsum() + (
                carried_count if split_ids[indices[0]] == current_split else 0
            )
            preceding_counts[indices], current_split, carried_count = (
                running_counts - flags[indices],
                split_ids[indices[0]],
                running_counts[-1],
            )
        yield pa.array(preceding_counts)
