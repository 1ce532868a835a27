"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing within random groups."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from farmtally.llm.columns import sanitize_text
from farmtally.llm.tokenization import (
    END_ID,
    ID_TYPE,
    load_tokenizer,
    tokenize_documents,
)

SEQUENCE_LENGTH = 1024
GROUP_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    end_id: int = END_ID,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence, with ``sequence_id``, ``n_tokens``, token ``ids`` and source ``pieces``.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than a sequence are split, into
    full-length pieces and a remainder. Pieces are hashed with ``seed`` into groups of about ``group_bytes`` of text,
    and each group is packed independently, so no source, long document or set of duplicates can skew a task. The
    result is independent of the input partitioning. Sequence ids are unique but not consecutive.

    ``ids`` holds little-endian unsigned 32-bit integers, padded with ``end_id`` to ``length`` unless ``n_tokens``
    is a power of two. Null or empty text yields only ``end_id``. Rows with a null or duplicate id are packed like
    any other, other columns are ignored, and empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = load_tokenizer(tokenizer_path)
    shuffle_dtype = np.min_scalar_type(max(tokenizer.get_vocab_size() - 1, end_id))
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    num_groups = math.ceil((total_bytes or 1) / group_bytes)

    split_docs = partial(
        _split_into_pieces,
        docs.sparkSession.sparkContext.broadcast(tokenizer),
        length,
        end_id,
        shuffle_dtype,
    )
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(num_groups)
    ).cast("int")
    # Groups are evenly sized, so round-robin assignment balances the tasks, whereas hash partitioning would not.
    num_partitions = min(
        num_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pieces = (
        texts.mapInArrow(split_docs, _PIECE_SCHEMA)
        .withColumn("group", group_id)
        .repartitionById(num_partitions, "group")
    )
    return pieces.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, length, end_id, shuffle_dtype),
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its slice of the token ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    ids = F.col("ids").substr(
        (F.col("offset") * bytes_per_id + 1).cast("int"),
        (F.col("length") * bytes_per_id).cast("int"),
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", ids
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough free space and return the bin indices.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    both lookups and updates take logarithmic time.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bin_ids = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bin_ids.append(node - num_leaves)
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bin_ids


def _split_into_pieces(
    tokenizer: Broadcast,
    length: int,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in tokenize_documents(
        batches, tokenizer.value, end_id
    ):
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // length)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * length
        piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary(token_ids.astype(id_type), piece_offsets).cast(
                    pa.binary()
                ),
            }
        )


def _pack_group(
    group: pa.Table, length: int, pad_id: int, id_type: np.dtype
) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
        ("ids", "ascending"),
    ]
    sorted_pieces = group.sort_by(sort_keys)
    bin_ids = np.array(first_fit(sorted_pieces["length"].to_pylist(), length))
    (binned_pieces,) = (
        sorted_pieces.take(np.argsort(bin_ids, kind="stable"))
        .combine_chunks()
        .to_batches()
    )

    piece_counts = np.bincount(bin_ids)
    bin_offsets = lengths_to_offsets(piece_counts)
    token_ids, piece_offsets = from_binary(binned_pieces["ids"], id_type)
    token_counts = np.diff(piece_offsets[bin_offsets])
    sequence_bounds = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, length)
    )
    padded_ids = np.full(sequence_bounds[-1], pad_id, ID_TYPE)
    padded_ids[concat_ranges(sequence_bounds[:-1], token_counts)] = token_ids

    offsets = piece_offsets[:-1] - np.repeat(
        piece_offsets[bin_offsets[:-1]], piece_counts
    )
    pieces = (
        binned_pieces.drop_columns(["ids", "group"])
        .append_column("offset", pa.array(offsets))
        .to_struct_array()
    )
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32)
            + np.arange(len(token_counts)),
            "n_tokens": token_counts,
            "ids": to_binary(padded_ids, sequence_bounds).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(bin_offsets, pieces),
        }
    )
