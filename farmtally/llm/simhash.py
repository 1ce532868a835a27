"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search over sharded vantage-point trees."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farmtally.execution import checkpoint
from farmtally.llm.arrays import iter_text_chunks
from farmtally.llm.blocks import group_block_pairs
from farmtally.llm.columns import bounded_sample, sanitize_text
from farmtally.llm.components import DisjointSets, label_components, relabel
from farmtally.llm.vantage_tree import (
    BITS,
    Metric,
    ShardTree,
    find_close_pairs,
    build_forest_metrics,
    build_shard_tree,
    choose_tree_count,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 16_384
# The trees' upper levels are fitted on this many fingerprints per shard, capped at MAX_SAMPLE in total.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1 << 19

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
# A shard with more member and probe rows than this is split into blocks that are searched pairwise.
_BLOCK_ROWS = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id``.

    Two documents share an edge if the Hamming distance between their fingerprints is at most ``max_distance``.
    Each connected component is one ``group``, and its smallest document id is the ``component_id``.

    Null and blank texts have fingerprint 0 and therefore share a group. Rows with duplicate or null ids are
    preserved; ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    text = sanitize_text(text_column)
    fingerprints = checkpoint(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    labels = label_components(
        find_fingerprint_edges(
            fingerprints.select("fingerprint"), max_distance, shard_size
        )
    )
    grouped = checkpoint(
        relabel(fingerprints.withColumn("group", F.col("fingerprint")), "group", labels)
    )
    # Checkpoint both sides of the join so that adaptive query execution can split a skewed group.
    component_ids = checkpoint(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(component_ids, "group").select(*grouped.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    candidates = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).groupBy("group", "doc_id")
    canonical_keys = candidates.agg(
        F.concat_ws(":", F.min("text_hash"), "doc_id").alias("key")
    ).select("key")
    join_key = F.concat_ws(":", F.xxhash64(sanitize_text(text_column)), id_column)
    # Join and deduplicate on the same key column so that the documents are shuffled only once.
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("doc"))
    return (
        keyed_docs.join(canonical_keys, "key").dropDuplicates(["key"]).select("doc.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (all words
    if there are fewer) is joined by spaces and hashed with XXH64. A bit is set if over half the hashes have it set.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            encoded_texts = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [
                    _simhash(encoded_text, shingle_words)
                    for encoded_text in encoded_texts
                ],
                pa.int64(),
            )

    return simhash(text)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    num_trees: int | None = None,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance``.

    The upper levels of each tree partition the distinct ``fingerprint`` values into shards of about ``shard_size``,
    which grow only once the sample reaches its cap. A fingerprint near a boundary also probes the adjacent shard.
    Each task builds the lower levels for one shard, finds its close pairs, and returns at most one edge per
    fingerprint rather than every pair. ``num_trees`` affects only cost, and its default depends on the shard count.
    """
    distinct_df = checkpoint(fingerprints.select("fingerprint").distinct())
    num_shards = min(
        math.ceil(distinct_df.count() / shard_size), MAX_SAMPLE // SAMPLE_PER_SHARD
    )
    metrics = build_forest_metrics(
        max_distance, num_trees or choose_tree_count(max_distance, num_shards)
    )
    sample = _unsigned_fingerprints(
        bounded_sample(distinct_df, num_shards * SAMPLE_PER_SHARD).toArrow()
    )
    forest = [
        build_shard_tree(sample, 1.5 * SAMPLE_PER_SHARD, tree_metrics)
        for tree_metrics in metrics
    ]

    sharded_df = distinct_df.mapInArrow(
        partial(_assign_shards, forest),
        "tree long, shard long, fingerprint long, is_member boolean",
    )
    by_shard = group_block_pairs(
        sharded_df, ["tree", "shard"], "fingerprint", _BLOCK_ROWS
    )
    return by_shard.applyInArrow(
        lambda shard: _find_shard_edges(shard, max_distance, metrics),
        "node long, other long",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    word_offsets = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(word_offsets) - 1)
    num_shingles = len(word_offsets) - width
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bounds = word_offsets[
            batch_start : batch_start + _SHINGLES_PER_BATCH + width
        ].tolist()
        hashes = [
            xxh64_intdigest(normalized[start : end - 1], _HASH_SEED)
            for start, end in zip(bounds, bounds[width:])
        ]
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _assign_shards(
    forest: Sequence[ShardTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_index, tree in enumerate(forest):
            shards, members, probes = zip(*tree.route(_unsigned_fingerprints(batch)))
            sizes = list(map(len, members + probes))
            yield pa.record_batch(
                {
                    "tree": np.full(sum(sizes), tree_index),
                    "shard": np.repeat(shards + shards, sizes),
                    "fingerprint": np.concatenate(members + probes).view(np.int64),
                    "is_member": np.arange(sum(sizes)) < sum(map(len, members)),
                }
            )


def _find_shard_edges(
    shard: pa.Table, max_distance: int, metrics: Sequence[Sequence[Metric]]
) -> pa.Table:
    points = _unsigned_fingerprints(shard)
    is_member = shard["is_member"].to_numpy()
    points = np.concatenate([np.sort(points[is_member]), np.sort(points[~is_member])])
    components = DisjointSets(len(points))
    for left, right in find_close_pairs(
        points, is_member.sum(), max_distance, metrics[shard["tree"][0].as_py()]
    ):
        components.union(left, right)
    nodes = points.view(np.int64)
    roots = nodes[components.roots()]
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
