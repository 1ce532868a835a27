"""Storage for a tokenized corpus, entropy-coded in independent blocks that can be decoded in parallel.

A corpus is a directory. ``blocks/`` holds the ``rans``-encoded blocks, each with its document ids and lengths and
the frequency table it shares with adjacent blocks. Parquet is only the container: it stores a shared table once,
and lets Spark commit the files safely and split them among readers. ``manifest.json`` holds the starting token
offset of each shard. It is written last, so a directory without it is incomplete.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.llm.arrays import lengths_to_offsets, slice_by_size, to_binary
from farmtally.llm.columns import sanitize_text
from farmtally.llm.rans import Coder, CorruptBlockError, build_frequency_table
from farmtally.llm.tokenization import END_ID, load_tokenizer, tokenize_documents
from farmtally.sources.files import Folder

BLOCK_TOKENS = 1 << 21
TABLE_TOKENS = 1 << 23

_MANIFEST = "manifest.json"
_BLOCK_FOLDER = "blocks"
_BLOCK_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, lengths array<long>, frequencies binary, block binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
    table_tokens: int = TABLE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each document's tokens, followed by ``end_id``, to a new directory in ascending document id order.

    Each task packs a range of documents into blocks of up to ``block_tokens`` tokens. Documents are never split; a
    longer one gets its own block. Consecutive blocks totalling about ``table_tokens`` tokens share a static
    frequency table built from their exact counts, so texts are tokenized only once and task memory is bounded.

    Null or empty text is written as just ``end_id``. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty corpus. The write fails if
    the directory already contains blocks.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_texts.mapInArrow(
        partial(_encode_shard, tokenizer, end_id, block_tokens, table_tokens),
        _BLOCK_SCHEMA,
    )
    # Blocks are large and incompressible, so the writer must check its buffers after every row.
    write_options = {
        "compression": "none",
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 16 << 20,
    }
    blocks.write.options(**write_options).parquet(folder.path_of(_BLOCK_FOLDER))

    shards = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_sizes = shards.toArrow().sort_by("shard").to_pydict()
    *shard_starts, total_tokens = accumulate(shard_sizes["size"], initial=0)
    manifest = {
        "end_id": end_id,
        "n_tokens": total_tokens,
        "shard_starts": dict(zip(shard_sizes["shard"], shard_starts)),
    }
    folder.create_text(_MANIFEST, json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Given an inclusive ``id_range``, only the blocks and
    segments containing those documents are decoded. A corrupt block fails the job with ``CorruptBlockError``.
    """
    folder = Folder(spark, path)
    if not folder.exists(_MANIFEST):
        raise FileNotFoundError(f"{path} holds no finished corpus")
    shard_starts = json.loads(folder.read_text(_MANIFEST))["shard_starts"]
    blocks = _read_blocks(spark, folder)
    if id_range:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") <= id_range[1])
        )
    return blocks.mapInArrow(
        partial(_decode_blocks, shard_starts, id_range), _DOCUMENT_SCHEMA
    )


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder.path_of(_BLOCK_FOLDER))


def _encode_shard(
    tokenizer: Broadcast,
    end_id: int,
    block_tokens: int,
    table_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        _Block(
            doc_ids[rows],
            np.diff(offsets[rows.start : rows.stop + 1]),
            token_ids[offsets[rows.start] : offsets[rows.stop]],
        )
        for doc_ids, token_ids, offsets in tokenize_documents(
            batches, tokenizer.value, end_id
        )
        for rows in slice_by_size(np.diff(offsets), block_tokens)
    )
    tokens_written = 0
    for block, coder in _with_shared_coders(blocks, table_tokens):
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start_in_shard": [tokens_written],
                "n_tokens": [len(block.ids)],
                "first_doc_id": pa.repeat(pc.min(block.doc_ids), 1),
                "last_doc_id": pa.repeat(pc.max(block.doc_ids), 1),
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(block.doc_ids)], block.doc_ids
                ),
                "lengths": [block.lengths],
                "frequencies": [coder.table],
                "block": [coder.encode(block.ids)],
            }
        )
        tokens_written += len(block.ids)


def _with_shared_coders(
    blocks: Iterator[_Block], table_tokens: int
) -> Iterator[tuple[_Block, Coder]]:
    for first_block in blocks:
        buffer, num_tokens = [first_block], len(first_block.ids)
        while num_tokens < table_tokens and (block := next(blocks, None)):
            buffer.append(block)
            num_tokens += len(block.ids)
        vocab_size = 1 + int(max(block.ids.max() for block in buffer))
        coder = Coder(
            build_frequency_table(
                sum(np.bincount(block.ids, minlength=vocab_size) for block in buffer)
            )
        )
        yield from ((block, coder) for block in buffer)


def _decode_blocks(
    shard_starts: dict[str, int],
    id_range: tuple[int, int] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        frequency_table = row["frequencies"].as_py()
        coder = (
            coder
            if coder and coder.table == frequency_table
            else Coder(frequency_table)
        )
        doc_ids = row["doc_ids"].values
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
            end = max(
                start,
                doc_ids.null_count
                + np.searchsorted(non_null_ids, id_range[1], "right"),
            )
            doc_ids = doc_ids[start:end]
            offsets = offsets[start : end + 1]
        token_ids = coder.decode(row["block"].as_py(), offsets[0], offsets[-1])
        if len(token_ids) != offsets[-1] - offsets[0]:
            raise CorruptBlockError("The block is shorter than its documents")
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": shard_starts[str(row["shard"].as_py())]
                + row["start_in_shard"].as_py()
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(token_ids, offsets - offsets[0]).cast(pa.binary()),
            }
        )
