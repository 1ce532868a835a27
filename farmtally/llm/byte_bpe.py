"""Byte-level BPE using vectorised merge replay: each merge is applied once to all words in a chunk of the corpus."""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slice_by_size,
    iter_text_chunks,
    to_binary,
)
from farmtally.llm.columns import sanitize_text
from farmtally.llm.merge_replay import MergeTable
from farmtally.llm.tokenization import ID_TYPE, WordCache, vocabulary_path

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the default vocabulary. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_SLICE = 1 << 20


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a tiktoken rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = Path(path or vocabulary_path(DEFAULT_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add an array column with the token ids of each full text. Adds no special tokens and requires no shuffle.

    Null or empty text produces an empty array. All rows, including duplicates, and all columns are preserved,
    except that an existing ``ids_column`` is overwritten.
    """
    merges = MergeTable(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, pattern, merges)

    return docs.withColumn(ids_column, encode(sanitize_text(text_column)))


def decode_ids(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into a binary column. The bytes are valid UTF-8 if the ids encode a full text.

    The result is null if the array is null or contains a null or unknown id. Rows and columns are preserved as in
    ``encode_texts``.
    """
    token_lookup = _build_token_lookup(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            chunks = slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
            )
            yield from (_decode(token_lookup, id_lists[chunk]) for chunk in chunks)

    return df.withColumn(bytes_column, decode(ids_column))


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single UDF.

    Equivalent to ``encode_texts`` followed by ``decode_ids``, but uses one Python worker per task instead of two.
    """
    merges = MergeTable(ranks)
    token_lookup = _build_token_lookup(ranks)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, pattern, merges):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode(token_lookup, id_lists)], ["token_ids", "decoded"]
            )

    round_trip_df = docs.withColumn("decoded", round_trip(sanitize_text(text_column)))
    return round_trip_df.withColumns(
        {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
    )


def _encode_batches(
    batches: Iterator[pa.Array], pattern: str, merges: MergeTable
) -> Iterator[pa.Array]:
    cache = WordCache(
        partial(_encode_words, pattern, merges), cut_words=pattern == SPLIT_PATTERN
    )
    for texts in iter_text_chunks(batches):
        ids, offsets = cache.encode(texts)
        yield pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


def _encode_words(pattern: str, merges: MergeTable, texts: pa.Array) -> pa.Array:
    find_matches = regex.compile(pattern).finditer
    words, offsets = [], [0]
    for text in texts.to_pylist():
        words += [match[0] for match in find_matches(text)]
        offsets.append(len(words))
    dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
    ids, word_offsets = from_binary(
        merges.encode(dict_encoded.dictionary).take(dict_encoded.indices), ID_TYPE
    )
    return to_binary(ids, word_offsets[offsets])


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of tokens indexed by id. The last entry is a null sentinel for out-of-vocabulary ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
        pa.large_binary(),
    )


def _decode(token_lookup: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = token_lookup.take(
        np.where((ids < 0) | (ids >= len(token_lookup)), len(token_lookup) - 1, ids)
    )
    is_decodable = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_decodable[
        np.searchsorted(
            offsets, pc.indices_nonzero(tokens.is_null()).to_numpy(), "right"
        )
        - 1
    ] = False
    content, token_offsets = from_binary(tokens.fill_null(b""), np.uint8)
    return pc.if_else(
        is_decodable, to_binary(content, token_offsets[offsets]), None
    ).cast(pa.binary())
