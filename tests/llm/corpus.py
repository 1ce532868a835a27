"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farmtally.llm.tokenization import DEFAULT_TOKENIZER, vocabulary_path
from tests.building import make_df


def prose(seed: int, words: int = 200) -> str:
    """Generate random sentences from a fixed synthetic vocabulary."""
    vocab_rng = random.Random(0)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(string.ascii_lowercase, k=vocab_rng.randint(2, 9)))
        for _ in range(400)
    ]
    separators = [" "] * 8 + [", ", ". ", ".\n"]
    return "".join(
        word + text_rng.choice(separators)
        for word in text_rng.choices(vocabulary, k=words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, very long and duplicate texts, plus null and duplicate ids."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Two words",
        "É ü 漢字 🙂 x  y\0z",
        "it's <|endoftext|>  'll\n\n 12.5 ",
    ]
    texts += [prose(1), prose(1), prose(2, 60_000), "a" * 30_000]
    return [
        *enumerate(texts),
        (None, prose(3)),
        (None, None),
        (50, prose(4)),
        (50, prose(4)),
        (50, prose(5)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, adding a column per space-separated name in ``extra_columns``."""
    return with_extra_columns(
        make_df(spark, rows, "doc_id long, text string"), extra_columns
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    return with_extra_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>"), extra_columns
    )


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in column_names.split())
    )


def sample_rows(
    data_root: Path, table: str = "documents", scale: str = "sf0.01"
) -> list[tuple]:
    """Read the first two columns of a sample table as tuples."""
    ids, values, *_ = pq.read_table(data_root / scale / f"{table}.parquet").columns
    return list(zip(ids.to_pylist(), values.to_pylist()))


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token id."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def ids_in(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component, using DFS."""
    component_ids = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return [component_ids[node] for node in range(len(adjacency))]
