import hashlib
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import tiktoken

from farmtally.llm import jobs, tokenization
from farmtally.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_and_decode,
    encode_texts,
    load_ranks,
)
from farmtally.llm.merge_replay import MergeTable
from farmtally.llm.tokenization import (
    load_tokenizer,
    tokenize_documents,
    vocabulary_path,
)
from tests.building import make_df
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    ids_in,
    make_edge_case_rows,
    reference_token_ids,
    sample_rows,
)

# An incorrect pre-tokenization split between these fragments would change the tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,-_1²×éßŸ́漢🙂",
    " ",
    "\n",
    "'s",
    "'ll",
    "s",
    "the",
    "Word",
    "42",
]


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", cache_bytes)
    texts = (
        [""] * 1_000
        + generate_edge_case_texts(10_000)
        + [text or "" for _, text in make_edge_case_rows()]
    )
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(1_000)
    token_batches = tokenize_documents(
        batches, load_tokenizer(vocabulary_path(name)), 0
    )
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in token_batches
        for start, end in pairwise(offsets)
    ]
    assert actual == reference_token_ids(texts, name)


@pytest.mark.parametrize("seed", range(30))
def test_merge_replay_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    merges = rng.sample(
        [bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)],
        18,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([value]) for value in range(256)] + merges)
    }
    words = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(200)]
    encoded_words = (
        MergeTable(ranks).encode(pa.array(words, pa.large_binary())).to_pylist()
    )
    assert list(map(ids_in, encoded_words)) == list(
        map(build_reference_encoder(ranks), words)
    )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"\p{L}+ ?|\p{N}{1,3}|[\s\S]"),
    ],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, pattern):
    ranks = load_ranks(vocabulary_path(name))
    rows = [*make_edge_case_rows(), *enumerate(generate_edge_case_texts(3_000))]
    docs_df = make_documents_df(spark, rows, "token_ids decoded other")
    round_trip_df = decode_ids(encode_texts(docs_df, ranks, pattern), ranks)
    encode = build_reference_encoder(ranks, pattern)
    actual = [
        (row.doc_id, row.text, row.token_ids, row.decoded, row.other)
        for row in round_trip_df.collect()
    ]
    assert actual == [
        (doc_id, text, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert (
        encode_and_decode(docs_df, ranks, pattern).collect() == round_trip_df.collect()
    )
    assert "Exchange" not in get_query_plan(round_trip_df)


def test_decode_returns_null_for_invalid_token_ids(spark):
    ranks = load_ranks()
    id_arrays = [
        None,
        [],
        [ranks[b"a"], ranks[b"\xff"]],
        [1, None],
        [-5],
        [10**9, 1],
        [ranks[b"z"]],
    ]
    decoded_rows = decode_ids(
        make_df(spark, zip(id_arrays), "token_ids array<int>"), ranks
    ).collect()
    assert [row.decoded for row in decoded_rows] == [
        None,
        b"",
        b"a\xff",
        None,
        None,
        None,
        b"z",
    ]
    assert_rows(
        decode_ids(encode_texts(make_documents_df(spark, []), ranks), ranks), []
    )


def test_bpe_digests_job_matches_tiktoken_on_sample_data(spark, data_root):
    def compute_digests(text):
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    encode = build_reference_encoder(load_ranks())
    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_rows(data_root)
    ]
    assert_rows(jobs.bpe_digests(spark, str(data_root / "sf0.01")), expected)
