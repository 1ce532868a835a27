import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from farmtally.llm import jobs
from farmtally.llm.rans import Coder, CorruptBlockError, build_frequency_table
from farmtally.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    ids_in,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    sample_rows,
)


def generate_zipf_token_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype(np.uint32)


def build_coder(ids):
    return Coder(build_frequency_table(np.bincount(ids)))


@pytest.mark.parametrize(
    "ids",
    [
        generate_zipf_token_ids(1),
        generate_zipf_token_ids(513),
        generate_zipf_token_ids(600_001),
        np.full(5_000, 7),
    ],
    ids=len,
)
def test_block_encode_decode_round_trip(ids):
    assert (
        build_coder(ids).decode(build_coder(ids).encode(ids)).tolist() == ids.tolist()
    )


def test_block_size_is_near_entropy_and_range_decodes_from_checkpoint():
    ids = generate_zipf_token_ids(1_500_000)
    coder = build_coder(ids)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    block = coder.encode(ids)
    assert (
        8 * len(block)
        < 1.04 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )

    # Deliberately corrupt the encoded words in the first of the three segments.
    corrupt_block = block[:100_000] + bytes(8) + block[100_008:]
    assert (
        coder.decode(corrupt_block, 999_000, 1_200_000).tolist()
        == ids[999_000:1_200_000].tolist()
    )
    with pytest.raises(CorruptBlockError):
        coder.decode(corrupt_block)


def test_coder_prevents_silent_corruption():
    ids = generate_zipf_token_ids(90)
    coder = build_coder(ids)
    block = coder.encode(ids)
    # Deliberately corrupt the block at every offset by flipping a byte or truncating it.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 255]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in flipped_blocks + [block[:i] for i in range(len(block))]:
        try:
            assert coder.decode(corrupt_block).tolist() == ids.tolist()
        except CorruptBlockError:
            continue
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        build_coder(ids[1:]).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(np.array([0]))


def test_edge_case_rows_round_trip_in_order_with_token_offsets(spark, out):
    rows = make_edge_case_rows()
    write_token_files(
        make_documents_df(spark, rows[::-1], "ids start shard block"),
        out,
        block_tokens=900,
        table_tokens=2_000,
    )
    actual = read_token_files(spark, out).orderBy("start").collect()

    assert [row.doc_id for row in actual] == [None, None, *range(11), 50, 50, 50]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids(text for _, text in rows)
    )
    assert sorted(((row.doc_id, ids_in(row.ids)) for row in actual), key=str) == sorted(
        expected, key=str
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(make_documents_df(spark, rows), out)


def test_read_filters_by_doc_id_range(spark, out):
    rows = [(None, "no id"), *((2 * i, prose(i, 40)) for i in range(100))]
    write_token_files(make_documents_df(spark, rows), out, block_tokens=2_000)
    all_rows = read_token_files(spark, out).collect()
    for min_id, max_id in ((0, 0), (31, 90), (33, 33), (150, 999)):
        expected = [
            tuple(row)
            for row in all_rows
            if row.doc_id is not None and min_id <= row.doc_id <= max_id
        ]
        assert_rows(read_token_files(spark, out, (min_id, max_id)), expected)


def test_read_accepts_empty_corpus_and_rejects_uncommitted_output(
    spark, out, stopped_at_commit
):
    write_token_files(make_documents_df(spark, []), f"{out}/empty")
    assert_rows(read_token_files(spark, f"{out}/empty"), [])
    with stopped_at_commit(1):
        write_token_files(make_documents_df(spark, [(1, "text")]), f"{out}/stopped")
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, f"{out}/stopped")


def test_token_file_index_job_round_trips_sample_data_across_shards(
    spark, data_root, out
):
    doc_ids, texts = zip(*sorted(sample_rows(data_root)))
    token_ids = reference_token_ids(texts)
    token_counts = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        index_df = jobs.token_file_index(spark, str(data_root / "sf0.01"), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        index_df,
        list(
            zip(doc_ids, accumulate(token_counts, initial=0), token_counts, checksums)
        ),
    )
    files = list(Path(out, "blocks").glob("part-*"))
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 1.25 * sum(
        token_counts
    )
