import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from farmtally.llm import jobs
from farmtally.llm.packing import first_fit, pack_documents, explode_pieces
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    ids_in,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    sample_rows,
)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 500])
def test_first_fit_selects_first_bin_with_enough_capacity(count):
    sizes = random.Random(count).choices(range(1, 101), k=count)
    remaining_capacity = [100] * count
    expected = []
    for size in sizes:
        expected.append(
            next(
                bin_index
                for bin_index, capacity in enumerate(remaining_capacity)
                if capacity >= size
            )
        )
        remaining_capacity[expected[-1]] -= size
    assert first_fit(sizes, 100) == expected


def test_packs_longest_first_and_pads_unless_length_is_power_of_two(spark):
    docs_df = make_documents_df(
        spark, [(size, " the" * (size - 1)) for size in (2, 4, 5, 6, 9, 19)]
    )
    sequences = pack_documents(docs_df, length=12).orderBy("sequence_id").collect()
    actual = [
        ([piece.doc_id for piece in row.pieces], row.n_tokens, len(ids_in(row.ids)))
        for row in sequences
    ]
    assert actual == [
        ([19], 12, 12),
        ([9, 2], 11, 12),
        ([19, 5], 12, 12),
        ([6, 4], 10, 12),
    ]
    assert ids_in(sequences[-1].ids)[-4:] == [
        reference_token_ids([" the"])[0][0],
        0,
        0,
        0,
    ]
    assert (
        len(ids_in(pack_documents(docs_df.filter("doc_id = 4"), length=12).first().ids))
        == 4
    )


def test_each_token_of_edge_case_rows_is_packed_exactly_once(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows, "ids group start length pieces")
    pieces = explode_pieces(
        pack_documents(docs_df, length=100, group_bytes=50_000)
    ).collect()
    expected = [
        (doc_id, start, len(ids), tuple(ids[start : start + 100]))
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 100)
    ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, tuple(ids_in(row.ids)))
        for row in pieces
    ]
    assert Counter(actual) == Counter(expected)
    assert_rows(pack_documents(make_documents_df(spark, [])), [])


def test_duplicates_are_distributed_across_groups_by_seed_regardless_of_partitioning(
    spark,
):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(0, 30)) for doc_id in range(600)]
    )
    results = [
        sorted(
            pack_documents(
                docs_df.repartition(num_partitions), group_bytes=20_000, seed=seed
            ).collect()
        )
        for num_partitions, seed in ((1, 0), (5, 0), (1, 1))
    ]
    assert (
        results[0] == results[1] != results[2]
        and get_query_plan(pack_documents(docs_df)).count("Exchange") == 1
    )
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in results[0] for _ in row.pieces
            ).values()
        )
        < 150
    )


def test_job_packs_entire_sample_contiguously_with_little_padding(spark, data_root):
    doc_ids, texts = zip(*sample_rows(data_root))
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    pieces = jobs.packed_pieces(spark, str(data_root / "sf0.01")).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
