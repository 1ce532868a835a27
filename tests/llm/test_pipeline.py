"""Tests for the corpus pipeline. The secret used here is a dummy value."""

import runpy
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farmtally import cli
from farmtally.llm import jobs
from farmtally.llm.secret_scan import find_secrets
from farmtally.llm.simhash import find_near_duplicate_groups
from farmtally.llm.tables import read_table
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    ids_in,
    make_edge_case_rows,
    reference_token_ids,
)


def test_applies_all_stages_and_resumes_only_with_same_input_files(
    spark, data_root, out
):
    sample_dir = str(data_root / "sf0.01")
    pieces_df = corpus_pipeline.run(spark, sample_dir, out)
    filtered_df, deduplicated_df, redacted_df = (
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == read_table(spark, sample_dir, "documents").dtypes
    )

    accepted_df = jobs.quality_scores(spark, sample_dir).filter("predicted = 1")
    assert_rows(filtered_df.select("doc_id"), accepted_df.select("doc_id").collect())
    assert_rows(
        deduplicated_df.select("doc_id"),
        find_near_duplicate_groups(filtered_df)
        .select("component_id")
        .distinct()
        .collect(),
    )
    before = sorted(deduplicated_df.collect())
    after = sorted(redacted_df.collect())
    assert (
        1_000 > filtered_df.count() > len(before) == len(after) > 700
        and before != after
    )
    for original_row, redacted_row in zip(before, after):
        assert (original_row == redacted_row) == (not find_secrets(original_row.text))
        assert not find_secrets(redacted_row.text) and redacted_row.n_chars == len(
            redacted_row.text
        )
    packed_tokens = [
        token for piece in sorted(pieces_df.collect()) for token in ids_in(piece.ids)
    ]
    assert packed_tokens == [
        token for ids in reference_token_ids(row.text for row in after) for token in ids
    ]

    output_files = sorted(Path(out).rglob("*"))
    assert corpus_pipeline.run(spark, sample_dir, out).count() == pieces_df.count()
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(spark, str(data_root / "sf0.001"), out)
    assert sorted(Path(out).rglob("*")) == output_files


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, data_root, stage
):
    sample_dir = str(data_root / "sf0.001")
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows(),
        "doc key score predicted spans redacted fingerprint ids a.b",
    )
    result_df = stage(spark, docs_df, sample_dir)
    rows = result_df.collect()
    if stage is corpus_pipeline.pack_sequences:
        assert Counter(row.doc_id for row in rows if row.start == 0) == Counter(
            row[0] for row in make_edge_case_rows()
        )
    else:
        assert result_df.dtypes == docs_df.dtypes and {
            value for row in rows for value in row[2:]
        } <= {"extra"}
    assert_rows(stage(spark, docs_df.limit(0), sample_dir), [])


def test_redaction_preserves_null_text_and_updates_length_only_for_changed_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, None), (2, "clean"), (3, "pwd='made-up'")]
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert_rows(
        redacted_df, [(1, None, -1), (2, "clean", -1), (3, "pwd='[LITERAL]'", 15)]
    )


def test_jobs_run_from_cli(spark, data_root, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "secret_findings", str(data_root / "sf0.001"), "--save-to", out],
    )
    runpy.run_module("farmtally.llm", run_name="__main__")
    assert spark.read.parquet(out).count() == 200


def test_core_library_does_not_import_llm_package():
    script = "import sys, farmtally.cli; assert 'farmtally.llm' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        cwd=Path(corpus_pipeline.__file__).parent,
    )
