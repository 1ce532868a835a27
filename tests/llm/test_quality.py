import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from farmtally.llm import jobs
from farmtally.llm.quality import fit_quality_model, score_quality
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sample_rows


def junk(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed).upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, (junk, prose)[doc_id % 2](doc_id)) for doc_id in range(100, 200)]
        + make_edge_case_rows(),
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 200)] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (3, None),
        (4, 7),
    ]
    return fit_quality_model(
        docs_df,
        create_labels_df(spark, labels * 2),
        sample_rows=150,
        sample_passages=80,
    )


def test_classifies_held_out_documents_with_calibrated_scores(spark, data_root):
    labels = dict(sample_rows(data_root, "labels", "sf0.1"))
    scored_pdf = jobs.quality_scores(spark, str(data_root / "sf0.1")).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.doc_id.isin(labels)]
    is_positive = held_out_pdf.doc_id.map(labels) == 1
    assert (
        len(scored_pdf) == 10_000
        and (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    )
    assert (
        held_out_pdf.score[is_positive].to_numpy()[:, None]
        > held_out_pdf.score[~is_positive].to_numpy()
    ).mean() > 0.98
    assert (
        held_out_pdf.predicted[is_positive].mean() > 0.98
        and held_out_pdf.predicted[~is_positive].mean() < 0.05
    )
    assert held_out_pdf.score.mean() == pytest.approx(is_positive.mean(), abs=0.02)


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    scored_df = jobs.quality_scores(spark, str(sample_dir))
    labels_pdf = pq.read_table(sample_dir / "labels.parquet").to_pandas()
    is_held_out = labels_pdf.doc_id.isin(
        [row.doc_id for row in scored_df.where("held_out").collect()]
    )
    labels_pdf.assign(quality=labels_pdf.quality ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert is_held_out.any() and collect_rows(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_rows(scored_df)


def test_prediction_uses_full_text_and_is_independent_of_length(spark, model):
    texts = [
        prose(7),
        prose(7, 100_000),
        junk(7),
        prose(7) + junk(8) + junk(9) + junk(10) + junk(11),
    ]
    scored_df = score_quality(make_documents_df(spark, enumerate(texts)), model)
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0]


def test_trains_on_very_long_text_in_linear_time(spark):
    docs_df = make_documents_df(spark, [(0, junk(0)), (1, prose(1) * 20_000)])
    start_time = time.monotonic()
    assert fit_quality_model(
        docs_df, create_labels_df(spark, [(0, 0), (1, 1)])
    ).dictionaries.good
    assert time.monotonic() - start_time < 60


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = score_quality(
        make_documents_df(spark, make_edge_case_rows(), "score predicted other"), model
    ).collect()
    assert [(row.doc_id, row.text, row.other) for row in scored_rows] == [
        (*row, "extra") for row in make_edge_case_rows()
    ]
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and scored_rows[7].score == scored_rows[8].score
    )
    assert (
        scored_rows[0].score
        == scored_rows[1].score
        == model.calibration(np.zeros(1))[0]
    )
    assert_rows(score_quality(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 1 / 4)]
)
def test_insufficient_labels_produce_constant_score(spark, known, score):
    docs_df = make_documents_df(
        spark, [(1, prose(1)), (2, "x"), (3, None)], "label fold id"
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_labels_df(spark, known))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 3, abs=1e-3
    )
