"""Detect PII using fixed rules plus high-recall candidates classified by boosted trees."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from farmtally.execution import checkpoint
from farmtally.llm.arrays import lengths_to_offsets, get_text_slices
from farmtally.llm.boosting import BoostedTrees, fit_boosted_trees
from farmtally.llm.calibration import Calibration, fit_calibration
from farmtally.llm.columns import bounded_sample, sanitize_text
from farmtally.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Features,
    extract_features,
    propose,
    rule_spans,
)
from farmtally.llm.spans import Span, add_uncovered_spans, with_spans

SAMPLE_CANDIDATES = 20_000
# Cost of a false negative (missed PII) relative to a false positive (an unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

_FOLDS = 4
_THRESHOLDS = np.linspace(0.2, 0.9, 15)
_CANDIDATE_SCHEMA = pa.schema(
    {"text_hash": pa.int64(), "label": pa.bool_(), "features": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_pii_model(
    examples: DataFrame,
    sample_candidates: int = SAMPLE_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiModel:
    """Fit a PII model on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    ``generate_synthetic_examples`` produces such rows. A candidate is positive if it overlaps a ground-truth span of
    the same kind. At most ``sample_candidates`` candidates are used. A quarter of the texts are held out to calibrate
    the tree margins and select the lowest-cost threshold per kind. With no examples, all candidates are rejected.
    """
    sanitized = examples.select(
        sanitize_text("text").alias("text"), F.array_compact("spans").alias("spans")
    )
    candidates = checkpoint(
        sanitized.mapInArrow(
            _label_candidates, "text_hash long, label boolean, features array<float>"
        )
    )
    sample = bounded_sample(candidates, sample_candidates).toArrow()
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(Features._fields))
    )
    labels, is_held_out = (
        sample["label"].to_numpy(),
        sample["text_hash"].to_numpy() % _FOLDS == 0,
    )

    trees = fit_boosted_trees(features[~is_held_out], labels[~is_held_out])
    features, labels = features[is_held_out], labels[is_held_out]
    calibration = fit_calibration(trees.margins(features), labels)
    scores = calibration(trees.margins(features))
    kind_ids = features[:, Features._fields.index("kind")]
    thresholds = {
        kind: _select_threshold(
            scores[kind_ids == kind_id],
            labels[kind_ids == kind_id],
            false_negative_cost,
        )
        for kind_id, kind in enumerate(KINDS)
    }
    return PiiModel(trees, calibration, thresholds)


def scan_personal_data(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Scan each full text for PII and add columns for the detected ``spans`` and the ``redacted`` text.

    Rule-based matches for email and IP addresses, card numbers and international phone numbers are always included.
    A candidate is included if its calibrated ``score`` meets its kind's threshold and no other span covers it.

    Null or empty text has no spans and is returned unchanged. All rows and columns are preserved, including
    duplicates, except that existing ``spans`` and ``redacted`` columns are replaced. No shuffle is required.
    """
    return with_spans(docs, text_column, partial(find_personal_data, model))


def find_personal_data(model: PiiModel, texts: Sequence[str]) -> list[list[Span]]:
    """Return the PII spans for each text, scoring all candidates in a single batch."""
    rule_matches, candidates = _scan(texts)
    feature_rows = (
        extract_features(text, span)
        for text, spans in zip(texts, candidates)
        for span in spans
    )
    features = np.fromiter(feature_rows, (np.float32, len(Features._fields)))
    scores = iter(model.calibration(model.trees.margins(features)).tolist())
    scored_candidates = (
        [span._replace(score=next(scores)) for span in spans] for spans in candidates
    )
    return [
        add_uncovered_spans(
            matches,
            (span for span in spans if span.score >= model.thresholds[span.kind]),
        )
        for matches, spans in zip(rule_matches, scored_candidates)
    ]


def _scan(texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the rule matches and candidate spans for each text. A fast prefilter skips lines that cannot match."""
    lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    flat_lines = lines.flatten()
    global_offsets = lengths_to_offsets(pc.utf8_length(flat_lines).to_numpy() + 1)
    line_offsets = (
        global_offsets[:-1] - global_offsets[lines.offsets.to_numpy()[text_indices]]
    )
    rule_matches = [[] for _ in texts]
    candidates = [[] for _ in texts]
    for line_index in pc.indices_nonzero(
        pc.match_substring_regex(flat_lines, PREFILTER_PATTERN)
    ).to_pylist():
        line, offset = flat_lines[line_index].as_py(), int(line_offsets[line_index])
        for spans_by_text, find_spans in (
            (rule_matches, rule_spans),
            (candidates, propose),
        ):
            shifted = (
                span._replace(start=span.start + offset, end=span.end + offset)
                for span in find_spans(line)
            )
            spans_by_text[text_indices[line_index]].extend(shifted)
    return rule_matches, candidates


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice].to_pydict()
        for batch in batches
        for row_slice in get_text_slices(batch["text"])
    ):
        _, candidates = _scan(examples["text"])
        rows = []
        for text, true_spans, spans in zip(
            examples["text"], examples["spans"], candidates
        ):
            text_hash = xxh32_intdigest(text.encode())
            for span in spans:
                features = np.array(extract_features(text, span), np.float32)
                rows.append(
                    {
                        "text_hash": text_hash,
                        "label": _matches_ground_truth(span, true_spans or ()),
                        "features": features,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _matches_ground_truth(candidate: Span, true_spans: Iterable[dict]) -> bool:
    same_kind = (
        span
        for span in true_spans
        if span["kind"] == candidate.kind and None not in (span["start"], span["end"])
    )
    return any(
        span["start"] < candidate.end and candidate.start < span["end"]
        for span in same_kind
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the median of the lowest-cost thresholds, or infinity (reject all) if there are no positive labels."""
    if not labels.any():
        return np.inf
    is_accepted = scores >= _THRESHOLDS[:, None]
    costs = (is_accepted & ~labels).sum(axis=1) + false_negative_cost * (
        ~is_accepted & labels
    ).sum(axis=1)
    return float(np.quantile(_THRESHOLDS[costs == costs.min()], 0.5, method="lower"))
