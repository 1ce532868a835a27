"""A text quality classifier that compares compressed sizes under dictionaries trained on good and bad text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import checkpoint
from farmtally.llm.arrays import iter_text_chunks
from farmtally.llm.calibration import Calibration, fit_calibration
from farmtally.llm.columns import bounded_sample, sanitize_text

THRESHOLD = 0.7
SAMPLE_ROWS = 8_000
SAMPLE_PASSAGES = 4_000
DICTIONARY_BYTES = 112 << 10

_PASSAGE_BYTES = 1024
_PRIOR_BYTES = 64
_FOLDS = 4
_COMPRESSION_LEVEL = 3
_BAD, _GOOD = 0, 1


@dataclass(frozen=True)
class Dictionaries:
    """A zstandard dictionary for each label."""

    bad: bytes
    good: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved per text by compressing with the good dictionary instead of the bad one.

        Passages are compressed independently. Otherwise, matches within a long text would outweigh the dictionary.
        """
        settings = {
            "level": _COMPRESSION_LEVEL,
            "write_dict_id": False,
            "write_content_size": False,
        }
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionary), **settings
            ).compress
            for dictionary in (self.bad, self.good)
        )
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        savings = (
            sum(
                len(compress_bad(p)) - len(compress_good(p))
                for p in _split_passages(text)
            )
            for text in encoded_texts
        )
        return np.fromiter(savings, np.int64)


@dataclass(frozen=True)
class QualityModel:
    """The trained dictionaries, the median saving per byte, and the calibration from savings per byte to scores."""

    dictionaries: Dictionaries
    typical_saving: float
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(texts).to_numpy()
        return self.calibration(
            _smoothed_savings_per_byte(
                self.dictionaries.savings(texts), sizes, self.typical_saving
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_passages: int = SAMPLE_PASSAGES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents that ``labels`` marks as 1 (good) or 0 (bad). Text is the only feature.

    Training uses at most ``sample_rows`` labels, and builds each dictionary from at most ``sample_passages``
    passages of 1 KiB, sampled from anywhere in those documents. The calibration is fitted on out-of-fold savings
    for whole texts. Duplicate texts share a fold to prevent leakage.

    Null ids and labels other than 0 and 1 are ignored. A label without examples gets an empty dictionary, and
    with no labels at all every text scores 0.5.
    """
    label_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        label_df.filter(F.col("id").isNotNull() & F.col("label").isin(_BAD, _GOOD)),
        sample_rows,
    )
    texts = docs.select(
        F.col(id_column).alias("id"),
        sanitize_text(text_column).cast("binary").alias("text"),
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
    examples = checkpoint(
        texts.join(F.broadcast(sampled_labels), "id").select(
            "id", "text", "label", fold
        )
    )

    passages_by_label = [
        _sample_passages(examples, label, sample_passages) for label in (_BAD, _GOOD)
    ]
    fold_dictionaries = [
        _build_dictionaries(passages_by_label, dictionary_bytes, holdout_fold)
        for holdout_fold in range(_FOLDS)
    ]
    out_of_fold = examples.select(
        _out_of_fold_saving(fold_dictionaries), F.length("text"), "label"
    ).toArrow()
    savings, sizes, true_labels = (column.to_numpy() for column in out_of_fold.columns)
    typical_saving = (
        float(np.median(savings / np.maximum(sizes, 1))) if len(out_of_fold) else 0.0
    )
    calibration = fit_calibration(
        _smoothed_savings_per_byte(savings, sizes, typical_saving), true_labels
    )
    return QualityModel(
        _build_dictionaries(passages_by_label, dictionary_bytes),
        typical_saving,
        calibration,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and ``predicted``, 1 if ``score >= threshold``.

    Null text is treated as empty, and empty text has zero savings. Identical texts get identical scores.
    All rows and columns are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.scores(texts)) for texts in iter_text_chunks(batches))

    scored = docs.withColumn("score", score_udf(sanitize_text(text_column)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_passages(examples: DataFrame, label: int, max_passages: int) -> list[dict]:
    @F.arrow_udf("array<binary>")
    def split_passages_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(_split_passages, texts.to_pylist()), pa.list_(pa.binary()))

    class_examples = examples.filter(F.col("label") == label)
    passages = class_examples.select(
        "id", "fold", F.posexplode(split_passages_udf("text")).alias("place", "text")
    )
    return bounded_sample(passages, max_passages).toArrow().to_pylist()


def _split_passages(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PASSAGE_BYTES]
        for start in range(0, len(text), _PASSAGE_BYTES)
    ]


def _build_dictionaries(
    passages_by_label: Sequence[list[dict]], size: int, holdout_fold: int | None = None
) -> Dictionaries:
    """Train one dictionary per label, downsampling to the minority class to avoid bias from class imbalance."""
    texts_by_label = [
        [row["text"] for row in passages if row["fold"] != holdout_fold]
        for passages in passages_by_label
    ]
    minority_count = min(filter(None, map(len, texts_by_label)), default=0)
    return Dictionaries(
        *(_build_dictionary(texts[:minority_count], size) for texts in texts_by_label)
    )


def _build_dictionary(passages: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, passages, k=200, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so use the raw passages as the dictionary.
        return b"".join(passages)


def _out_of_fold_saving(fold_dictionaries: Sequence[Dictionaries]) -> Column:
    @F.arrow_udf("long")
    def savings_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        savings = np.zeros(len(texts), np.int64)
        for fold, dictionaries in enumerate(fold_dictionaries):
            indices = np.flatnonzero(folds.to_numpy() == fold)
            savings[indices] = dictionaries.savings(texts.take(indices))
        return pa.array(savings)

    return savings_udf("text", "fold")


def _smoothed_savings_per_byte(
    savings: np.ndarray, sizes: np.ndarray, typical_saving: float
) -> np.ndarray:
    """Return savings per byte, smoothing non-empty texts towards ``typical_saving`` because short ones are noisy."""
    return (savings + typical_saving * _PRIOR_BYTES * (sizes > 0)) / (
        sizes + _PRIOR_BYTES
    )
