"""The span type and redaction helpers shared by the sensitive-text scanners."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.llm.arrays import iter_text_chunks
from farmtally.llm.columns import sanitize_text

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "by_rule": pa.bool_(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double, by_rule: boolean>>"


class Span(NamedTuple):
    """A text range ``[start, end)`` in code points. Rule-based matches have a score of 1."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    by_rule: bool = True


def with_spans(
    docs: DataFrame,
    text_column: str,
    find_spans: Callable[[list[str]], list[list[Span]]],
) -> DataFrame:
    """Add ``spans`` and ``redacted`` columns. ``find_spans`` must return each text's spans sorted by start offset."""

    @F.arrow_udf(f"struct<spans: {_SPANS_SCHEMA}, redacted: string>")
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (chunk.to_pylist() for chunk in iter_text_chunks(batches)):
            spans = find_spans(texts)
            # Return null for texts without spans to avoid sending them back to the JVM.
            redacted = pa.array(
                [redact(*pair) if pair[1] else None for pair in zip(texts, spans)],
                pa.string(),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(spans, pa.list_(_SPAN_TYPE)), redacted], ["spans", "redacted"]
            )

    return docs.withColumn("spans", scan_udf(sanitize_text(text_column))).withColumns(
        {
            "spans": F.col("spans")["spans"],
            "redacted": F.coalesce(F.col("spans")["redacted"], text_column),
        }
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def sort_by_start(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving input order for ties."""
    return sorted(spans, key=lambda span: span.start)


def add_uncovered_spans(
    confirmed: Sequence[Span], candidates: Iterable[Span]
) -> list[Span]:
    """Return all confirmed spans plus the candidates that are not contained in another span."""
    confirmed = sort_by_start(confirmed)
    starts = [span.start for span in confirmed]
    max_ends = list(accumulate((span.end for span in confirmed), max, initial=0))
    accepted: list[Span] = []
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, -span.score)
    ):
        if span.end > max(
            max_ends[bisect_right(starts, span.start)],
            accepted[-1].end if accepted else 0,
        ):
            accepted.append(span)
    return sort_by_start(confirmed + accepted)
