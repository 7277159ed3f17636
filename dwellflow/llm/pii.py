"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes with validators produce the rule-based spans, flagged ``is_certain``. A semi-Markov conditional random field
(CRF) segments the remaining text and adds what the rules miss, such as national phone numbers, cards with a mistyped
digit, and adjacent values that a regex matches as one. Both run within the scan stage, without a shuffle.

Digits that fail the Luhn check count as a card only if they are grouped like one or follow a context keyword, so
order numbers and IDs are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.batches import apply_chunked_udf, release_memory
from dwellflow.llm.corpus import unique_column_name, sanitize_text
from dwellflow.llm.pii_formats import generate_synthetic_examples, with_negative_example
from dwellflow.llm.pii_patterns import Span, find_rule_based_spans
from dwellflow.llm.span_crf import Example, SpanTagger

# Prefilter: every span contains one of these characters, so texts without any can be skipped.
_ANCHOR = "[0-9@]"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_certain": pa.bool_(),
    }
)
_SPANS_TYPE = "array<struct<kind string, start int, end int, is_certain boolean>>"
_CHUNK_BYTES = 1024 * 1024
_CONTEXT_CHARACTERS = 12
_LONGEST_EXAMPLE = 100


def train_tagger(
    docs: DataFrame, max_corpus_passages: int = 500, num_synthetic_examples: int = 4000
) -> SpanTagger:
    """Train a span tagger without manual annotations.

    The training set combines ``num_synthetic_examples`` examples of the known formats with at most
    ``max_corpus_passages`` short passages of ``docs``, sampled by hash, that each contain one isolated rule-based
    span. ``docs`` may be empty or contain no such passages.
    """

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (text, *span)
                for doc_text in batch[0].to_pylist()
                for text, (span,) in _isolated_span_examples(doc_text)
            ]
            if rows:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)], ["text", *Span._fields]
                )

    texts_df = docs.select(sanitize_text().alias("text")).filter(
        F.col("text").rlike(_ANCHOR)
    )
    passages_df = texts_df.mapInArrow(
        extract_passages, "text string, kind string, start long, end long"
    ).distinct()
    sampled_rows = (
        passages_df.orderBy(F.xxhash64("text"), *passages_df.columns)
        .limit(max_corpus_passages)
        .collect()
    )
    corpus_examples = [
        example
        for text, *span in sampled_rows
        for example in with_negative_example(text, Span(*span))
    ]
    tagger = SpanTagger.fit(
        generate_synthetic_examples(num_synthetic_examples) + corpus_examples
    )
    release_memory()
    return tagger


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column (kind, start, end, is_certain) with the PII found in each row's full text.

    Offsets are in code points and spans are sorted by start. Rule-based spans of different types may overlap;
    spans added by the tagger never do. Null or empty text has no spans. The result depends only on the text, so
    duplicate rows get the same spans. Other columns pass through, but an existing ``spans`` column is overwritten.
    Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, tagger)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "spans",
        apply_chunked_udf(detect_spans, sanitize_text(), _SPANS_TYPE, _CHUNK_BYTES),
    )


def redact_pii(
    docs: DataFrame, tagger: SpanTagger, length_column: str | None = None
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its type, such as ``[EMAIL]``.

    No rows are dropped. Overlapping spans are merged and take the first span's type. Text without spans, including
    null, is unchanged. If ``docs`` has ``length_column``, it is updated to the new length in code points for
    redacted rows.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_text(texts[row].as_py(), spans)
            for row, spans in _find_spans_by_row(texts, tagger).items()
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], texts.type
        )

    redacted_col = unique_column_name(docs, "new_text")
    updates = {"text": F.coalesce(redacted_col, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(redacted_col), length_column)
    redacted_df = docs.withColumn(
        redacted_col,
        apply_chunked_udf(redact_batch, sanitize_text(), "string", _CHUNK_BYTES),
    )
    return redacted_df.withColumns(updates).drop(redacted_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )


def _find_spans_by_row(
    texts: pa.Array, tagger: SpanTagger
) -> dict[int, list[tuple[str, int, int, bool]]]:
    """Return the detected spans keyed by row index, omitting rows without any."""
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, _ANCHOR))
    candidate_texts = texts.take(candidate_rows).to_pylist()
    rule_spans_per_text = [find_rule_based_spans(text) for text in candidate_texts]
    return {
        row: sorted(
            [(*span, True) for span in rule_spans]
            + [(*span, False) for span in tagger_spans],
            key=lambda span: span[1],
        )
        for row, rule_spans, tagger_spans in zip(
            candidate_rows.to_pylist(),
            rule_spans_per_text,
            tagger.tag(candidate_texts, rule_spans_per_text),
        )
        if rule_spans or tagger_spans
    }


def _redact_text(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _isolated_span_examples(text: str) -> Iterator[Example]:
    """Yield each rule-based span with its context window, skipping long spans and context that may contain PII."""
    for pii_type, start, end in find_rule_based_spans(text):
        prefix = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        suffix = text[end : end + _CONTEXT_CHARACTERS]
        if end - start <= _LONGEST_EXAMPLE and not re.search(_ANCHOR, prefix + suffix):
            yield prefix + text[start:end] + suffix, [
                Span(pii_type, len(prefix), len(prefix) + end - start)
            ]
