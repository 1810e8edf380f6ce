"""PII detection using fixed patterns, plus a semi-Markov model for entities they miss."""

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodmill.llm.batches import map_texts
from moodmill.llm.frames import bounded_sample
from moodmill.llm.pii_patterns import Span, find_pattern_spans
from moodmill.llm.semi_markov import SemiMarkovModel

_SPANS_TYPE = "array<struct<kind:string, start:int, end:int, by_pattern:boolean>>"


def fit_pii_model(
    examples: DataFrame, *, max_examples: int = 10_000
) -> SemiMarkovModel:
    """Train on at most `max_examples` rows of `examples` (text, spans), sampled by text hash.

    Each text is one short line, and its spans are (kind, start, end), with arbitrary kinds. Rows
    with nulls are ignored. Use `generate_synthetic_examples` if no annotated data is available.

    On every line, the model scores all spans of up to 16 tokens that contain a digit or an "@",
    and all spans whose token classes match some other training span, such as two capitalised
    words. Training spans that are longer, or that split a token, are reported in a warning.
    """
    lines = examples.select(
        translate("text", "\n", " ").alias("text"), "spans"
    ).dropna()
    sample = bounded_sample(lines, col("text"), max_examples).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans] for row in sample
    ]
    return SemiMarkovModel.fit([row.text for row in sample], spans)


def detect_pii(text: Column | str, model: SemiMarkovModel) -> Column:
    """Return PII spans (kind, start, end, by_pattern) with code point offsets, sorted by start.

    Email and IPv4 addresses, card numbers that pass the Luhn check and international phone numbers
    are matched by pattern, and may overlap each other. The model scans every line, of any length,
    and adds the entities that overlap no pattern match. Ties between labellings go to the one whose
    last entity starts first. Null and empty texts have no spans. Each result depends only on the
    row's text, so duplicate rows get identical spans and empty input returns no rows.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))
    valid_text = make_valid_utf8(text)
    return map_texts(
        valid_text,
        lambda texts: pa.array(find_spans(texts, model), arrow_type),
        _SPANS_TYPE,
    )


def redact_pii(text: Column | str, model: SemiMarkovModel) -> Column:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first. Null input returns null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), find_spans(texts, model)), pa.string()
        )

    return map_texts(make_valid_utf8(text), redact, "string")


def find_spans(
    texts: pa.Array, model: SemiMarkovModel
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans in each text. Spans never cross line boundaries."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    text_indices = pc.list_parent_indices(split).to_numpy()
    line_starts = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
    offsets = (
        line_starts[:-1] - line_starts[split.offsets.to_numpy()[text_indices]]
    ).tolist()

    model_spans = defaultdict(list)
    for line_idx, span in model.find(lines.to_numpy(zero_copy_only=False)):
        model_spans[line_idx].append(span)
    # Prefilter lines: every pattern requires one of these characters.
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lines, "[0-9@]")
    ).tolist()
    spans_by_text = [[] for _ in range(len(texts))]
    for line_idx in sorted({*candidate_indices, *model_spans}):
        spans, offset = (
            _merge_spans(
                find_pattern_spans(str(lines[line_idx])), model_spans[line_idx]
            ),
            offsets[line_idx],
        )
        spans_by_text[text_indices[line_idx]] += (
            (kind, offset + start, offset + end, by_pattern)
            for (kind, start, end), by_pattern in spans
        )
    return spans_by_text


def _mask_spans(
    text: str | None, spans: list[tuple[str, int, int, bool]]
) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[Span, bool]]:
    """Combine all pattern spans with the model spans that overlap none of them.

    Returns (span, by_pattern) pairs sorted by start.
    """
    pattern_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = list(accumulate((span.end for span in pattern_spans), max, initial=0))
    non_overlapping = [
        span
        for span in model_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    merged = [(span, True) for span in pattern_spans] + [
        (span, False) for span in non_overlapping
    ]
    return sorted(merged, key=lambda entry: entry[0].start)
