"""All names, addresses, numbers and secrets in these tests are synthetic."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from moodmill.llm.pii import find_spans, fit_pii_model, detect_pii, redact_pii
from moodmill.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_line,
)
from moodmill.llm.pii_features import CandidateSpans, Tokens
from moodmill.llm.pii_patterns import Span, find_pattern_spans
from moodmill.llm.semi_markov import SemiMarkovModel, viterbi_decode, compute_marginals
from tests.llm.support import make_text, table, add_conflicting_columns

FUZZ_FRAGMENTS = [
    *"@.+- ()a%é1",
    "255",
    "256",
    "007",
    "b.c",
    "4111111111111111",
    "1.2.3",
    "555 0100",
]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d << i % 2, 10)) for i, d in enumerate(reversed(digits))) % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(character) for character in match if character.isdigit()]
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_linear_scans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aB1_é²\N{OWL} .\t\xa0@", max_size=12), max_size=4))
def test_tokens_are_alphanumeric_runs_or_single_symbols(lines):
    tokens = Tokens(lines)
    actual = np.delete(
        np.column_stack([tokens.line, tokens.start, tokens.end]), tokens.breaks, 0
    )
    matches = (
        (n, m) for n, line in enumerate(lines) for m in re.finditer(r"[^\W_]+|\S", line)
    )
    assert actual.tolist() == [
        [line_index, *match.span()] for line_index, match in matches
    ]


def enumerate_labellings(n_tokens: int, start: int = 0):
    """Yield every list of (start, end, kind) entities, with two kinds and up to three tokens each."""
    if start == n_tokens:
        yield []
        return
    yield from enumerate_labellings(n_tokens, start + 1)
    for end in range(start + 1, min(start + 3, n_tokens) + 1):
        yield from (
            [(start, end, k), *rest]
            for k in (0, 1)
            for rest in enumerate_labellings(n_tokens, end)
        )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 3, 2))
    transitions = rng.normal(size=(2, 2))

    def score_labelling(entities: list[tuple]) -> float:
        transition_scores = (
            transitions[a[2], b[2]]
            for a, b in zip(entities, entities[1:])
            if a[1] == b[0]
        )
        return sum(
            scores[start, end - start - 1, k] for start, end, k in entities
        ) + sum(transition_scores)

    in_bounds = np.add.outer(np.arange(5), np.arange(3)) < 5
    starts, length_indices = np.nonzero(in_bounds)
    scored_spans = [
        (CandidateSpans(starts, length_indices + 1, None), scores[in_bounds])
    ]
    assert viterbi_decode(iter(scored_spans), transitions) == max(
        enumerate_labellings(5), key=score_labelling
    )

    expected_marginals = np.zeros_like(scores)
    normaliser = sum(
        math.exp(score_labelling(labelling)) for labelling in enumerate_labellings(5)
    )
    for entities in enumerate_labellings(5):
        for start, end, kind in entities:
            expected_marginals[start, end - start - 1, kind] += (
                math.exp(score_labelling(entities)) / normaliser
            )
    potentials = (np.exp(scores) * in_bounds[:, :, None])[:, None]
    assert compute_marginals(potentials, np.exp(transitions))[0][:, 0] == approx(
        expected_marginals
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark, enumerate([None, *(make_text(Random(seed), 60) for seed in range(30))])
    )
    return fit_pii_model(generate_synthetic_examples(docs_df))


def test_predicts_span_boundaries_and_kinds_with_unseen_vocabulary(model):
    words = (
        "harbour lantern quietly seventeen orchard beneath Tuesday paper green".split()
    )
    lines, spans = zip(
        *(generate_synthetic_line(Random(f"held out {i}"), words) for i in range(1000))
    )
    expected = {
        (line_index, span)
        for line_index, line_spans in enumerate(spans)
        for span in line_spans
    }
    predicted = set(model.find(lines))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_detects_and_redacts_pii_in_documents(spark, model):
    filler = f"\N{OWL} {make_text(Random(0), 30_000)}\n{'a' * 100_000}\n"
    expected = {
        None: None,
        "": "",
        "It cost $4,200.50 on 2021-03-14 at 10:30.": "It cost $4,200.50 on 2021-03-14 at 10:30.",
        "Ask Dr. Imre Falk or call (212) 555-0187.": "Ask Dr. <NAME> or call <PHONE>.",
        "My name is John Smith and I live here.": "My name is <NAME> and I live here.",
        "jane at example dot com": "<EMAIL>",
        "password: hunter": "password: <PASSWORD>",
        "Call 020 7946 0958 now": "Call <PHONE> now",
        "We met at noon. This is New York.": "We met at noon. This is New York.",
        "write to ida [at] example [dot] org": "write to <EMAIL>",
        "ida@10.0.0.1 paid with 4111 1111 1111 1111": "<EMAIL> paid with <CARD>",
        f"{filler}+1 (212) 555-0187": f"{filler}<PHONE>",
    }
    docs_df = add_conflicting_columns(
        table(spark, [(None, text) for text in [*expected, *expected]]), "spans"
    )
    pii_columns = {"spans": detect_pii("text", model), "out": redact_pii("text", model)}
    rows = docs_df.withColumns(pii_columns).collect()
    assert (
        len(rows) == 2 * len(expected)
        and not docs_df.limit(0).withColumns(pii_columns).collect()
    )
    for row in rows:
        assert row.out == expected[row.text]
        pattern_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.by_pattern
        ]
        assert sorted(pattern_spans) == sorted(find_pattern_spans(row.text or ""))


def test_learns_annotated_spans_without_digits_or_titles():
    def make_example(seed: int) -> tuple[str, list[Span]]:
        rng = Random(seed)
        kind, cue, value = [
            ("name", "signed", make_text(rng, 2).title()),
            ("email", "write to", f"{make_text(rng, 1)} at example dot com"),
            ("secret", "password:", make_text(rng, 3).replace(" ", "")),
        ][seed % 3]
        prefix = f"{make_text(rng, 3)} {cue} "
        return f"{prefix}{value} {make_text(rng, 2)}", [
            Span(kind, len(prefix), len(prefix + value))
        ]

    lines, spans = zip(*map(make_example, range(630)))
    fitted_model = SemiMarkovModel.fit(lines[:600], spans[:600])
    assert find_spans(pa.array(lines[600:]), fitted_model) == [
        [(*span, False)] for [span] in spans[600:]
    ]


def test_warns_about_unlearnable_spans():
    lines = ["id4711", "1 " * 17]
    spans = [[Span("id", 2, 6)], [Span("id", 0, 33)]]
    with pytest.warns(UserWarning, match="2 annotated spans"):
        SemiMarkovModel.fit(lines, spans)


def test_marginals_stay_finite_when_every_span_of_a_long_line_is_a_candidate():
    marginals, _ = compute_marginals(np.ones((1000, 1, 16, 8)), np.ones((8, 8)))
    assert np.isfinite(marginals).all() and 0 < marginals[0].sum() < 1


def test_model_fitted_on_no_examples_returns_only_pattern_spans(spark):
    empty_model = fit_pii_model(
        generate_synthetic_examples(table(spark, []), n_lines=1).limit(0)
    )
    assert find_spans(pa.array(["1.2.3.4 or (212) 555-0187"]), empty_model) == [
        [("ip", 0, 7, True)]
    ]
