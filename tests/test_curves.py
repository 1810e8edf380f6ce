"""Tests for ROC and precision-recall curve points and the data shuffled to compute them."""

import random
import re

import pytest

from moodmill.frames import create_small_df
from moodmill.operators import curves
from moodmill.workspace import checkpoint
from tests.support import assert_rows

SCHEMA = "model string, label int, proba array<double>"


@pytest.fixture(scope="module")
def predicted() -> list[tuple]:
    """Return predictions with scores near bin edges, a hot score (20% of rows), duplicates and nulls."""
    rng = random.Random(0)
    scores = [0, 10**9, *[65_536] * 50]
    scores += [
        rng.choice([1, 2, 9000]) * 65_536 + rng.randint(-9, 9) for _ in range(200)
    ]
    rows = [
        (rng.choice("ab"), rng.randint(0, 1), [s / 1e9, 1 - s / 1e9]) for s in scores
    ]
    edge_case_rows = [
        ("a", None, [0.5, 0.5]),
        ("a", 0, None),
        ("a", 1, []),
        ("b", 1, [None, 0.5]),
    ]
    return [*rows, *rows[-20:], *edge_case_rows, (None, 0, [0.5, 0.5])]


def test_per_score_and_cumulative_counts_match_reference(spark, predicted):
    scores = [
        (model, label, round(p * 1e9), true_label)
        for model, true_label, proba in predicted
        for label, p in enumerate(proba or [])
        if model is not None and p is not None
    ]

    def compute_expected_point(model, label, threshold):
        labelled_scores = [
            row[2:]
            for row in scores
            if row[:2] == (model, label) and row[3] is not None
        ]
        at_threshold = [
            true_label == label
            for score, true_label in labelled_scores
            if score == threshold
        ]
        at_or_above = [
            true_label == label
            for score, true_label in labelled_scores
            if score >= threshold
        ]
        counts = [
            flags.count(is_positive)
            for flags in (at_threshold, at_or_above)
            for is_positive in (True, False)
        ]
        return (model, label, threshold, *counts)

    points_df = curves.cutoff_counts(
        create_small_df(spark, predicted, SCHEMA).repartition(3)
    )
    assert points_df.columns == [
        "model",
        "label",
        "score",
        "n_label",
        "n_other",
        "tp",
        "fp",
    ]
    assert_rows(points_df, {compute_expected_point(*row[:3]) for row in scores})


def test_empty_predictions_produce_zero_counts_and_null_auc(spark):
    auc_df = curves.curve_areas(create_small_df(spark, [], SCHEMA), ["a"])
    assert_rows(auc_df, [("a", label, 0, 0, None, None) for label in range(3)])


def test_score_shuffles_include_only_keys_and_counts(
    spark, predicted, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(curves, "checkpoint", explain_and_checkpoint)
    curves.cutoff_counts(
        create_small_df(spark, predicted, SCHEMA).repartition(3)
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*)", capsys.readouterr().out
    )
    assert {
        int(n_columns) for n_columns, columns in exchange_inputs if "score#" in columns
    } == {5}
