"""Test reports against hand-computed results on a small synthetic dataset.

In the current release, "good" alone gives the probabilities (1/8, 1/8, 3/4) and "bad" the reverse.
The n-gram vocabulary contains "not good", which gives (1/8, 3/4, 1/8), instead of "good". A text
with no in-vocabulary terms gets uniform probabilities, so the tie resolves to class 0. The previous
release scores "good" as negative.
"""

from datetime import date, timedelta
from math import log

import pytest

from tests.awkward_data import MONDAY, write_tables
from tests.support import assert_rows

W = log(6)
DAY = date(2025, 1, 6)
NEXT_WEEK = date(2025, 1, 13)
TABLES = {
    "stop_words": [("the",)],
    "model_releases": [(release_id, MONDAY, *[0.0] * 6) for release_id in (1, 2)],
    "tfidf_terms": [
        (1, "good", 0, 1.0, W, 0.0, 0.0),
        (2, "good", 0, 1.0, 0.0, 0.0, W),
        (2, "bad", 1, 2.0, W, 0.0, 0.0),
    ],
    "ngram_terms": [
        (1, "bad", 0, W, 0.0, 0.0),
        (2, "bad", 0, W, 0.0, 0.0),
        (2, "not_good", 1, 0.0, W, 0.0),
    ],
    "phrases": [
        (1, 1, 7, MONDAY, "good film", 4),
        (2, 1, 7, MONDAY, "not good", 2),
        (3, 2, 7, MONDAY, "the bad film", 0),
        (4, 3, 8, MONDAY, "film", 3),
        (5, 3, 8, MONDAY, "good", None),
    ],
    "reviews": [
        (1, 7, MONDAY, "good"),
        (2, 7, MONDAY, "not good"),
        (3, 7, MONDAY + timedelta(weeks=1), "bad"),
    ],
    "feature_rows": [
        (1, 0, [(5, 1.0), (2, -4.0), (5, 2.0)]),
        (2, 0, [(1, 0.0)]),
        (3, 0, []),
    ],
}


def fill_missing_with_zeros(
    values_by_key: dict, keys: list[tuple], zeros: tuple
) -> list[tuple]:
    return [(*key, *values_by_key.get(key, zeros)) for key in keys]


CLASS_PAIRS = [(label_a, label_b) for label_a in range(3) for label_b in range(3)]
EXPECTED = {
    "calibration_bins": [
        ("tfidf", 3, 1, 1 / 3, 0.0, 0.5),
        ("tfidf", 7, 3, 0.75, 2 / 3, 2 / 3),
        ("ngram", 3, 2, 1 / 3, 0.0, 0.5),
        ("ngram", 7, 2, 0.75, 1.0, 1.0),
    ],
    "confusion_matrix": [
        *(("tfidf", label, 1, 0, 0.0, None) for label in range(3)),
        ("tfidf", 0, 0, 1, 1.0, 0.5),
        ("tfidf", 0, 2, 0, 0.0, 0.0),
        ("tfidf", 1, 0, 0, 0.0, 0.0),
        ("tfidf", 1, 2, 1, 1.0, 0.5),
        ("tfidf", 2, 0, 1, 0.5, 0.5),
        ("tfidf", 2, 2, 1, 0.5, 0.5),
        *(("ngram", label, 2, 0, 0.0, None) for label in range(3)),
        ("ngram", 0, 0, 1, 1.0, 1 / 3),
        ("ngram", 0, 1, 0, 0.0, 0.0),
        ("ngram", 1, 0, 0, 0.0, 0.0),
        ("ngram", 1, 1, 1, 1.0, 1.0),
        ("ngram", 2, 0, 2, 1.0, 2 / 3),
        ("ngram", 2, 1, 0, 0.0, 0.0),
    ],
    "negation_accuracy": [(False, 1, 1, 1, 0, 1), (True, 1, 0, 0, 1, 0)],
    "accuracy_by_film": [
        (7, "tfidf", 3, 2, 2 / 3, log(4 / 3 * 8 * 4 / 3) / 3),
        (7, "ngram", 3, 2, 2 / 3, log(3 * 4 / 3 * 4 / 3) / 3),
        (8, "tfidf", 1, 1, 0.0, log(3)),
        (8, "ngram", 1, 1, 0.0, log(3)),
    ],
    "costliest_errors": [
        ("tfidf", 1, 1, 2, 2, 1 / 8),
        ("tfidf", 2, 1, 4, 0, 1 / 3),
        ("ngram", 2, 1, 1, 0, 1 / 3),
        ("ngram", 2, 2, 4, 0, 1 / 3),
    ],
    "film_sentiment_trend": [
        (7, DAY, 1, 1, 0, 0.0, 0.0),
        (7, NEXT_WEEK, 1, 0, 0, -5 / 8, -5 / 24),
    ],
    "film_top_words": [(7, 1, "bad", -2 * W, 1), (7, 2, "good", 1.5 * W, 2)],
    "top_class_terms": [
        ("tfidf", 0, 1, "bad", W, 1),
        ("tfidf", 0, 2, "good", 0.0, 2),
        ("tfidf", 1, 1, "bad", 0.0, 1),
        ("tfidf", 1, 2, "good", 0.0, 2),
        ("tfidf", 2, 1, "good", 2 * W, 2),
        ("tfidf", 2, 2, "bad", 0.0, 1),
        ("ngram", 0, 1, "bad", W, 1),
        ("ngram", 0, 2, "not_good", 0.0, 1),
        ("ngram", 1, 1, "not_good", W, 1),
        ("ngram", 1, 2, "bad", 0.0, 1),
        ("ngram", 2, 1, "bad", 0.0, 1),
        ("ngram", 2, 2, "not_good", 0.0, 1),
    ],
    "model_agreement": fill_missing_with_zeros(
        {(0, 0): (1, 0.0), (2, 0): (1, 5 / 12), (2, 1): (1, 5 / 8)},
        CLASS_PAIRS,
        (0, None),
    ),
    "release_shift": [(1, "tfidf", 0, 2, 0.75, 0.75), (2, "tfidf", 0, 2, 0.75, 0.75)]
    + [(2, "ngram", 0, 1, 1 / 3, 0.75)],
    "vocabulary_coverage": [
        (1, DAY, 2, 3, 1, 1 / 3, 0),
        (2, DAY, 2, 3, 1, 1 / 3, 0),
        (1, NEXT_WEEK, 1, 1, 1, 1.0, 1),
        (2, NEXT_WEEK, 1, 1, 0, 0.0, 0),
    ],
    "vocabulary_drift": [
        ("good", "kept", 3, 1.0, log(5 / 4)),
        ("film", "added", 3, None, log(5 / 4)),
        ("bad", "dropped", 1, 2.0, None),
    ],
    "min_freq_sweep": fill_missing_with_zeros(
        {
            (1, 1): (4, 8, 1.0),
            (1, 2): (2, 6, 0.75),
            (1, 3): (2, 6, 0.75),
            (2, 1): (3, 3, 1.0),
        },
        [
            (order, min_freq)
            for order in (1, 2)
            for min_freq in (1, 2, 3, 5, 10, 20, 50, 100)
        ],
        (0, 0, 0.0),
    ),
    "l2_normalize": [(1, 2, -0.8), (1, 5, 0.6), (2, 1, 0.0)],
}


@pytest.fixture(scope="module", params=["tiny"])
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    write_tables(folder, TABLES)
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(result_of, name):
    assert_rows(result_of(name), EXPECTED[name])
