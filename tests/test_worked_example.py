"""Check features, predictions and a gradient step against hand-computed values for six reviews."""

import math
from dataclasses import replace

import pytest
from pytest import approx

from moodmill import NGRAM, TFIDF, Cleaner, Descent, FeatureSpec, Featurizer, Recipe
from moodmill.frames import create_small_df
from moodmill.operators.explain import get_top_words, with_influence
from moodmill.operators.metrics import balanced_weights, class_sizes
from moodmill.operators.scoring import TextModel, predictions, score
from moodmill.sources.featurizers import load_featurizer, save_featurizer
from moodmill.sources.tables import to_labelled_rows
from moodmill.training.fitting import TrainingTask, fit_model
from moodmill.training.text import split_model, list_term_weights, with_weights
from moodmill.workspace import checkpoint
from tests.support import assert_rows

REVIEWS = [
    (1, "A good, good movie!", 4),
    (2, "Not a good movie.", 1),
    (3, "The movie was very bad", 0),
    (4, "Bad plot; bad acting", 0),
    (5, "It is the... 42", 2),
    (6, "Loved the good movie", 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    texts = to_labelled_rows(
        create_small_df(spark, REVIEWS, "doc_id bigint, text string, sentiment int")
    )
    return checkpoint(Cleaner.english().count(texts, (1, 2)))


@pytest.fixture(scope="module")
def model(spark):
    terms = [
        ("good", 0, math.log(6 / 4), [-1.0, 0.0, 2.0]),
        ("movi", 1, math.log(6 / 5), [0.0, 0.5, 0.0]),
        ("bad", 2, math.log(6 / 3), [2.0, 0.0, -1.0]),
    ]
    schema = "term string, idx int, idf double, weights array<double>"
    return TextModel(TFIDF, create_small_df(spark, terms, schema), (0.0, 0.1, 0.0))


def test_class_weights(docs):
    assert balanced_weights(class_sizes(docs)) == approx([2 / 3, 2, 1])
    assert balanced_weights([2, 0, 1]) == approx([0.5, 0, 1])


def test_tfidf_save_load_round_trip(spark, docs, tmp_path):
    save_featurizer(
        str(tmp_path), Cleaner.english(), Featurizer.fit(docs, TFIDF, numbered=True)
    )
    cleaner, featurizer = load_featurizer(spark, str(tmp_path))
    assert (cleaner, featurizer.spec) == (Cleaner.english(), TFIDF)
    assert featurizer.fitted_shape(6) == (6, 3, 9, 50.0)
    assert_rows(
        featurizer.vocabulary.select("term", "idx", "cf", "df", "idf"),
        [
            ("good", 0, 4, 3, 0.405465),
            ("movi", 1, 4, 4, 0.182322),
            ("bad", 2, 3, 2, 0.693147),
        ],
        1e-6,
    )
    assert_rows(
        featurizer.transform(docs)
        .filter("doc_id IN (1, 4, 5)")
        .select("term", "raw_val", "val"),
        [
            ("good", 0.270310, 0.975645),
            ("movi", 0.060774, 0.219354),
            ("bad", 0.346574, 1.0),
        ],
        1e-6,
    )


@pytest.mark.parametrize(
    ("spec", "cells"),
    [
        (FeatureSpec((1, 2), 3, "count"), [(0, 2.0), (1, 1.0), (3, 1.0)]),
        (FeatureSpec((1, 2), 3, "binary"), [(0, 1.0), (1, 1.0), (3, 1.0)]),
        (FeatureSpec((2, 1), 3, "count"), [(0, 1.0), (1, 2.0), (2, 1.0)]),
    ],
)
def test_ngram_vectors(docs, spec, cells):
    vectors = Featurizer.fit(docs, spec, numbered=True).vectors(docs, normalize=False)
    cells_by_doc = {row.doc_id: sorted(row.cells) for row in vectors.collect()}
    assert (cells_by_doc[1], cells_by_doc[5]) == (cells, [])


@pytest.mark.parametrize(("texts", "value", "filled"), [([], -1.0, 3), ([""], 0.0, 0)])
def test_idf_is_not_clamped(spark, texts, value, filled):
    df = create_small_df(
        spark, enumerate(["good"] * 3 + texts), "doc_id bigint, text string"
    )
    docs = Cleaner().count(df, TFIDF.orders)
    featurizer = Featurizer.fit(docs, TFIDF)
    assert_rows(featurizer.transform(docs).select("val"), [(value,)] * 3)
    assert featurizer.fitted_shape(df.count()).n_nonzero == filled


@pytest.mark.parametrize(
    "change", [{"orders": ()}, {"orders": (0,)}, {"orders": (1, 1)}, {"weighting": "x"}]
)
def test_rejects_invalid_feature_spec(change):
    with pytest.raises(ValueError):
        replace(NGRAM, **change)


def test_predictions(docs, model):
    expected = [
        (1, [0.043588, 0.142609, 0.813803], 2),
        (2, [0.050494, 0.170537, 0.778969], 2),
        (3, [0.808828, 0.146726, 0.044446], 0),
        (4, [0.833781, 0.124707, 0.041512], 0),
        (5, [0.322043, 0.355913, 0.322043], 1),
        (6, [0.050494, 0.170537, 0.778969], 2),
    ]
    assert_rows(
        predictions(docs, {"m": model}).select("doc_id", "proba", "pred"),
        expected,
        1e-6,
    )


def test_score_handles_large_logits_and_ties(docs, model):
    models = {
        "huge": replace(model, bias=(1000.0, 1001.0, 1002.0)),
        "tied": replace(model, bias=(-1.0, 1e-20, 1e-20)),
    }
    row = score(docs.filter("doc_id = 5"), models).first()
    assert row.huge.proba == approx([0.090031, 0.244728, 0.665241], abs=1e-6)
    assert row.tied.pred == 1


def test_explanation(docs, model):
    words = with_influence(get_top_words(docs.filter("doc_id = 3"), model))
    expected = [
        (1, "bad", [0.462098, 0, -0.231049], [100, 0, -50]),
        (2, "movi", [0, 0.030387, 0], [0, 6.575860, 0]),
    ]
    assert_rows(
        words.select("term_rank", "term", "scores", "influence"), expected, 1e-6
    )


def test_gradient_step(docs, model):
    featurizer, init_weights = split_model(model)
    fit = fit_model(
        TrainingTask(featurizer.vectors(docs), Recipe(Descent(epochs=1)), init_weights)
    )
    assert fit.history[0] == approx((1, 0.798422, 0.294), abs=1e-6)
    expected = [
        ("<bias>", 0.006655, 0.134019, -0.040674),
        ("good", -0.975416, -0.019915, 1.995182),
        ("movi", 0.013086, 0.491290, -0.004450),
        ("bad", 2.011402, -0.008886, -1.002666),
    ]
    assert_rows(
        list_term_weights(with_weights(featurizer, fit.weights)), expected, 1e-6
    )
