"""Test queries with no SQL equivalent against Python reference features and exact minimisers."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from moodmill import NGRAM, Tables
from moodmill.operators.features import MODEL_SPECS
from moodmill.operators.sampling import with_stratified_split
from moodmill.plans import corpus_sql, scoring_sql, shared_sql, vocabulary_sql
from tests.brute_force import Features, Loss, count_ngrams, assign_blocks, extract_terms
from tests.support import run_sql


@pytest.fixture(scope="module")
def cleaner(spark, data_dir):
    return Tables(spark, data_dir).cleaner


@pytest.fixture(scope="module")
def rated(spark, data_dir):
    """Return the rated phrases in corpus order with their train/test split assignment."""
    sql = f"SELECT doc_id, text, label, sentiment, sentence_id FROM ({shared_sql.RATED}) ORDER BY 1"
    return add_split(spark, run_sql(sql, data_dir).to_pandas())


def add_split(spark, docs: pd.DataFrame) -> pd.DataFrame:
    split_df = with_stratified_split(
        spark.createDataFrame(docs[["doc_id", "label"]])
    ).drop("label")
    return docs.drop(columns="split", errors="ignore").merge(
        split_df.toArrow().to_pandas()
    )


def split_train_test(docs: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return docs[docs.split == "train"], docs[docs.split == "test"]


def fit_reference_model(features: Features, docs: pd.DataFrame, **loss_kwargs):
    return Loss(features.rows(docs.text), docs.label, **loss_kwargs).minimise()


def approx_accuracy(model, features: Features, docs: pd.DataFrame):
    """Return the model's accuracy with a tolerance for about one row on a decision boundary."""
    return approx(
        model.accuracy(features.rows(docs.text), docs.label), abs=0.002 + 1 / len(docs)
    )


def assert_same_predictions(predictions, proba: np.ndarray) -> None:
    predicted_class_proba = proba[np.arange(len(proba)), np.asarray(predictions)]
    assert (predicted_class_proba >= proba.max(axis=1) - 0.01).all()


def majority_share(docs: pd.DataFrame) -> float:
    return docs.label.value_counts().max() / len(docs)


def test_stratified_split(result_of, data_dir, rated):
    split = result_of("stratified_split").to_pandas().sort_values("phrase_id")
    assert split.phrase_id.tolist() == rated.doc_id.tolist()
    assert split.label.tolist() == rated.label.tolist()
    quotas = (
        run_sql(corpus_sql.CLASS_WEIGHTS, data_dir)
        .to_pandas()
        .set_index("label")
        .n_train
    )
    assert Counter(split[split.split == "train"].label) == quotas.to_dict()
    lower_half = split.head(len(split) // 2)
    assert (lower_half.split == "test").mean() == approx(
        0.2, abs=0.05 if len(split) > 500 else 0.1
    )


def test_accuracy(result_of, data_dir, rated):
    predictions = run_sql(scoring_sql.PREDICT_PROBA, data_dir).to_pandas()
    predictions = predictions.merge(rated, left_on="phrase_id", right_on="doc_id")
    groups = predictions.groupby(["model", "split"])
    result = result_of("accuracy").to_pandas().set_index(["model", "split"])
    assert len(result) == len(groups)
    for key, docs in groups:
        is_correct = docs.pred == docs.label
        expected = [
            len(docs),
            is_correct.sum(),
            is_correct.mean(),
            majority_share(docs),
        ]
        assert list(result.loc[key]) == approx(expected)


def test_run_train_requests(spark, result_of, data_dir, cleaner, rated):
    ids = run_sql("SELECT phrase_id FROM phrases ORDER BY 1", data_dir)[
        "phrase_id"
    ].to_pylist()
    requests = {
        row["run_id"]: row
        for row in run_sql("FROM train_requests", data_dir).to_pylist()
    }
    runs = result_of("run_train_requests").to_pylist()
    assert sorted(run["run_id"] for run in runs) == sorted(requests)
    for run in runs:
        overrides = {
            key: value
            for key, value in requests[run["run_id"]].items()
            if value is not None
        }
        expected = (
            dict.fromkeys(run)
            | {"n_samples": 30000, "epochs": 20, "lr": 0.3}
            | overrides
        )
        docs = rated[rated.doc_id.isin(ids[: run["n_samples"]])]
        features_by_model = {
            name: Features(docs.text, cleaner, spec)
            for name, spec in MODEL_SPECS.items()
        }
        if min(run["n_samples"], run["epochs"], run["lr"]) <= 0:
            expected["status"] = "rejected"
        elif 1 in Counter(docs.label).values() or not all(features_by_model.values()):
            expected["status"] = "error"
        else:
            train, test = split_train_test(add_split(spark, docs))
            expected |= {"status": "done", "n_train": len(train)}
            expected["n_test"] = math.ceil(len(docs) / 5)
            for name, features in features_by_model.items():
                loss = Loss(features.rows(train.text), train.label)
                model = loss.descend_in_blocks(
                    assign_blocks(train.doc_id), run["epochs"], run["lr"]
                )
                expected[f"{name}_features"] = len(features)
                expected[f"{name}_accuracy"] = approx_accuracy(model, features, test)
        assert run == expected


def test_train_publish_score(result_of, data_dir, cleaner, rated):
    reviews = run_sql("FROM reviews ORDER BY review_id", data_dir).to_pandas()
    result = result_of("train_publish_score").to_pandas().sort_values("review_id")
    for name, spec in MODEL_SPECS.items():
        features = Features(rated.text, cleaner, spec)
        scores = result[result.model == name]
        rows = features.rows(reviews.review_text)
        proba = scores[["p_negative", "p_neutral", "p_positive"]].to_numpy()
        assert scores.review_id.tolist() == reviews.review_id.tolist()
        assert scores.n_known.tolist() == [len(row) for row in rows]
        assert scores.pred.tolist() == proba.argmax(axis=1).tolist()
        assert (
            np.abs(proba - fit_reference_model(features, rated).proba(rows)).max()
            < 0.005
        )


def test_model_tables(result_of, cleaner, rated):
    result = result_of("model_tables").to_pandas().sort_values("idx")
    for name, spec in MODEL_SPECS.items():
        features = Features(rated.text, cleaner, spec)
        model_table = result[result.model == name]
        expected_terms = sorted(features.idf, key=lambda ngram: ngram.count("_"))
        assert model_table.term.tolist() == [*expected_terms, "<bias>"]
        assert model_table.idx[:-1].tolist() == list(range(len(features)))
        assert model_table.idf[:-1].tolist() == approx(
            list(map(features.idf.get, expected_terms))
        )
        loss = Loss(features.rows(rated.text), rated.label)
        weights = (
            model_table.set_index("term")
            .filter(like="w_")
            .loc[[*loss.columns, "<bias>"]]
        )
        min_loss = loss.value(loss.minimise().weights)
        assert loss.value(weights.to_numpy()) == approx(min_loss, abs=1e-5)


def test_gated_retrain(result_of, data_dir, cleaner, rated):
    sql = "SELECT phrase_id AS doc_id FROM phrases ORDER BY added_at NULLS FIRST, phrase_id"
    chronological_docs = run_sql(sql, data_dir).to_pandas().merge(rated)
    n_train = len(rated) - math.ceil(len(rated) / 5)
    train = chronological_docs[:n_train]
    test = chronological_docs[n_train:]
    baseline = run_sql(scoring_sql.PREDICT_PROBA, data_dir).to_pandas()
    baseline = baseline.merge(test, left_on="phrase_id", right_on="doc_id")
    result = result_of("gated_retrain").to_pandas().set_index("model")
    for name, spec in MODEL_SPECS.items():
        features = Features(train.text, cleaner, spec)
        row = result.loc[name]
        assert (row.n_train, row.n_test, row.n_features) == (
            n_train,
            len(test),
            len(features),
        )
        assert row.old_accuracy == approx(
            (baseline.pred == baseline.label)[baseline.model == name].mean()
        )
        assert row.new_accuracy == approx_accuracy(
            fit_reference_model(features, train), features, test
        )
    assert (
        result.promoted.tolist()
        == [(result.new_accuracy >= result.old_accuracy).all()] * 2
    )


def test_five_class_fit(spark, result_of, cleaner, rated):
    valid_docs = rated[rated.sentiment.between(0, 4)]
    docs = add_split(spark, valid_docs.assign(label=valid_docs.sentiment))
    result = result_of("five_class_fit").to_pandas().sort_values("phrase_id")
    assert (
        result.iloc[:, :3].values.tolist()
        == docs[["doc_id", "label", "split"]].values.tolist()
    )
    features = Features(docs.text, cleaner, NGRAM)
    proba = fit_reference_model(features, split_train_test(docs)[0], n_classes=5).proba(
        features.rows(docs.text)
    )
    assert_same_predictions(result.pred, proba)
    assert np.abs(result.confidence - proba.max(axis=1)).max() < 0.005


def test_softmax_fit(result_of, data_dir):
    rows, labels = [], []
    for record in run_sql(
        "FROM feature_rows WHERE class_id IN (0, 1, 2)", data_dir
    ).to_pylist():
        row = Counter()
        for cell in filter(None, record["cells"] or ()):
            if None not in cell.values() and cell["idx"] >= 0:
                row[cell["idx"]] += cell["val"]
        rows.append(row)
        labels.append(record["class_id"])
    loss = Loss(rows, labels, penalty=0.001)
    weights = result_of("softmax_fit").to_pandas().set_index("idx")
    assert sorted(weights.index) == [-1, *loss.columns]
    actual_loss = loss.value(weights.loc[[*loss.columns, -1]].to_numpy())
    assert actual_loss == approx(loss.value(loss.minimise().weights), abs=1e-5)


def test_dense_softmax_fit(result_of, data_dir):
    sql = """FROM embeddings WHERE label IS NOT NULL AND len(embedding) = 64
             AND len([x FOR x IN embedding IF isfinite(x)]) = 64 ORDER BY vec_id"""
    embeddings = run_sql(sql, data_dir).to_pandas()
    classes, labels = np.unique(embeddings.label, return_inverse=True)
    rows = [dict(enumerate(vector.tolist())) for vector in embeddings.embedding]
    proba = Loss(rows, labels, 0.001, len(classes)).minimise().proba(rows)
    result = result_of("dense_softmax_fit").to_pandas().sort_values("vec_id")
    assert (
        result[["vec_id", "label"]].values.tolist()
        == embeddings[["vec_id", "label"]].values.tolist()
    )
    assert_same_predictions(np.searchsorted(classes, result.pred), proba)
    assert np.abs(result.confidence - proba.max(axis=1)).max() < 0.002
    assert np.abs(result.p_label - proba[np.arange(len(rows)), labels]).max() < 0.002


def test_approx_vocabulary_size(result_of, data_dir, cleaner):
    texts = {
        "phrases": run_sql("SELECT phrase FROM phrases", data_dir)[0].to_pylist(),
        "reviews": run_sql("SELECT review_text FROM reviews", data_dir)[0].to_pylist(),
    }
    docs = {
        corpus: [extract_terms(text, cleaner) for text in texts[corpus]]
        for corpus in texts
    }
    docs["both"] = docs["phrases"] + docs["reviews"]
    result = result_of("approx_vocabulary_size").to_pandas()
    assert len(result.groupby(["corpus", "gram_order"])) == len(result) == 9
    for row in result.itertuples():
        ngram_counts = Counter()
        for terms in docs[row.corpus]:
            ngram_counts.update(count_ngrams(terms, [row.gram_order]))
        assert row.n_occurrences == ngram_counts.total()
        assert row.approx_distinct == approx(len(ngram_counts), rel=0.03)


def test_approx_frequent_ngrams(result_of, data_dir):
    exact = (
        run_sql(vocabulary_sql.NGRAM_COUNTS, data_dir)
        .to_pandas()
        .query("gram_order <= 2")
    )
    exact["total"] = exact.groupby("gram_order").cf.transform("sum")
    result = result_of("approx_frequent_ngrams").to_pandas()
    joined = result.merge(exact, validate="one_to_one")
    assert len(joined) == len(result)
    assert set(exact[exact.cf >= exact.total / 5000].gram) <= set(joined.gram)
    assert (joined.n_total == joined.total).all()
    assert (joined.cf >= joined.total / 10000).all()
    assert (joined.cf - joined.approx_count).between(0, joined.total / 10000).all()


def test_approx_confidence_quantiles(result_of, data_dir):
    exact = (
        run_sql(scoring_sql.PREDICT, data_dir).to_pandas().groupby(["model", "pred"])
    )
    result = result_of("approx_confidence_quantiles").to_pandas().sort_values("pct")
    assert len(result) == 5 * len(exact)
    for key, quantiles in result.groupby(["model", "pred"]):
        confidences = np.sort(exact.get_group(key).confidence)
        n = len(confidences)
        assert quantiles.pct.tolist() == [5, 25, 50, 75, 95]
        assert (
            quantiles.confidence.is_monotonic_increasing
            and (quantiles.n_reviews == n).all()
        )
        for row in quantiles.itertuples():
            within_rank_error = (
                np.abs(np.arange(1, n + 1) - n * row.pct / 100) <= 0.01 * n + 1
            )
            assert np.abs(confidences[within_rank_error] - row.confidence).min() < 1e-9
