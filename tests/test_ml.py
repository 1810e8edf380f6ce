import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pytest import approx

from moodmill import NGRAM
from moodmill.ml import GramVectorizer, SoftmaxClassifier, TextCleaner
from tests.brute_force import Features, Loss


def test_saved_pipeline_matches_reference_features_and_probabilities(tables, tmp_path):
    stages = [
        TextCleaner(stopWords=tables.stop_list),
        GramVectorizer(orders=[1, 2], minFreq=5, weighting="count"),
        SoftmaxClassifier(solver="descent", epochs=3, rate=2.0),
    ]
    texts_df = tables.rated_texts()
    Pipeline(stages=stages).fit(texts_df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    rows = model.transform(texts_df).collect()

    texts = [row.text for row in rows]
    labels = [row.label for row in rows]
    expected = Features(texts, tables.cleaner, NGRAM).rows(texts)
    term_by_index = dict(model.stages[1].table.select("idx", "term").collect())
    for row, features in zip(rows, expected, strict=True):
        term_values = zip(
            map(term_by_index.get, row.features.indices),
            row.features.values,
            strict=True,
        )
        assert row.features.size == len(term_by_index) and dict(term_values) == approx(
            features
        )

    reference_model = Loss(expected, labels, penalty=0.001).descend(3, 2.0)
    assert np.array([row.probability for row in rows]) == approx(
        reference_model.proba(expected)
    )
    assert len(model.stages[2].getOrDefault("losses")) == 3
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    assert evaluator.evaluate(model.transform(texts_df)) == approx(
        reference_model.accuracy(expected, labels)
    )


def test_classifier_accepts_dense_vectors_and_custom_column_names(spark):
    rows = [(f"row {i}", Vectors.dense(i - 4.5, 1.0), float(i > 4)) for i in range(10)]
    points_df = spark.createDataFrame(rows, ["key", "x", "y"])
    classifier = SoftmaxClassifier(
        idCol="key", featuresCol="x", labelCol="y", numClasses=2
    )
    assert (
        classifier.fit(points_df).transform(points_df).filter("prediction = y").count()
        == 10
    )
    with pytest.raises(ValueError, match="lbfgs or descent"):
        classifier.fit(points_df, {classifier.solver: "guess"})
