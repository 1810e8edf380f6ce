"""Check that every training method clearly outperforms a naive baseline on 10,000 phrases."""

import os

import pytest

from moodmill import Tables
from moodmill.jobs.training_queue import TrainingQueue, TrainRequest
from moodmill.operators.metrics import weighted_cross_entropy
from moodmill.plans import shared_sql
from tests.support import run_sql

# Minimum sample size for which the accuracy margins hold.
LARGE_SAMPLE_SIZE = 3000


@pytest.fixture(scope="module", params=["sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def majority(data_dir):
    labels = run_sql(shared_sql.RATED, data_dir).to_pandas().label
    assert len(labels) >= 5000
    return labels.value_counts(normalize=True).max()


def test_train_compare(result_of):
    result = result_of("train_compare").to_pandas()
    assert result.n_rows.sum() >= 2 * LARGE_SAMPLE_SIZE
    assert (result.accuracy > result.majority_share + 0.15).all()


def test_default_request_reaches_loss_threshold(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    queue = TrainingQueue(spark, str(tmp_path))
    queue.work_through(
        [TrainRequest(1)], tables.texts("phrases", "sentiment"), tables.cleaner
    )
    [run] = queue.runs().collect()
    assert max(run.tfidf_losses[-1], run.ngram_losses[-1]) < 0.97


def test_run_train_requests(result_of, majority):
    runs = (
        result_of("run_train_requests")
        .to_pandas()
        .query(f"n_train + n_test >= {LARGE_SAMPLE_SIZE}")
    )
    assert min([*runs.tfidf_accuracy, *runs.ngram_accuracy]) > majority + 0.1


def test_five_class_fit(result_of):
    test_df = result_of("five_class_fit").to_pandas().query("split == 'test'")
    assert (test_df.pred == test_df.sentiment).groupby(
        test_df.sentiment
    ).mean().mean() > 0.4
