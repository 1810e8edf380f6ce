"""Tests for the volume of data transferred over the network during training."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from moodmill import Descent, ParallelDescent, Recipe
from moodmill.jobs.admission import SingleRunTrainer
from moodmill.operators.scoring import predictions
from moodmill.session import (
    MAX_BROADCAST_WEIGHTS,
    MAX_COLLECTED_VALUES,
    MAX_COLLECTED_WEIGHTS,
)
from moodmill.sources.tables import to_labelled_rows
from moodmill.training import blocks, shards
from moodmill.training.fitting import TrainingTask, fit_model
from moodmill.training.routes import Routes
from moodmill.training.text import fit_featurizers, train_models
from moodmill.training.weights import TableWeights, load_weight_table
from tests.support import assert_rows, get_physical_plan, to_sorted_rows, settings


def make_dense_matrix(spark, n_rows: int, n_features: int) -> DataFrame:
    cells = f"transform(sequence(1, {n_features}), i -> (i AS idx, sin(id * i) AS val)) AS cells"
    return spark.range(n_rows).selectExpr("id AS doc_id", "int(id % 3) AS label", cells)


@pytest.mark.parametrize(("bundle_cells", "n_bundles"), [(10**6, 3), (150, 8)])
def test_each_weight_is_sent_once_per_block_bundle(
    spark, monkeypatch, bundle_cells, n_bundles
):
    task = TrainingTask(make_dense_matrix(spark, 120, 9), Recipe(Descent(epochs=1)))
    n_sent = []
    expected = to_sorted_rows(fit_model(task).weights.frame())

    def routes_spy(*args):
        routes = Routes(*args)
        n_sent.extend(routes.table.selectExpr("sum(length(records)) DIV 8").first())
        return routes

    monkeypatch.setattr(blocks, "Routes", routes_spy)
    monkeypatch.setattr(blocks, "_CELLS_PER_BUNDLE", bundle_cells)
    monkeypatch.setattr(shards, "_SHARD_NUMBERS", 4)
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    sixty_blocks_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0} | sixty_blocks_conf):
        assert_rows(fit_model(task).weights.frame(), expected)
    assert n_sent == [10 * n_bundles]


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected to the driver."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


def test_aggregated_gradient_is_collected_with_minimal_overhead(spark, fetched_bytes):
    task = TrainingTask(make_dense_matrix(spark, 6, 20_000), Recipe(Descent(epochs=1)))
    expected = fit_model(task).weights.values
    with settings(spark, {MAX_COLLECTED_VALUES.key: 0}):
        assert abs(fit_model(task).weights.values - expected).max() < 1e-12
    assert expected[-1].all() and fetched_bytes[-1] < 1.01 * expected.nbytes


def test_large_model_stays_distributed(spark):
    df = spark.range(-1, 500_000).selectExpr(
        "id AS idx", "array_repeat(0D, 5) AS weights"
    )
    assert isinstance(load_weight_table(df, 5), TableWeights)


def test_large_partial_gradients_are_aggregated_before_collect(spark, fetched_bytes):
    fit = fit_model(
        TrainingTask(make_dense_matrix(spark, 6, 200_000), Recipe(Descent(epochs=1)))
    )
    assert fetched_bytes[-1] < 1.01 * fit.weights.values.nbytes


def test_parallel_descent_does_not_collect_redundant_classes(spark, fetched_bytes):
    solver = ParallelDescent(epochs=1, batch_size=2, block_rows=3)
    task = TrainingTask(make_dense_matrix(spark, 12, 5000), Recipe(solver))
    with settings(spark, {MAX_COLLECTED_VALUES.key: 0}):
        weights = fit_model(task).weights
    curvature_bytes, update_bytes = fetched_bytes[-2:]
    assert (
        curvature_bytes < 0.34 * weights.values.nbytes
        and update_bytes < 0.67 * weights.values.nbytes
    )
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0}):
        assert_rows(fit_model(task).weights.frame(), to_sorted_rows(weights.frame()))


def test_weights_above_broadcast_limit_are_not_collected(spark, fetched_bytes):
    df = spark.range(-1, 999).selectExpr("id AS idx", "array_repeat(1D, 3) AS weights")
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 2999}):
        assert isinstance(load_weight_table(df, 3), TableWeights) and not fetched_bytes
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 3000}):
        assert load_weight_table(df, 3).values.sum() == 3000


def test_run_exceeding_collect_limit_across_epochs_stays_distributed(
    spark, fetched_bytes
):
    df = make_dense_matrix(spark, 6, 30_000)
    short_task, long_task = (
        TrainingTask(df, Recipe(ParallelDescent(epochs))) for epochs in (2, 3)
    )
    expected = to_sorted_rows(fit_model(long_task).weights.frame())
    with settings(spark, {MAX_COLLECTED_WEIGHTS.key: 200_000}):
        assert not isinstance(fit_model(short_task).weights, TableWeights)
        fetched_bytes.clear()
        weights = fit_model(long_task).weights
    assert isinstance(weights, TableWeights) and not fetched_bytes
    assert_rows(weights.frame(), expected)


def test_long_run_stops_collecting_per_task_gradients(spark, fetched_bytes):
    with settings(spark, {MAX_COLLECTED_WEIGHTS.key: 20_000}):
        fit_model(
            TrainingTask(make_dense_matrix(spark, 6, 1000), Recipe(Descent(epochs=2)))
        )
    assert fetched_bytes[-1] < 0.51 * fetched_bytes[-2]


def test_admitted_request_respects_collect_limit(spark, tables, tmp_path, monkeypatch):
    request_df = spark.sql(
        "SELECT 1L AS run_id, timestamp_seconds(0) AS submitted_at, 60 AS run_seconds,"
        " 5000L AS n_samples, 2 AS epochs, 0.3D AS lr"
    )
    monkeypatch.setattr("moodmill.training.weights._FEW_WEIGHTS", 0)
    monkeypatch.delattr(blocks.Blocks, "_answer_by_broadcast")
    trainer = SingleRunTrainer(spark, str(tmp_path))
    with settings(spark, {MAX_COLLECTED_WEIGHTS.key: 10}):
        trainer.serve(request_df, tables.texts("phrases", "sentiment"), tables.cleaner)
    [run] = trainer.runs_with_traffic(tables.read("predict_requests")).collect()
    assert run.status == "done" and len(run.ngram_losses) == 2


def test_zero_initial_weights_are_not_collected(spark, fetched_bytes):
    weights_expr = "IF(id = 7, array(1D, 0D, -1D), array_repeat(0D, 3)) AS weights"
    loaded = load_weight_table(
        spark.range(9998, -2, -1).selectExpr("id AS idx", weights_expr), 3
    )
    assert loaded.idx.tolist() == list(range(-1, 9999))
    assert loaded.values[8].tolist() == [1, 0, -1] and abs(loaded.values).sum() == 2
    assert sum(fetched_bytes) < 0.7 * loaded.values.nbytes


def test_trained_model_is_scored_and_read_without_collecting_again(
    tables, fetched_bytes
):
    docs = tables.cleaner.count(
        to_labelled_rows(tables.texts("phrases", "sentiment")), (1, 2)
    )
    # Some vocabulary terms are missing from this subset, so they get no trained weights.
    train_df = docs.filter("doc_id % 7 = 0")
    models = train_models(
        fit_featurizers(docs), train_df, Recipe(Descent(epochs=2))
    ).models
    fetched_bytes.clear()
    scored_df = predictions(docs, models, ["n_known", "logits"])
    assert not fetched_bytes
    for model in models.values():
        assert "BroadcastExchange" not in get_physical_plan(model.vocabulary)
    table_models = {
        name: replace(model, known_terms=None) for name, model in models.items()
    }
    assert_rows(
        scored_df,
        to_sorted_rows(predictions(docs, table_models, ["n_known", "logits"])),
    )
