import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pytest import approx

from moodmill import Descent, Lbfgs, ParallelDescent, Recipe, TrainingError
from moodmill.frames import create_small_df
from moodmill.functions.sparse import SparseRows
from moodmill.jobs.matrix import classify_dense, fit_sparse
from moodmill.operators.metrics import balanced_weights
from moodmill.operators.vector_scoring import score_vectors
from moodmill.session import MAX_BROADCAST_WEIGHTS, MAX_COLLECTED_VALUES
from moodmill.training import descent, shards
from moodmill.training.blocks import Blocks, LossRequest
from moodmill.training.fitting import TrainingTask, fit_model, fit_models
from moodmill.training.weights import ArrayWeights, TableWeights, load_weight_table
from moodmill.workspace import checkpoint
from tests.brute_force import Loss, assign_blocks
from tests.support import assert_rows, get_physical_plan, to_sorted_rows, settings

SCHEMA = "doc_id bigint, label int, cells array<struct<idx: int, val: double>>"
_RNG = np.random.default_rng(5)
LABELS = _RNG.choice(3, 90, p=[0.6, 0.3, 0.1])
MATRIX = (_RNG.normal(size=(90, 5)) + np.eye(5)[LABELS]) * (_RNG.random((90, 5)) < 0.7)
SPARSE_ROWS = [
    {j: value for j, value in enumerate(row.tolist()) if value} for row in MATRIX
]


@pytest.fixture(scope="module")
def rows(spark):
    valid_rows = [
        (i, int(LABELS[i]), list(row.items())) for i, row in enumerate(SPARSE_ROWS)
    ]
    invalid_rows = [(90, None, [(7, 1.0)]), (91, 3, [(8, 1.0)])]
    return checkpoint(
        create_small_df(spark, valid_rows + invalid_rows, SCHEMA).repartition(4)
    )


def move_bias_last(fit) -> np.ndarray:
    return np.roll(fit.weights.values, -1, axis=0)


def test_fit_is_saved_with_losses_and_skipped_row_counts(rows, tmp_path):
    saved_fit = fit_sparse(
        rows, str(tmp_path), Recipe(Descent(epochs=1, rate=0.5), penalty=0.0)
    )
    assert saved_fit.note == {"used": 90, "unlabelled": 1, "out_of_range": 1}
    assert_rows(saved_fit.table("losses"), [(1, np.log(3), 0.49)])


def test_gradient_matches_finite_differences(rows):
    with Blocks(rows.selectExpr("*", "0 AS part"), 3) as blocks:
        point, direction = np.random.default_rng(0).normal(size=(2, 6, 3))
        zeros = load_weight_table(blocks.zeros(0), 3)
        class_weights = balanced_weights(blocks.class_sizes(0))
        points = (zeros.holding(point + step * direction) for step in (-1e-6, 0, 1e-6))
        backward, central, forward = blocks.answer(
            [LossRequest(blocks, 0, w, class_weights) for w in points]
        )
    assert (forward.loss - backward.loss) / 2e-6 == approx(
        (central.gradient.values * direction).sum()
    )


def test_lbfgs_finds_the_same_minimum_as_mllib(spark, rows):
    sample_weights = balanced_weights(np.bincount(LABELS))[LABELS].tolist()
    examples = zip(
        map(Vectors.dense, MATRIX), LABELS.tolist(), sample_weights, strict=True
    )
    mllib_model = LogisticRegression(
        regParam=0.01, standardization=False, weightCol="w", tol=1e-10
    ).fit(spark.createDataFrame(list(examples), ["features", "label", "w"]).coalesce(1))
    fit = fit_model(TrainingTask(rows, Recipe(Lbfgs(tolerance=1e-12), penalty=0.01)))
    assert fit.history[-1].loss == approx(
        mllib_model.summary.objectiveHistory[-1], abs=1e-9
    )
    assert fit.weights.values[1:] == approx(
        mllib_model.coefficientMatrix.toArray().T, abs=1e-4
    )


def test_models_trained_together_are_independent(rows):
    tasks = {
        "short": TrainingTask(
            rows, Recipe(Descent(epochs=2, rate=0.5), balanced=False)
        ),
        "subset": TrainingTask(
            rows.filter("doc_id < 50"), Recipe(Descent(epochs=4), penalty=0.1)
        ),
        "converged": TrainingTask(rows, Recipe(Lbfgs(tolerance=1e-10), penalty=0.1)),
    }
    fits = fit_models(tasks)
    expected_short = Loss(SPARSE_ROWS, LABELS, balanced=False).descend(2, 0.5)
    expected_subset = Loss(SPARSE_ROWS[:50], LABELS[:50], penalty=0.1).descend(4, 0.3)
    expected_converged = Loss(SPARSE_ROWS, LABELS, penalty=0.1).minimise()
    assert move_bias_last(fits["short"]) == approx(expected_short.weights, abs=1e-12)
    assert move_bias_last(fits["subset"]) == approx(expected_subset.weights, abs=1e-12)
    assert move_bias_last(fits["converged"]) == approx(
        expected_converged.weights, abs=1e-4
    )


@pytest.mark.parametrize(
    "solver",
    [
        Descent(epochs=2, batch_size=50),
        ParallelDescent(epochs=2, batch_size=8, block_rows=30),
        ParallelDescent(epochs=2, batch_size=8, block_rows=10),
        Lbfgs(tolerance=1e-7),
    ],
    ids=["descent", "parallel", "many blocks", "lbfgs"],
)
def test_sharded_training_matches_broadcast_training(spark, rows, solver):
    task = TrainingTask(rows, Recipe(solver, penalty=0.1, noise=0.01))
    broadcast = fit_model(task)
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 10}):
        sharded = fit_model(task)
    assert isinstance(broadcast.weights, ArrayWeights) and isinstance(
        sharded.weights, TableWeights
    )
    assert [epoch.loss for epoch in sharded.history] == approx(
        [epoch.loss for epoch in broadcast.history]
    )
    assert sharded.weights.bias() == approx(broadcast.weights.bias())
    assert_rows(sharded.weights.frame(), to_sorted_rows(broadcast.weights.frame()))


def test_sharded_vector_arithmetic_avoids_shuffle(spark):
    weights_df = spark.range(-1, 50).selectExpr(
        "id AS idx", "array(1D, id, 3D) AS weights"
    )
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 10}):
        weights = load_weight_table(weights_df, 3)
    sum_df = weights.plus((2.0, weights.times(weights).settled())).frame()
    assert sorted(sum_df.collect()) == [
        (i, [3.0, i + 2.0 * i * i, 21.0]) for i in range(-1, 50)
    ]
    assert "Union" in get_physical_plan(sum_df) and "Exchange" not in get_physical_plan(
        sum_df
    )
    assert (
        sum_df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_multi_region_tree_aggregation_matches_broadcast_training(
    spark, rows, monkeypatch
):
    recipe = Recipe(Descent(epochs=2), noise=0.01)
    tasks = {
        "all": TrainingTask(
            rows, recipe, on_epoch=lambda fit: spark.catalog.clearCache()
        ),
        "none": TrainingTask(rows.limit(0), Recipe(noise=0.01)),
    }
    broadcast = fit_models(tasks)
    monkeypatch.setattr(shards, "_SHARD_NUMBERS", 2)
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 12}
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0} | small_batch_conf):
        sharded = fit_models(tasks)
    for name in tasks:
        assert_rows(
            sharded[name].weights.frame(),
            to_sorted_rows(broadcast[name].weights.frame()),
        )


@pytest.mark.parametrize(
    "shard_numbers", [1 << 17, 2], ids=["one region", "many regions"]
)
def test_sharded_pass_also_computes_dot_products(
    spark, rows, monkeypatch, shard_numbers
):
    def evaluate_loss_and_dots():
        with Blocks(rows.selectExpr("*", "0 AS part"), 3, block_rows=15) as blocks:
            weights = load_weight_table(blocks.zeros(0), 3).map(
                lambda weight: weight + [1, 0, -2], np.cos
            )
            request = LossRequest(
                blocks, 0, weights, np.ones(3), factors=lambda w, g: ([g], [w, g])
            )
            [result] = blocks.answer([request])
        return result, weights.dots([result.gradient], [weights, result.gradient])

    broadcast, _ = evaluate_loss_and_dots()
    monkeypatch.setattr(shards, "_SHARD_NUMBERS", shard_numbers)
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0}):
        sharded, recomputed_dots = evaluate_loss_and_dots()
    assert sharded.loss == approx(broadcast.loss) and sharded.weights.stored
    assert sharded.dots == approx(broadcast.dots) and sharded.dots == approx(
        recomputed_dots
    )
    assert sharded.weights.bias() == approx(broadcast.weights.bias())
    assert_rows(sharded.gradient.frame(), to_sorted_rows(broadcast.gradient.frame()))


def test_sharded_lbfgs_step_shuffles_only_weight_slices_and_gradients(
    spark, rows, monkeypatch
):
    plans, checkpoint_counts = [], []

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(shards, "checkpoint", record_checkpoint)
    recipe = Recipe(Lbfgs(tolerance=1e-5, memory=2), penalty=0.1)
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 0}):
        sharded = fit_model(
            TrainingTask(
                rows, recipe, on_epoch=lambda _: checkpoint_counts.append(len(plans))
            )
        )
    assert set(np.diff(checkpoint_counts)) == {1} and len(checkpoint_counts) > 2
    assert (
        plans[-1].count("ENSURE_REQUIREMENTS")
        == plans[-1].count("AggregatePython")
        == 1
    )
    assert_rows(
        sharded.weights.frame(),
        to_sorted_rows(fit_model(TrainingTask(rows, recipe)).weights.frame()),
    )


def test_parallel_descent_averages_block_updates_regardless_of_partitioning(rows):
    blocks = assign_blocks(range(90), block_rows=40)
    expected = Loss(SPARSE_ROWS, LABELS, penalty=0.1).descend_in_blocks(
        blocks, 3, 0.3, batch_size=10
    )
    recipe = Recipe(
        ParallelDescent(epochs=3, batch_size=10, block_rows=40), penalty=0.1
    )
    for df in (rows, rows.orderBy("label", "cells").coalesce(1)):
        assert move_bias_last(fit_model(TrainingTask(df, recipe))) == approx(
            expected.weights, abs=1e-12
        )


def test_parallel_descent_learns_rare_features_like_sequential_descent(spark):
    # Every row has one shared, uninformative feature and one unique feature.
    cells_expr = (
        "array((0L AS idx, 0.5D AS val), (id + 1 AS idx, 0.8D AS val)) AS cells"
    )
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "int(id % 3) AS label", cells_expr
    )
    mean_weights = []
    for block_rows in (3000, 30):
        solver = ParallelDescent(epochs=10, batch_size=15, block_rows=block_rows)
        rare_weights = fit_model(TrainingTask(df, Recipe(solver))).weights.values[2:]
        mean_weights.append(rare_weights[np.arange(3000), np.arange(3000) % 3].mean())
    assert mean_weights[1] == approx(mean_weights[0], rel=0.5)


def test_minibatch_contains_only_active_columns():
    columns = np.array([5, 10**9, 7, 5])
    matrix = SparseRows(np.array([2, 1, 1]), columns, np.array([1.0, 2, 3, 4]), 10**10)
    active_cols, batch = matrix.excerpt(np.array([2, 0]))
    assert active_cols.tolist() == [5, 10**9] and batch.row_sums(
        np.eye(2)
    ).tolist() == [[4, 1], [0, 2]]


def test_epoch_can_exceed_batch_cache_limit(rows, monkeypatch):
    task = TrainingTask(rows, Recipe(Descent(epochs=2, batch_size=30)))
    expected = fit_model(task).weights.values
    monkeypatch.setattr(descent, "_BATCHES_AT_ONCE", 2)
    assert fit_model(task).weights.values == approx(expected, abs=1e-12)


def test_classify_dense_supports_any_number_of_classes(spark):
    centroids = np.random.default_rng(0).choice([-1.0, 1.0], size=(1001, 32)).tolist()
    examples = [(i, 7 * (i % 1001) - 50, centroids[i % 1001]) for i in range(1500)]
    vectors_df = create_small_df(
        spark, examples, "doc_id bigint, label int, vector array<double>"
    )
    predictions_df = classify_dense(
        vectors_df, 32, Recipe(Lbfgs(tolerance=1e-3), penalty=0.001)
    )
    assert_rows(
        predictions_df.select("doc_id", "label", "pred"),
        [(i, label, label) for i, label, _ in examples],
    )


def test_join_scoring_matches_matrix_product_scoring(spark, rows):
    weights_df = spark.range(4).selectExpr("id AS idx", "array(0D, id, -1D) AS weights")
    product_scores = to_sorted_rows(score_vectors(rows, weights_df, (0.5, 0.0, 1e-30)))
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: 3}):
        assert_rows(score_vectors(rows, weights_df, (0.5, 0.0, 1e-30)), product_scores)


def test_fit_is_unaffected_by_repartitioning_distributed_aggregation_and_cache_loss(
    spark, rows
):
    recipe = Recipe(Descent(epochs=2, batch_size=40), noise=0.01)
    expected = fit_model(TrainingTask(rows, recipe)).weights.values
    task = TrainingTask(
        rows.repartition(3), recipe, on_epoch=lambda fit: spark.catalog.clearCache()
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with settings(spark, {MAX_COLLECTED_VALUES.key: 0} | small_batch_conf):
        assert fit_model(task).weights.values == approx(expected, abs=1e-12)


def test_initial_weights_are_normally_distributed(spark):
    cells_expr = "array((id AS idx, 0D AS val)) AS cells"
    df = spark.range(2000).selectExpr("id AS doc_id", "0 AS label", cells_expr)
    fit = fit_model(
        TrainingTask(df, Recipe(Descent(epochs=1), penalty=0.0, noise=0.01))
    )
    noise = fit.weights.values[1:]
    assert (noise.mean(), noise.std()) == approx((0, 0.01), abs=5e-4)
    assert (np.abs(noise) < 0.01).mean() == approx(0.68, abs=0.02)


def test_absent_class_is_never_predicted(rows):
    bias = fit_model(TrainingTask(rows.filter("label != 2"))).weights.bias()
    assert bias[2] < min(bias[:2]) - 5


def test_empty_input_produces_zero_weights(rows):
    assert_rows(
        fit_model(TrainingTask(rows.limit(0))).weights.frame(), [(-1, [0.0, 0.0, 0.0])]
    )


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "in shards"])
def test_initial_weights_must_cover_every_feature(spark, rows, limit):
    bias_only_df = create_small_df(
        spark, [(-1, [0.0] * 3)], "idx bigint, weights array<double>"
    )
    with settings(spark, {MAX_BROADCAST_WEIGHTS.key: limit}):
        with pytest.raises(PythonException, match="starting weights lack"):
            fit_model(TrainingTask(rows, start=bias_only_df))


def test_failure_to_converge_raises(rows):
    with pytest.raises(TrainingError, match="did not converge"):
        fit_model(TrainingTask(rows, Recipe(Lbfgs(max_passes=2))))


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_divergence_raises_and_releases_cache(spark, rows):
    spark.catalog.clearCache()
    with pytest.raises(TrainingError, match="not finite"):
        fit_model(TrainingTask(rows, Recipe(Descent(rate=1e200))))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
