import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from moodmill.llm.negatives import MiningConfig, mine_hard_negatives
from moodmill.llm.threshold_join import HIGHEST, LOWEST, PrefixIndex, WindowedTopK
from tests.llm.support import side_by_side, table, add_conflicting_columns
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_mine_negatives(
    rows, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    """Mine hard negatives by brute force, using IDs divisible by three as anchors."""
    valid_vectors = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label) and None not in vector
        if all(map(math.isfinite, vector))
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_vectors if vec_id % 3 == 0):
        label, anchor_vector = valid_vectors[anchor]
        scores = {
            i: sum(a * b for a, b in zip(anchor_vector, v))
            for i, (_, v) in valid_vectors.items()
        }
        candidates = (
            i for i in valid_vectors if i != anchor and abs(scores[i]) < 2**63
        )
        ranked = sorted(candidates, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if valid_vectors[i][0] == label][
            : config.n_positives
        ]:
            low, high = (
                p * scores[positive] for p in (config.low_percent, config.high_percent)
            )
            hard_negatives = [
                i
                for i in ranked
                if valid_vectors[i][0] != label and low <= 100 * scores[i] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(
                    hard_negatives[: config.n_negatives], start=1
                )
            ]
    return triplets


def make_vectors() -> list[tuple]:
    """Generate vectors with varied norms, many near duplicates, exact ties and rare labels."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.02, 0.4, (600, 1))
    vectors[:200] = vectors[0] + rng.normal(size=(200, 24)) / 300
    vectors[200:260] = vectors[200:204].repeat(15, axis=0)
    labels = np.where(
        np.arange(600) < 560, rng.integers(4, size=600), np.arange(600) // 2
    )
    return list(
        zip((rng.permutation(600) - 99).tolist(), vectors.tolist(), labels.tolist())
    )


ROWS = make_vectors()
EDGE_CASE_ROWS = [
    *[(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.7, 9.0, 9.0], 2)],
    *[(3, [], 1), (4, [0.0, 0.0], 2), (5, [-1.0, 0.5], 1), (6, [0.9] * 20_000, 1)],
    *[
        (7, [0.5] * 20_000, 2),
        (8, [0.95, 0.0], 3),
        (9, [3e13, 1 / 256], 2),
        (10, [1e30], 1),
    ],
    *[(11, [2e13, -1.0], 1), (12, None, 1), (15, [1.0, None], 1), (18, [math.nan], 1)],
    *[(21, [math.inf], 2), (24, [1.0, 0.0], None), (None, [0.8, 0.0], 2)],
]
CUSTOM_MINING = MiningConfig(
    2, 4, low_percent=0, high_percent=100, scale=10, block_numbers=32 * 70
)


@pytest.fixture(scope="module")
def results(spark):
    vectors_df = table(spark, ROWS, VECTORS_SCHEMA)
    is_anchor = expr("vec_id % 3 = 0")
    edge_case_df = add_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, VECTORS_SCHEMA),
        "is_anchor",
        "width",
        "windows",
        "row",
        "rank",
    )
    return side_by_side(
        spark,
        default=lambda: mine_hard_negatives(vectors_df, is_anchor),
        other=lambda: mine_hard_negatives(vectors_df, is_anchor, CUSTOM_MINING),
        odd=lambda: mine_hard_negatives(edge_case_df, is_anchor),
        empty=lambda: mine_hard_negatives(edge_case_df.limit(0), is_anchor),
    )


def test_triplets_match_brute_force(results):
    assert_rows(results["default"], reference_mine_negatives(ROWS))


def test_supports_custom_config_and_multiple_anchor_blocks(results):
    assert_rows(results["other"], reference_mine_negatives(ROWS, CUSTOM_MINING))


def test_handles_edge_case_vectors_and_conflicting_columns(results):
    assert_rows(results["odd"], reference_mine_negatives(EDGE_CASE_ROWS))
    assert results["empty"].num_rows == 0
    assert results["empty"].schema.types == results["odd"].schema.types


@pytest.mark.parametrize(("cosine", "indexed_share"), [(0.9, 0.3), (0.4, 0.9), (-1, 1)])
def test_prefix_index_omits_suffixes_and_prunes_without_missing_pairs(
    cosine, indexed_share
):
    vectors = np.random.default_rng(1).normal(size=(900, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    queries = vectors[:50]
    threshold = int(cosine * 256**2)
    candidate_counts = []
    index = PrefixIndex(vectors, threshold / np.linalg.norm(queries, axis=1).max())

    def count_and_accept(left, _):
        candidate_counts.append(len(left))
        return np.ones(len(left), bool)

    match_batches = index.join(
        queries, np.full(50, threshold), np.full(50, HIGHEST), count_and_accept
    )
    pairs = sorted(
        pair
        for matches in match_batches
        for pair in zip(matches.queries, matches.vectors)
    )
    assert pairs == list(zip(*np.nonzero(queries @ vectors.T >= threshold)))
    assert index.n_postings <= indexed_share * vectors.size
    assert cosine < 0 or sum(candidate_counts) < 0.05 * 50 * 900


def test_windowed_top_k_keeps_best_matches_across_batches():
    rng = np.random.default_rng(2)
    queries, vectors = (rng.integers(-3, 4, (n, 6)).astype(float) for n in (40, 500))
    ids = rng.permutation(500)
    min_scores = np.column_stack([np.full(40, LOWEST), rng.integers(-20, 20, 40)])
    max_scores = np.column_stack([np.full(40, HIGHEST), rng.integers(-20, 30, 40)])
    top_k = WindowedTopK(queries, min_scores, max_scores, 3)
    for batch in np.split(np.arange(500), [1, 3, 50, 300]):
        top_k.offer(
            np.arange(40), vectors[batch], ids[batch], lambda query, _: query >= 0
        )

    expected = []
    for query, window in np.ndindex(min_scores.shape):
        ranked = sorted(zip(-(vectors @ queries[query]), ids))
        matches = [
            (i, -s)
            for s, i in ranked
            if min_scores[query, window] <= -s <= max_scores[query, window]
        ]
        expected += [(query, window, *match) for match in matches[:3]]
    assert sorted(zip(*top_k.best())) == sorted(expected)


@pytest.mark.parametrize("settings", [{"n_negatives": 0}, {"low_percent": 96}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MiningConfig(**settings)
