import numpy as np
import pytest

from moodmill.llm import embeddings
from moodmill.llm.embeddings import group_by_cosine_similarity, find_similar_pairs
from tests.llm.support import (
    side_by_side,
    find_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors() -> np.ndarray:
    """Generate loose clusters near the cosine threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16)) * np.geomspace(2, 0.5, 16)
    loose_clusters = centroids[rng.integers(40, size=200)] + rng.normal(
        0, 0.4, (200, 16)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.01, (100, 16))
    return rng.permutation(
        np.vstack(
            [loose_clusters, dense_cluster, loose_clusters[:5], loose_clusters[:5]]
        )
    )


def build_adjacency_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


MATRIX = make_vectors()
# (vec_id, embedding, expected n_links, expected component)
EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, [], 0, 2),
    (3, [0.0, 0.0], 0, 3),
    (4, [0.0, 0.0], 0, 4),
    (5, [1.0, None], 0, 5),
    (6, [1.0, float("nan")], 0, 6),
    (7, [float("inf"), 1.0], 0, 7),
    (20, [0.0] * 2000 + [1.0] * 18_000, 1, 20),
    (21, [1.0] * 20_000, 1, 20),
    (22, [1.0] * 10_000, 0, 22),
    (8, [1e300, 1e299], 3, 8),
    (9, [1e-300, 0.0], 3, 8),
    (10, [2.0], 3, 8),
    (None, [2.0], 3, 8),
    (11, [-1.0, 0.0], 0, 11),
]


@pytest.fixture(scope="module")
def results(spark):
    vectors_df = table(spark, enumerate(MATRIX.tolist()), VECTORS_SCHEMA)
    edge_case_df = table(
        spark, [row[:2] for row in EDGE_CASE_ROWS + EDGE_CASE_ROWS[-4:]], VECTORS_SCHEMA
    )
    return side_by_side(
        spark,
        default=lambda: group_by_cosine_similarity(vectors_df),
        small_blocks=lambda: group_by_cosine_similarity(
            vectors_df, block_numbers=16 * 20
        ),
        odd=lambda: group_by_cosine_similarity(
            add_conflicting_columns(edge_case_df, "digest", "n_links", "node")
        ),
        empty=lambda: group_by_cosine_similarity(edge_case_df.limit(0)),
    )


@pytest.mark.parametrize("run", ["default", "small_blocks"])
def test_groups_match_brute_force(results, run):
    adjacency = build_adjacency_matrix(MATRIX)
    roots = find_connected_components(
        range(len(MATRIX)), np.argwhere(adjacency).tolist()
    )
    assert_rows(
        results[run],
        [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()],
    )


def test_handles_invalid_extreme_and_duplicate_vectors(results):
    assert_rows(
        results["odd"],
        [(vec_id, n, root, vec_id == root) for vec_id, _, n, root in EDGE_CASE_ROWS],
    )
    assert results["empty"].num_rows == 0


def test_bounds_prune_most_candidates_without_missing_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 32))
    matrix[::50] = matrix[7::50] + rng.normal(0, 0.45, (30, 32))
    candidates = []
    original_within_reach = embeddings._within_reach

    def record_candidates(*args):
        candidates.append(original_within_reach(*args))
        return candidates[-1]

    monkeypatch.setattr(embeddings, "_within_reach", record_candidates)
    indices = np.arange(len(matrix))
    pairs = np.hstack(
        list(find_similar_pairs(matrix, np.eye(32), indices, indices, 0.9))
    ).T
    assert (
        sorted(pairs.tolist())
        == np.argwhere(np.triu(build_adjacency_matrix(matrix))).tolist()
    )
    assert sum(len(left) * len(right) for left, right in candidates) < len(matrix)
