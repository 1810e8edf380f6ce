from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.jaccard import drop_near_duplicates, group_by_jaccard_similarity
from moodmill.llm.pivots import JaccardSpace
from moodmill.llm.voronoi import join_regions
from moodmill.workspace import Scratch
from tests.llm.support import (
    replace_random_words,
    make_text,
    side_by_side,
    find_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows


def find_similar_pairs(
    sets: list[set], threshold: float = 0.75
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def reference_duplicate_groups(
    texts: list[str], threshold=0.75, width=5
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in (text.encode().lower().split() for text in texts)
    ]
    roots = find_connected_components(
        range(len(shingle_sets)), find_similar_pairs(shingle_sets, threshold)
    )
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()]


def make_texts() -> list[str]:
    """Generate exact and near duplicates, a similarity chain, boilerplate and a borderline pair."""
    rng = Random(0)
    base_text = make_text(rng, 100)
    boilerplate = make_text(rng, 50)
    words = make_text(rng, 300).split()
    texts = [
        *[base_text] * 20,
        *(replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(60)),
        *(" ".join(words[start : start + 80]) for start in range(0, 220, 9)),
        *(f"{boilerplate} {make_text(rng, rng.randint(3, 40))}" for _ in range(40)),
        *(make_text(rng, rng.randint(1, 60)) for _ in range(40)),
        "a b c d e f g h",
        "A B\tc d\ne f g",
        "a b c d e f",
    ]
    return rng.sample(texts, len(texts))


def make_clustered_sets() -> list[set]:
    """Generate integer ranges whose distances vary enough for pivots to partition them."""
    rng = Random(1)
    starts = (400 * rng.randrange(4) + rng.randrange(110) for _ in range(120))
    return [set(range(start, start + rng.choice([20, 40, 80]))) for start in starts]


TEXTS, SETS = make_texts(), make_clustered_sets()
LONG_TEXT = " ".join(map(str, range(100_000)))
# (doc_id, text, expected shingle count, expected component)
EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, None, 0, 2),
    (3, " \n", 0, 3),
    (4, "Two words", 1, 4),
    (5, "two  WORDS", 1, 4),
    (None, "two words", 1, 4),
    (6, "two words É", 1, 6),
    (7, "two words é", 1, 7),
    (-8, f"{LONG_TEXT} more", 99_997, -8),
    (9, LONG_TEXT, 99_996, -8),
]


@pytest.fixture(scope="module")
def results(spark):
    docs_df = table(spark, enumerate(TEXTS))
    edge_case_df = add_conflicting_columns(
        table(spark, [row[:2] for row in EDGE_CASE_ROWS + EDGE_CASE_ROWS[:5]]),
        "doc",
        "size",
        "first",
    )

    def join_single_region():
        sets_df = table(
            spark, enumerate(map(sorted, SETS)), "node bigint, shingles array<bigint>"
        )
        region_df = sets_df.selectExpr(
            "0L AS region", "node", "bigint(size(shingles)) AS size"
        )
        with Scratch(spark, "region") as scratch:
            return scratch.result(
                join_regions(region_df, sets_df, Fraction(3, 4), 20_000, scratch)
            )

    return side_by_side(
        spark,
        small_tasks=lambda: group_by_jaccard_similarity(docs_df, task_shingles=3000),
        one_region=join_single_region,
        default=lambda: group_by_jaccard_similarity(docs_df),
        looser=lambda: group_by_jaccard_similarity(docs_df, threshold=0.5, width=2),
        odd=lambda: group_by_jaccard_similarity(edge_case_df),
        dropped=lambda: drop_near_duplicates(edge_case_df),
        empty=lambda: group_by_jaccard_similarity(edge_case_df.limit(0)),
    )


@pytest.mark.parametrize("run", ["default", "small_tasks"])
def test_groups_match_brute_force(results, run):
    assert_rows(results[run], reference_duplicate_groups(TEXTS))


def test_supports_custom_threshold_and_shingle_width(results):
    assert_rows(
        results["looser"], reference_duplicate_groups(TEXTS, threshold=0.5, width=2)
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(results):
    assert_rows(
        results["odd"],
        [
            (doc_id, size, root, doc_id == root)
            for doc_id, _, size, root in EDGE_CASE_ROWS
        ],
    )
    expected = [
        (doc_id, text, "doc", "size", "first")
        for doc_id, text, _, root in EDGE_CASE_ROWS
        if doc_id == root
    ]
    assert_rows(results["dropped"], expected)
    assert results["empty"].num_rows == 0


def test_pivot_join_handles_region_exceeding_task_capacity(results):
    roots = find_connected_components(range(len(SETS)), find_similar_pairs(SETS))
    assert_rows(
        results["one_region"], [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_pivot_partitioning_colocates_all_similar_pairs():
    space = JaccardSpace(pa.chunked_array([list(map(sorted, SETS))]), Fraction(9, 10))
    _, cell_mask = space.split(np.arange(len(SETS)), n_pivots=8)
    similar_pairs = find_similar_pairs(SETS, 0.9)
    assert similar_pairs and all(
        (cell_mask[i] & cell_mask[j]).any() for i, j in similar_pairs
    )
    assert cell_mask.sum(axis=0).max() < len(SETS)
    roots = find_connected_components(range(len(SETS)), similar_pairs)
    assert space.connect(np.arange(len(SETS))).tolist() == list(roots.values())
