from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from moodmill.llm.arrays import iter_chunk_slices, union_groups
from moodmill.llm.batches import limit_arrow_batch_size
from moodmill.llm.components import connected_components
from moodmill.llm.frames import bounded_sample, bloom_prefilter, assign_tiles
from moodmill.workspace import Scratch
from tests.llm.support import find_connected_components, table
from tests.support import assert_rows, to_sorted_rows


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = Random(1)
    chain_edges = pairwise(rng.sample(range(60), 60))
    star_edges = ((999, leaf) for leaf in range(100, 400))
    random_edges = [tuple(rng.choices(range(500, 580), k=2)) for _ in range(60)]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:5], (-4, -4)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark, "components") as scratch:
        result_df = connected_components(
            table(spark, edges, "a bigint, b bigint"), scratch
        )
        assert_rows(
            result_df, [(node, root) for node, root in expected.items() if node != root]
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/components-*"))


def test_union_groups_matches_connected_components():
    edges = np.random.default_rng(0).integers(300, size=(2, 200))
    expected = find_connected_components(range(300), edges.T.tolist())
    assert union_groups(np.arange(300), *edges).tolist() == list(expected.values())


def test_tiles_are_bounded_and_cover_all_cross_group_pairs(spark):
    large_group = [(1, node, 1, 0) for node in range(600)]
    singletons = [(1, node, 1, node) for node in range(600, 650)]
    merged_bucket = [(2, node, 1, 700) for node in range(700, 800)]
    members_df = table(
        spark,
        large_group + singletons + merged_bucket,
        "bucket int, node int, weight int, group int",
    )
    rows = assign_tiles(members_df, capacity=20).collect()
    left_nodes = defaultdict(list)
    right_nodes = defaultdict(list)
    for row in rows:
        left_nodes[row.tile] += [row.node] * row.is_left
        right_nodes[row.tile] += [row.node] * row.is_right
    candidate_pairs = {
        tuple(sorted(pair))
        for tile in left_nodes
        for pair in product(left_nodes[tile], right_nodes[tile])
    }
    cross_group_pairs = {(a, b) for a, b in combinations(range(650), 2) if b >= 600}
    assert {(a, b) for a, b in candidate_pairs if a != b} == cross_group_pairs
    assert max(Counter(row.tile for row in rows).values()) < 3 * 20


def test_bloom_prefilter_keeps_all_keys_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(spark.range(50_000), spark.range(0, 50_000, 10), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 5000 and false_positives < 50


def test_bounded_sample_is_independent_of_partitioning(spark):
    dfs = (spark.range(0, 5000, 1, n_partitions) for n_partitions in (1, 7))
    sample_a, sample_b = (
        to_sorted_rows(bounded_sample(df, col("id"), 100)) for df in dfs
    )
    assert sample_a == sample_b and len(sample_a) == 100


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 400_000, None, "b" * 5_000_000, "", "c"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts)] == [
        (0, 3),
        (3, 5),
    ]


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session, 10_000)
    limit_arrow_batch_size(session, 10**9)
    texts_df = session.range(0, 100, 1, 1).selectExpr(
        "repeat('a', IF(id = 0, 50000, 1000)) AS text"
    )

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len("".join(batch["text"].to_pylist()))]})

    first_size, *other_sizes = (
        size
        for (size,) in texts_df.mapInArrow(measure_batches, "size bigint").collect()
    )
    assert (
        first_size == 50_000
        and sum(other_sizes) == 99_000
        and max(other_sizes) <= 11_000
    )
