import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from moodmill.frames import create_small_df
from moodmill.operators.ranking import with_row_number, select_kth_keys, top_k
from moodmill.operators.sampling import (
    head,
    holdout_quotas,
    with_batches,
    with_stratified_split,
)
from tests.support import assert_rows, get_physical_plan, to_sorted_rows, settings


@pytest.fixture(scope="module")
def labels(spark):
    """Return non-contiguous IDs with a majority class, a single-row class and a null label."""
    label_expr = "CASE WHEN id = 0 THEN NULL WHEN id = 1 THEN 4 WHEN id % 9 = 0 THEN 0 ELSE 1 END"
    return spark.range(20_003).selectExpr(
        "id * id - 77 AS doc_id", f"{label_expr} AS label"
    )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS hot", "-id AS tie"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(df, ["hot", "tie"], "n")
        assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted(df.collect()))])


def test_select_kth_keys_is_exact_for_clustered_duplicate_and_extreme_values(spark):
    rng = random.Random(0)
    keys = [-(2**63), 2**63 - 1, *[7] * 50]
    keys += [rng.getrandbits(rng.randint(1, 62)) for _ in range(900)]
    ranks = {0: 1, 1: len(keys), 2: 60, 3: 200, 4: 700, 5: 0}
    df = create_small_df(
        spark, [(group, key) for group in ranks for key in keys], "g int, k bigint"
    )
    actual = select_kth_keys(df, col("g"), col("k"), lambda sizes: ranks)
    assert actual == {
        group: sorted(keys)[rank - 1] for group, rank in ranks.items() if rank
    }


@pytest.mark.parametrize("n_rows", [0, 1, 12_345, 5_000_000_000])
def test_head(labels, n_rows):
    expected = [(i * i - 77,) for i in range(min(n_rows, 20_003))]
    assert_rows(head(labels, n_rows).select("doc_id"), expected)


def test_head_pushes_filter_down_to_scan(tables):
    assert "LessThanOrEqual(phrase_id" in get_physical_plan(
        head(tables.texts("phrases"), 10)
    )


def test_salting_does_not_change_top_k_results(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS g", "hash(id) % 50 AS merit")
    top_df = top_k(df, ["g"], [desc("merit"), "id"], 7, "rank", salt_by="id")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.merit, row.id))
    groups = [[row for row in sorted_rows if row.g == g][:7] for g in (0, 1)]
    assert_rows(
        top_df, [(*row, n) for group in groups for n, row in enumerate(group, start=1)]
    )


@given(st.lists(st.integers(0, 10**13), min_size=1, max_size=6), st.fractions(0, 1))
def test_holdout_quotas_sum_to_test_size_and_are_proportional(
    class_sizes, test_fraction
):
    quotas = holdout_quotas(dict(enumerate(class_sizes)), test_fraction)
    n_test = math.ceil(sum(class_sizes) * test_fraction)
    assert sum(quotas.values()) == n_test
    for label, size in enumerate(class_sizes):
        assert abs(quotas[label] - Fraction(n_test * size, sum(class_sizes) or 1)) < 1


def test_holdout_quotas_break_remainder_ties_by_lowest_label():
    assert holdout_quotas({2: 3, 1: 3, 0: 3}) == {0: 1, 1: 1, 2: 0}


def test_stratified_split_is_exact_deterministic_and_shuffle_free(labels):
    split_df = with_stratified_split(labels)
    assert "Exchange" not in get_physical_plan(split_df)
    rows = to_sorted_rows(split_df)
    assert Counter(row[1:] for row in rows) == {
        (None, None): 1,
        (0, "train"): 1777,
        (0, "test"): 445,
        (1, "train"): 14_223,
        (1, "test"): 3556,
        (4, "train"): 1,
    }
    assert rows == to_sorted_rows(
        with_stratified_split(labels.orderBy(desc("doc_id")).repartition(3))
    )
    assert rows != to_sorted_rows(with_stratified_split(labels, seed=1))


def test_batches_are_full_and_reshuffled_each_epoch(labels):
    batches = (
        with_batches(labels, [1, 2], 256).toArrow().to_pandas().sort_values("doc_id")
    )
    permutations = [
        epoch_rows.pos.to_numpy() for _, epoch_rows in batches.groupby("epoch")
    ]
    assert all(
        sorted(permutation) == list(range(20_003)) for permutation in permutations
    )
    assert (batches.batch_no == batches.pos // 256).all()
    assert (
        np.abs(np.corrcoef([np.arange(20_003), *permutations]) - np.eye(3)).max() < 0.03
    )
