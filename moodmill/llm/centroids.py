"""Subtree sums over a forest, using centroid decomposition.

The nodes whose subtrees hold over half of a component's weight form a path from its root to its
centroid. Each of those subtrees contains the centroid's, so that is summed once and added along the
path. Removing the centroid then leaves components of at most half the weight. The number of levels
is therefore logarithmic, whether the forest is one long chain or a star.

Spark splits all heavy components of a level at once, distributing each over many tasks. Once a
component is light enough, it is assigned to a single task, which finishes the decomposition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, ifnull, lit, pmod, when, xxhash64

from moodmill.frames import union_all
from moodmill.functions.sparse import lists_to_matrix
from moodmill.llm.frames import join_lookup
from moodmill.workspace import Scratch

# Light components are processed together in buckets of about this many nodes.
_BUNDLE_NODES = 100_000


def compute_subtree_totals(
    forest: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    max_task_weight: int,
    scratch: Scratch,
) -> DataFrame:
    """Replace each node's bigint `values` columns with their sums over its subtree.

    `forest` has ``node``, ``parent``, ``depth``, ``top`` (the tree's root), ``weight`` (the subtree
    weight, at least 1 per node) and ``path`` (a path leading to the node). `paths` lists the edges
    of each path as (path, parent, node), from the root down. Other columns are passed through.
    Components heavier than `max_task_weight` are never collected into one task. The result is valid
    for the lifetime of `scratch`.
    """
    roots = forest.filter("node = top").selectExpr("top", "weight AS whole")
    initial_cols = {"own": array(*values)} | dict.fromkeys(
        values, lit(0).cast("bigint")
    )
    heavy = join_lookup(forest, roots, "top").withColumns(initial_cols)
    light = []
    while True:
        nodes = _split_at_centroids(heavy, paths, values, scratch)
        heavy = nodes.filter(col("whole") > max_task_weight)
        light.append(nodes.filter(col("whole") <= max_task_weight))
        if heavy.isEmpty():
            return _sum_subtrees_in_tasks(union_all(light).drop("whole"), values).drop(
                "top", "weight", "own"
            )


def _split_at_centroids(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Run one decomposition level. ``top`` identifies a component and ``whole`` is its weight.

    The centroid's subtree sums are added to `values` along the path, and its ``own`` is zeroed.
    """
    is_on_path = expr("2 * weight > whole")
    centroid = expr("max(struct(depth, node, weight)) AS centroid")
    with_centroid = join_lookup(
        nodes, nodes.filter(is_on_path).groupBy("top").agg(centroid), "top"
    )
    # A node descends from the centroid if its path has an edge from there to its branch's root.
    edges = paths.filter("parent IS NOT NULL").selectExpr(
        "path", "parent AS fork", "node AS branch"
    )
    joined = join_lookup(
        with_centroid.withColumn("fork", col("centroid.node")), edges, "path", "fork"
    )
    branch = expr(
        "CASE WHEN node = fork THEN node WHEN depth > centroid.depth THEN branch END"
    )
    with_branch = scratch.table(joined.withColumn("branch", branch))

    lower = with_branch.filter("branch IS NOT NULL")
    upper = with_branch.filter("branch IS NULL OR node = fork")
    sums = array(*(F.sum(col("own")[i]) for i in range(len(values)))).alias("under")
    is_centroid = expr("node = fork")
    total_cols = {
        name: col(name) + when(is_on_path, col("under")[i]).otherwise(0)
        for i, name in enumerate(values)
    }
    state_cols = {
        "weight": col("weight") - when(is_on_path, col("centroid.weight")).otherwise(0),
        "whole": when(is_centroid, 0).otherwise(expr("whole - centroid.weight")),
        "own": when(is_centroid, lit([0] * len(values))).otherwise(col("own")),
        "top": ifnull("branch", "top"),
    }
    new_upper = join_lookup(upper, lower.groupBy("top").agg(sums), "top").withColumns(
        total_cols | state_cols
    )
    branch_roots = lower.filter("parent = fork").selectExpr(
        "branch", "branch AS top", "weight AS whole"
    )
    new_lower = join_lookup(
        lower.drop("top", "whole"), branch_roots, "branch", how="inner"
    )
    result = scratch.table(
        new_upper.select(nodes.columns).union(new_lower.select(nodes.columns))
    )
    scratch.discard(with_branch)
    return result


def _sum_subtrees_in_tasks(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    def sum_bucket(bucket: pa.Table) -> pa.Table:
        is_root = pc.equal(bucket["node"], bucket["top"])
        parent_ids = pc.if_else(is_root, bucket["node"], bucket["parent"])
        parents = pc.index_in(parent_ids, bucket["node"].combine_chunks()).to_numpy()
        node_values = lists_to_matrix(bucket["own"], len(values))
        sums = local_subtree_sums(parents, bucket["weight"].to_numpy(), node_values)
        totals = {
            name: bucket[name].to_numpy() + sums[:, i] for i, name in enumerate(values)
        }
        return pa.table(
            dict(zip(bucket.column_names, bucket.columns, strict=True)) | totals
        )

    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(nodes.count() // _BUNDLE_NODES, n_cores)
    bucketed = nodes.withColumn("bundle", pmod(xxhash64("top"), n_buckets))
    return (
        bucketed.groupBy("bundle")
        .applyInArrow(sum_bucket, bucketed.schema)
        .drop("bundle")
    )


def local_subtree_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums by in-memory centroid decomposition. A root is its own parent."""
    nodes = np.arange(len(parents))
    weights = np.maximum(weights, 1)
    remaining = values.copy()
    totals = np.zeros_like(values)
    while (has_parent := parents != nodes).any():
        roots = _tops(parents)
        is_on_path = 2 * weights > weights[roots]
        is_centroid = is_on_path.copy()
        is_centroid[parents[is_on_path & has_parent]] = False
        centroid_by_root = np.zeros_like(nodes)
        centroid_by_root[roots[is_centroid]] = nodes[is_centroid]
        centroids = centroid_by_root[roots[is_on_path]]

        subtree_sums = np.zeros_like(remaining)
        np.add.at(subtree_sums, _tops(np.where(is_centroid, nodes, parents)), remaining)
        totals[is_on_path] += subtree_sums[centroids]
        weights[is_on_path] -= weights[centroids]
        remaining[is_centroid], weights[is_centroid] = 0, 1
        parents = np.where(is_centroid | is_centroid[parents], nodes, parents)
    return totals + remaining


def _tops(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents
