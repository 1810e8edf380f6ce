"""Exact set similarity join under Jaccard distance, using pivot-based partitioning.

Pivots partition a region into Voronoi cells. By the triangle inequality, any match of a set lies in
a cell whose pivot is at most twice the join radius farther from that set than its own pivot. Sets
within that window are replicated to the cell, so each cell can be joined independently and
recursively (Jacox and Samet, 2008, "Metric space similarity joins"). Spark repeats the partitioning
until each region fits in a task, which then continues in memory. Only connectivity is reported, so
sets already known to be in the same component are not searched for more edges.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from moodmill.frames import union_all
from moodmill.llm.arrays import sizes_to_offsets, list_array
from moodmill.llm.components import connected_components, with_component_ids
from moodmill.llm.frames import join_lookup, assign_tiles
from moodmill.llm.pivots import N_PIVOTS, PRUNING_THRESHOLD, JaccardSpace
from moodmill.workspace import Scratch

# A set's weight is its shingle count plus this overhead, which also bounds the sets per task.
_SET_WEIGHT = 256
_MEMBER_COLUMNS = ("region", "node", "weight")


def join_regions(
    regions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of all similar pairs within `regions` (region, node, size).

    `sets` is (node, shingles). A task processes about `capacity` shingles, twice that at worst. A
    larger region that pivots cannot split, such as a near-duplicate cluster, is joined in tiles.
    """
    sets = sets.select("node", "shingles")
    members = regions.selectExpr("region", "node", f"size + {_SET_WEIGHT} AS weight")
    final_members, pivot_edges = _split_large_regions(
        members, sets, threshold, capacity, scratch
    )
    components = connected_components(pivot_edges, scratch)
    labeled = scratch.table(
        with_component_ids(final_members, components).withColumnRenamed(
            "region", "bucket"
        )
    )
    tiles = assign_tiles(labeled, capacity).select("tile", "node", "group")
    tile_edges = _join_tiles(join_lookup(tiles, sets, "node", how="inner"), threshold)
    return connected_components(components.union(tile_edges), scratch)


def _split_large_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized regions while it reduces join cost. Return (final members, pivot edges)."""
    final_members = []
    edges = [members.selectExpr("node", "node AS pivot").limit(0)]
    while True:
        totals = members.groupBy("region").agg(F.sum("weight").alias("total"))
        with_totals = scratch.table(
            join_lookup(members, totals, "region").filter("total > weight")
        )
        final_members.append(
            with_totals.filter(col("total") <= capacity).select(*_MEMBER_COLUMNS)
        )
        oversized = with_totals.filter(col("total") > capacity)
        if oversized.isEmpty():
            break
        assigned = scratch.table(_assign_cells(oversized, sets, threshold, capacity))
        edges.append(assigned.selectExpr("node", "explode(linked) AS pivot"))
        cell_members = assigned.selectExpr(
            *_MEMBER_COLUMNS, "total", "explode(cells) AS cell"
        )
        shares = cell_members.groupBy("region", "cell").agg(
            expr("sum(weight / total) AS share")
        )
        costs = shares.groupBy("region").agg(expr("sum(share * share) AS cost"))
        splittable = scratch.table(costs.filter(col("cost") <= PRUNING_THRESHOLD))
        final_members.append(
            assigned.join(splittable, "region", "anti").select(*_MEMBER_COLUMNS)
        )
        if splittable.isEmpty():
            break
        cells = cell_members.join(splittable, "region", "semi")
        members = cells.withColumn("region", xxhash64("region", "cell")).select(
            *_MEMBER_COLUMNS
        )
    return union_all(final_members), union_all(edges)


def _assign_cells(
    members: DataFrame, sets: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Add each member's ``linked`` pivots and its ``cells``. A task gets a chunk and the pivots."""
    member_hash = xxhash64("region", "node")
    n_chunks = ceil(col("total") / capacity)
    pivot_buckets = members.groupBy("region", "total", pmod(member_hash, N_PIVOTS))
    pivots = pivot_buckets.agg(min_by("node", member_hash).alias("node")).select(
        "region", "node", explode(sequence(lit(0), n_chunks - 1)).alias("chunk")
    )
    chunked = members.withColumn("chunk", pmod(member_hash, n_chunks))
    with_shingles = join_lookup(union_all([chunked, pivots]), sets, "node", how="inner")
    columns = members.columns

    def assign_chunk(chunk: pa.Table) -> pa.Table:
        # Pivot rows have a null weight. Sorting puts them first, in the same order in every chunk.
        sort_keys = [("weight", "ascending"), ("node", "ascending")]
        chunk = chunk.sort_by(sort_keys, null_placement="at_start")
        n_pivots = chunk["weight"].null_count
        space = JaccardSpace(chunk["shingles"], threshold)
        linked_mask, cell_mask = space.split(np.arange(len(chunk)), n_pivots)
        pivot_nodes = chunk["node"].to_numpy()[:n_pivots]
        assigned = chunk.select(columns).append_column(
            "linked", _select_by_mask(pivot_nodes, linked_mask)
        )
        return assigned.append_column(
            "cells", _select_by_mask(np.arange(n_pivots), cell_mask)
        )[n_pivots:]

    fields = [f"{name} bigint" for name in columns]
    schema = ", ".join([*fields, "linked array<bigint>", "cells array<bigint>"])
    return with_shingles.groupBy("region", "chunk").applyInArrow(assign_chunk, schema)


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of the edges between different groups within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        groups = tile["group"].to_numpy()
        _, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        roots = JaccardSpace(tile["shingles"], threshold).connect(
            first_indices[group_indices]
        )
        is_merged = groups != groups[roots]
        return pa.table({"node": nodes[is_merged], "root": nodes[roots[is_merged]]})

    return tiles.groupBy("tile").applyInArrow(join_tile, "node bigint, root bigint")


def _select_by_mask(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, return the values at its true columns."""
    return list_array(values[np.nonzero(mask)[1]], sizes_to_offsets(mask.sum(axis=1)))
