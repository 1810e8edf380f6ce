"""Exact grouping of near-duplicate embeddings by cosine similarity.

Unit vectors are rotated onto their principal axes, sorted along the first axis and split into
blocks. Each pair of blocks forms a tile unless the gap between them rules out any match. Within a
tile, dot products are accumulated a few axes at a time, in descending eigenvalue order. The
remaining axes contribute at most the product of the two residual norms (Cauchy-Schwarz), so a
vector is pruned as soon as none of its pairs can reach the threshold.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, size

from moodmill.frames import create_small_df
from moodmill.llm.arrays import union_groups
from moodmill.llm.batches import summed
from moodmill.llm.components import connected_components, min_per_component
from moodmill.llm.frames import join_lookup
from moodmill.operators.joins import lookup_join
from moodmill.operators.ranking import with_row_number
from moodmill.workspace import Scratch

# Rows per side of each square chunk of a tile, and the number of pruning steps over the axes.
_SQUARE, _STEPS = 512, 3
# Tolerance for rounding error, since bounds are accumulated in single precision.
_ROUNDING = 1e-3
# Maximum number of dimensions to rotate, since the cost is quadratic. The rest are left unchanged.
_MAX_AXES = 1536
_USABLE = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> ifnull(abs(x) < double('Infinity'), false))"""


def group_by_cosine_similarity(
    vectors: DataFrame, *, threshold: float = 0.9, block_numbers: int = 1 << 21
) -> DataFrame:
    """Group `vectors` (vec_id, embedding), linking every pair with cosine >= `threshold`.

    Links are verified on the original values in double precision. Returns vec_id, ``n_links`` (the
    number of other directly linked vectors), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether vec_id equals component_id). `block_numbers` caps the number of
    vector elements per block, which bounds task memory and does not affect the result.

    Vectors that are null, empty or all zero, or that contain null or non-finite values, have no
    links. Shorter vectors are zero-padded. Rows with the same id and vector are deduplicated; rows
    that only share an id are evaluated separately, and null ids sort last. Other columns are
    ignored, and empty input returns no rows. Vectors may have any dimension, but the largest
    determines how many fit in a block.

    Exact duplicates are compared once, and each task returns counts and a spanning forest, never
    pairs. If the first axis does not separate the blocks, the tile count is quadratic in the
    block count.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    digest = f"IF({_USABLE}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    hashed = vectors.selectExpr("vec_id", "embedding", digest)
    with Scratch(vectors.sparkSession, "embeddings") as scratch:
        members = scratch.table(hashed.drop("embedding").distinct())
        digest_stats = members.groupBy("digest").agg(
            count("*").alias("copies"), F.min("vec_id")
        )
        deduplicated = (
            hashed.filter("digest IS NOT NULL")
            .drop("vec_id")
            .dropDuplicates(["digest"])
        )
        points = scratch.table(
            deduplicated.join(digest_stats.toDF("digest", "copies", "first"), "digest")
        )
        dims = points.agg(F.max(size("embedding"))).first()[0] or 1
        axes = compute_principal_axes(points, min(dims, _MAX_AXES))
        nodes = with_row_number(
            _with_leading_projection(points, axes[:, 0]), ["lead", "digest"], "node"
        )

        tiles = _assign_tiles(nodes, max(block_numbers // dims, 1), threshold)
        tile_results = scratch.table(_compare_tiles(tiles, axes, threshold))
        components = connected_components(
            tile_results.select("node", "leader"), scratch
        )
        link_counts = tile_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        labeled = min_per_component(
            nodes.drop("embedding", "lead"), components, "first"
        )
        result = join_lookup(
            members, labeled.join(link_counts, "node", "left"), "digest"
        ).selectExpr(
            "vec_id",
            "ifnull(n_links, 0) + ifnull(copies - 1, 0) AS n_links",
            "ifnull(first, vec_id) AS component_id",
            "vec_id <=> component_id AS kept",
        )
        return scratch.result(result)


def compute_principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Return the rotation of the first `dims` dimensions onto the unit vectors' principal axes."""

    def add_moments(total: np.ndarray, batch: pa.RecordBatch) -> None:
        normalized = _normalized_prefixes(batch["embedding"], dims)
        total += normalized.T @ normalized

    _, axes = np.linalg.eigh(
        summed(vectors.select("embedding"), add_moments, (dims, dims))
    )
    return axes[:, ::-1].copy()


def _to_scaled_matrix(embeddings: pa.Array, dims: int) -> np.ndarray:
    """Stack the vectors as rows, each scaled to about 1 by a power of two to preserve cosines."""
    matrix = np.zeros((len(embeddings), dims))
    lengths = embeddings.value_lengths().to_numpy()
    matrix[np.arange(dims) < lengths[:, None]] = embeddings.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalized_prefixes(embeddings: pa.Array, dims: int) -> np.ndarray:
    """Return the first `dims` elements of each unit vector, without padding to the longest one."""
    lengths = embeddings.value_lengths().to_numpy()
    prefixes = np.empty((len(embeddings), dims))
    prefixes[lengths <= dims] = _normalize_rows(
        _to_scaled_matrix(embeddings.filter(lengths <= dims), dims)
    )
    for row in np.flatnonzero(lengths > dims):
        prefixes[row] = _normalize_rows(
            _to_scaled_matrix(embeddings[row : row + 1], lengths[row])
        )[0, :dims]
    return prefixes


def _with_leading_projection(points: DataFrame, first_axis: np.ndarray) -> DataFrame:
    @arrow_udf("double")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            (_normalized_prefixes(embeddings, len(first_axis)) * first_axis).sum(axis=1)
        )

    return points.withColumn("lead", project("embedding"))


def _assign_tiles(nodes: DataFrame, max_rows: int, threshold: float) -> DataFrame:
    """Replicate each vector to the tiles (low, high) that pair its block with candidate blocks."""
    spark = nodes.sparkSession
    # Use smaller blocks for small inputs so that there are enough tiles for all cores.
    min_blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    block_rows = min(max_rows, nodes.count() // min_blocks + 1)
    blocked = nodes.withColumn("block", expr(f"node DIV {block_rows}"))
    # Collects only one row per block.
    block_bounds = sorted(
        blocked.groupBy("block").agg(F.min("lead"), F.max("lead")).collect()
    )
    lows, highs = (np.array([bounds[i] for bounds in block_bounds]) for i in (1, 2))
    max_distance = math.sqrt(2 - 2 * threshold) + _ROUNDING
    starts = highs.searchsorted(lows - max_distance)
    ends = lows.searchsorted(highs + max_distance, "right")
    ranges = zip(
        range(len(block_bounds)), starts.tolist(), (ends - 1).tolist(), strict=True
    )
    candidate_ranges = create_small_df(
        spark, ranges, "block bigint, nearest bigint, farthest bigint"
    )
    joined = lookup_join(blocked, candidate_ranges, ["block"], salt_by="node")
    return joined.selectExpr(
        "*", "explode(sequence(nearest, farthest)) AS partner"
    ).selectExpr(
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
        *("node", "copies", "embedding"),
    )


def _compare_tiles(tiles: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Return (node, n_links, leader) for each linked vector in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        max_dims = pc.max(pc.list_value_length(tile["embedding"])).as_py()
        matrix = _to_scaled_matrix(
            tile["embedding"].combine_chunks(), max(max_dims, len(axes))
        )
        side_indices = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        n_links = np.zeros(len(tile), np.int64)
        leaders = np.arange(len(tile))
        for left, right in find_similar_pairs(matrix, axes, *side_indices, threshold):
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            leaders = union_groups(leaders, left, right)
        result = pa.table({"node": nodes, "n_links": n_links, "leader": nodes[leaders]})
        return result.filter(n_links > 0)

    schema = "node bigint, n_links bigint, leader bigint"
    return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)


def find_similar_pairs(
    matrix: np.ndarray,
    axes: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar row pairs in `matrix` with left < right, chunk by chunk."""
    prefixes, suffixes = np.hsplit(_normalize_rows(matrix), [len(axes)])
    rotated = np.hstack([prefixes @ axes, suffixes], dtype=np.float32)
    splits = np.unique(np.linspace(0, rotated.shape[1], _STEPS + 1).astype(int))
    # The first step covers half of the mean squared norm, since fewer axes would prune very little.
    first_split = np.square(rotated).mean(axis=0).cumsum().searchsorted(0.5) + 1
    steps = [
        (rotated[:, start:end].copy(), np.linalg.norm(rotated[:, end:], axis=1))
        for start, end in pairwise([0, first_split, *splits[splits > first_split]])
    ]
    norms = np.linalg.norm(matrix, axis=1)
    for left, right in product(_chunk_rows(left_rows), _chunk_rows(right_rows)):
        if left[0] < right[-1]:
            left, right = _within_reach(steps, left, right, threshold - _ROUNDING)
            cosines = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            )
            rows, columns = np.nonzero((cosines >= threshold) & (left[:, None] < right))
            if len(rows):
                yield left[rows], right[columns]


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + _SQUARE] for start in range(0, len(rows), _SQUARE)]


def _within_reach(
    steps: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    floor: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune both sides to the rows that have a pair whose cosine upper bound reaches `floor`."""
    dot_products = np.float32(0)
    for coordinates, residual_norms in steps:
        dot_products = dot_products + coordinates[left] @ coordinates[right].T
        is_candidate = (
            dot_products + np.outer(residual_norms[left], residual_norms[right])
            >= floor
        )
        if left[-1] >= right[0]:
            is_candidate &= left[:, None] < right
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        dot_products = dot_products[np.ix_(left_mask, right_mask)]
        if not len(left):
            break
    return left, right
