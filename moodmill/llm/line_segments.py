"""Exhaustive candidate search for near-duplicate lines.

A line with an edit budget of k is split into k + 1 segments. At least one is unaffected by the
edits, so it occurs as a window in every similar line of equal or shorter length (Li, Deng, Wang and
Feng, 2011, "Pass-Join"). Lines are bucketed by these shared segments. There are no false negatives,
but all lines that share a phrase at roughly the same position are compared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, pmod

from moodmill.llm.frames import bloom_prefilter
from moodmill.llm.line_matching import LineMatching
from moodmill.workspace import Scratch

# Maximum window width in words. Wider windows would be no more selective, only slower to hash.
_WIDEST = 8
# There is one window per word, so the shuffle is split into this many passes to limit disk usage.
_TURNS = 3


def described(lines: DataFrame) -> DataFrame:
    """Return `lines` unchanged, since this search only needs their existing ``codes``."""
    return lines


def bucket_members(
    lines: DataFrame, matching: LineMatching, scratch: Scratch
) -> list[DataFrame]:
    """Return one DataFrame per pass, with a row per line and shared-segment ``bucket``."""
    windows = _windows(lines, matching)
    member_dfs = []
    for shard in (
        windows.filter(pmod("bucket", _TURNS) == index) for index in range(_TURNS)
    ):
        buckets = scratch.table(_find_candidate_buckets(shard))
        matched = bloom_prefilter(shard, buckets, "bucket").join(
            buckets.hint("shuffle_hash"), "bucket", "semi"
        )
        members = matched.groupBy("bucket", "node", "n_words").agg(
            bool_or("is_segment").alias("is_segment"),
            F.min("start").alias("earliest"),
            F.max("start").alias("latest"),
        )
        member_dfs.append(scratch.table(members))
    return member_dfs


def are_candidates(allowed_edits: Column) -> Column:
    """Build the candidate-pair predicate, which similar lines satisfy in at least one bucket.

    The shared words must form a segment of the longer line, and their positions in the two lines
    must differ by at most `allowed_edits`.
    """
    has_segment = "is_segment AND n_words >= other_n_words"
    other_has_segment = "other_is_segment AND other_n_words >= n_words"
    gap = expr("greatest(earliest - other_latest, other_earliest - latest)")
    return expr(f"{has_segment} OR {other_has_segment}") & (gap <= allowed_edits)


def _windows(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return (node, n_words, start, is_segment, bucket) for each segment-width sliding window.

    Segments are narrow enough that more of them start within a line than it has allowed edits. A
    short line's segments extend past its ends, so windows do too, with missing words padded as 0.
    """
    width = (
        min(math.ceil(1 / matching.slack) - 1, _WIDEST) if matching.slack else _WIDEST
    )
    segmented = lines.withColumn(
        "n_cut", (matching.allowed_edits("n_words") + 1) * width
    )
    starts = segmented.selectExpr(
        "*",
        "greatest(n_cut - n_words, 0) DIV 2 AS overhang",
        f"explode_outer(sequence({-((width - 1) // 2)}, n_words - 1)) AS start",
    )
    codes = ", ".join(
        f"ifnull(get(codes, start + {offset}), 0)" for offset in range(width)
    )
    return starts.selectExpr(
        "node",
        "n_words",
        "start",
        f"pmod(start + overhang, {width}) = 0 AND start + overhang < n_cut AS is_segment",
        f"xxhash64({codes}) AS bucket",
    )


def _find_candidate_buckets(windows: DataFrame) -> DataFrame:
    """Find buckets with a segment and at least one other window. Shuffles hashes, not pairs."""
    segments = windows.filter("is_segment").groupBy("bucket").count()
    non_segments = windows.filter("NOT is_segment").selectExpr("bucket AS other")
    joined = non_segments.join(
        segments.hint("shuffle_hash"), col("other") == col("bucket"), "right"
    )
    return joined.filter("count > 1 OR other IS NOT NULL").select("bucket").distinct()
