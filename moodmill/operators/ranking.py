"""Exact ranking that avoids sorting an entire table or group in a single task."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    rint,
    row_number,
    xxhash64,
)

from moodmill.frames import array_literal
from moodmill.workspace import checkpoint

# Each pass of `select_kth_keys` narrows the search by this many bits.
_HISTOGRAM_BITS = 12


class _Bucket(NamedTuple):
    low: int
    high: int
    size: int


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers. `order_by` must define a unique ordering.

    Range partitions are sorted in parallel, then offset by the row count of preceding partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    n_preceding = 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets[partition_id] = n_preceding - first_id
        n_preceding += size
    offset = array_literal(offsets, "bigint")[col("_range")]
    return sorted_df.select(*df.columns, (col("_id") + offset).alias(output_col))


def select_kth_keys(
    df: DataFrame,
    group: Column,
    key: Column,
    choose_ranks: Callable[[dict[int, int]], Mapping[int, int]],
) -> dict[int, int]:
    """Return the k-th smallest bigint `key` in each of a few integer groups, without sorting rows.

    `choose_ranks` maps the group sizes to a one-based k per group; groups with k = 0 are omitted
    from the result. Each pass builds a histogram of the candidate range and narrows it to one
    bucket, so a trillion rows take about four scans of these two columns.
    """
    keyed_df = df.select(group.alias("grp"), key.cast("bigint").alias("key"))
    histograms = _build_histograms(keyed_df, f"shiftright(key, {64 - _HISTOGRAM_BITS})")
    sizes = {
        grp: sum(bucket.size for bucket in buckets)
        for grp, buckets in histograms.items()
    }
    ranks = {grp: rank for grp, rank in choose_ranks(sizes).items() if rank > 0}
    kth_keys = {}
    while True:
        pending = {}
        for grp in ranks.keys() - kth_keys.keys():
            bucket, ranks[grp] = _locate_rank(histograms[grp], ranks[grp])
            if ranks[grp] == 1 or bucket.low == bucket.high:
                kth_keys[grp] = bucket.low
            elif ranks[grp] == bucket.size:
                kth_keys[grp] = bucket.high
            else:
                pending[grp] = bucket
        if not pending:
            return kth_keys
        when_clauses = " ".join(
            _refine_bucket_sql(grp, bucket) for grp, bucket in pending.items()
        )
        histograms = _build_histograms(keyed_df, f"CASE {when_clauses} END")


def _build_histograms(
    keyed_df: DataFrame, bucket_expr: str
) -> dict[int, list[_Bucket]]:
    bucket_stats = (
        keyed_df.withColumn("bucket", expr(bucket_expr))
        .filter("bucket IS NOT NULL")
        .groupBy("grp", "bucket")
        .agg(F.min("key"), F.max("key"), count("*"))
    )
    histograms = defaultdict(list)
    for grp, _, low, high, size in sorted(
        zip(*bucket_stats.toArrow().to_pydict().values())
    ):
        histograms[grp].append(_Bucket(low, high, size))
    return histograms


def _locate_rank(buckets: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the key at `rank`, and the key's rank within that bucket."""
    offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
    index = bisect_left(offsets, rank) - 1
    return buckets[index], rank - offsets[index]


def _refine_bucket_sql(grp: int, bucket: _Bucket) -> str:
    shift = max((bucket.high - bucket.low).bit_length() - _HISTOGRAM_BITS, 0)
    condition = f"grp = {grp} AND key BETWEEN {bucket.low} AND {bucket.high}"
    return f"WHEN {condition} THEN shiftright(key, {shift})"


def settled(value: Column | str) -> Column:
    """Return a sort key quantized to nine decimal places, to ignore summation-order error."""
    return rint((col(value) if isinstance(value, str) else value) * 1e9)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    *,
    salt_by: str | None = None,
    n_salts: int = 64,
) -> DataFrame:
    """Return the top `k` rows per group, with their one-based rank in `rank_col`.

    Spark already keeps only `k` rows per group and input partition before the shuffle. When a few
    groups span all partitions, `salt_by` adds a salted stage that merges those rows in parallel.
    """

    def filter_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    if salt_by is not None:
        df = filter_top_k(df, *group_cols, pmod(xxhash64(salt_by), lit(n_salts)))
    return filter_top_k(df, *group_cols)
