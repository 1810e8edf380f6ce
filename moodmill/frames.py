"""Shared DataFrame utilities."""

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.errors import TooLargeError

K = TypeVar("K")
V = TypeVar("V")
R = TypeVar("R")

# Below this much input per core, file splits alone may not keep every core busy.
_FULL_SPLIT_BYTES = 64 << 20
_MAX_CONCURRENT_JOBS = 4


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows. Reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = 100_000
) -> list[dict]:
    """Collect a small table, such as a stop word list. Raise `TooLargeError` above `max_rows`."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise TooLargeError(f"Expected at most {max_rows:,} {description}.")
    return table.to_pylist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_key(dfs: Mapping[str | int, DataFrame], key_col: str) -> DataFrame:
    """Union DataFrames, adding each one's key as the leading column `key_col`."""
    return union_all(df.select(lit(key).alias(key_col), "*") for key, df in dfs.items())


def reindex_to_grid(agg_df: DataFrame, **dimensions: Iterable) -> DataFrame:
    """Reindex an aggregate to the Cartesian product of `dimensions`, filling gaps with nulls.

    The aggregate is keyed by those dimensions, so it is never larger than the grid.
    """
    dtypes = dict(agg_df.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in dimensions)
    grid_df = create_small_df(
        agg_df.sparkSession, product(*dimensions.values()), schema
    )
    return grid_df.join(broadcast(agg_df), list(dimensions), "left")


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of `df` that are not in `excluded`, preserving order."""
    return [name for name in df.columns if name not in excluded]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate. Use it only for planning, never to affect results."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    df: DataFrame, *unique_key: str, core_bytes: int = _FULL_SPLIT_BYTES
) -> DataFrame:
    """Repartition small inputs across all cores before costly per-row work; skip large inputs."""
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= n_cores * core_bytes:
        return df
    return df.repartition(n_cores, *unique_key)


def run_concurrently(
    spark: SparkSession, func: Callable[[V], R], items: Mapping[K, V]
) -> dict[K, R]:
    """Run independent chains of Spark jobs concurrently to improve cluster utilisation."""
    if len(items) < 2:
        return {key: func(item) for key, item in items.items()}
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), item)
            for key, item in items.items()
        }
        return {key: future.result() for key, future in futures.items()}


def map_concurrently_ordered(
    spark: SparkSession, func: Callable[[V], R], items: Iterable[V], max_workers: int
) -> Iterator[R]:
    """Apply `func` to up to `max_workers` items at a time, yielding results in input order."""
    pending = deque()
    with ThreadPoolExecutor(max_workers) as pool:
        for item in items:
            pending.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(pending) == max_workers:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()
