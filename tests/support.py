"""Helpers for comparing results, overriding Spark configuration and simulating job crashes."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from moodmill.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_WEIGHTS,
    MAX_ROWS_PER_KEY,
)
from moodmill.sources.ledger import Ledger

NO_BROADCASTS = {
    MAX_BROADCAST_BYTES.key: 0,
    MAX_BROADCAST_WEIGHTS.key: 0,
    MAX_ROWS_PER_KEY.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as a sorted list of tuples, with timestamps converted to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return _sort_rows(zip(*columns, strict=True))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that a table has the expected rows, in any order. `tolerance` applies only to floats."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, to_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_paths(df: DataFrame, *, until_joined: bool = False) -> set[str]:
    """Return the paths of file scans that are upstream of a shuffle in the physical plan.

    With `until_joined`, only count shuffles between a scan and its first sort-merge join.
    """

    def visit(node, is_shuffled: bool) -> Iterator[str]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        is_shuffled &= not (until_joined and node_type == "SortMergeJoinExec")
        if node_type == "AdaptiveSparkPlanExec":
            yield from visit(node.executedPlan(), is_shuffled)
        if node_type == "FileSourceScanExec" and is_shuffled:
            yield node.relation().location().rootPaths().head().toString()
        if node_type != "BroadcastExchangeExec":
            for child in map(children.apply, range(children.size())):
                yield from visit(
                    child, is_shuffled or node_type == "ShuffleExchangeExec"
                )

    return set(visit(df._jdf.queryExecution().executedPlan(), False))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def paths_read() -> Iterator[list[str]]:
    """Yield a list that records the Parquet paths read inside a `with` block."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def record_and_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        recorded_paths.extend(paths)
        return original_parquet(reader, *paths)

    with patch.object(DataFrameReader, "parquet", record_and_read):
        yield recorded_paths


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(folder: str, number: int, *, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before or after committing entry `number` to the named ledger."""
    original_commit = Ledger.commit

    def commit_with_crash(ledger: Ledger, entry_number: int, *args, **kwargs):
        if not (ledger.root.endswith(folder) and entry_number == number):
            return original_commit(ledger, entry_number, *args, **kwargs)
        if after:
            original_commit(ledger, entry_number, *args, **kwargs)
        raise SimulatedCrash

    with patch.object(Ledger, "commit", commit_with_crash):
        yield


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float | list)]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and expected is not None:
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected
