"""Lookup joins against a keyed table that handle any table size and any key skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from moodmill.frames import columns_except
from moodmill.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from moodmill.workspace import checkpoint

# Any key outside this many most frequent ones accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Fraction of rows sampled to estimate key frequencies. It only affects salting.
_SAMPLE_FRACTION = 0.01
# Maximum broadcast size for the hot-key entries of a bucketed table.
_MAX_HOT_BYTES = 32 << 20
# A bucketed join has one task per bucket. Skip it if that cuts parallelism by over this factor.
_MAX_TASKS_FORGONE = 4
# Maximum table bytes per task for a shuffle hash join. Above this, a sort-merge join is used.
_HASH_JOIN_BYTES = 64 << 20
# Spark's memory overhead for a hash table entry, a string and an array.
_ENTRY_BYTES = 48
_STRING_BYTES = 16
_ARRAY_BYTES = 24


class Extent(NamedTuple):
    """A table's row count and its estimated size in bytes as a broadcast hash table."""

    n_rows: int
    n_bytes: int

    def with_array(self, length: int) -> "Extent":
        """Return the size after adding a numeric array column with `length` elements per row."""
        return Extent(
            self.n_rows, self.n_bytes + self.n_rows * (_ARRAY_BYTES + 8 * length)
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str = "doc_id",
    table_bytes: int | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Inner or left join `rows` to a lookup `table` with unique join keys.

    The table is broadcast if it fits. Its size is measured unless `table_bytes` gives a bound.
    Otherwise both sides are shuffled, and the rows of each hot key are salted across several
    tasks by their `salt_by` column. A table stored in `n_buckets` buckets on its single join key
    is not shuffled, unless there are too few buckets for the session's shuffle partitions.
    """
    spark, on = rows.sparkSession, list(on)
    if table_bytes is None:
        table_bytes = measure(table).n_bytes
    if table_bytes <= MAX_BROADCAST_BYTES.of(spark):
        return rows.join(broadcast(table), on, how)
    hot_keys = _find_hot_keys(rows, on)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _MAX_TASKS_FORGONE * n_buckets >= n_partitions:
        hot_entries = checkpoint(
            _with_salt_counts(table, hot_keys, on).filter("_salts > 1").drop("_salts")
        )
        if measure(hot_entries).n_bytes <= _MAX_HOT_BYTES:
            return _bucketed_join(
                _with_salt_counts(rows, hot_keys, on),
                table,
                hot_entries,
                *on,
                how,
                salt_by,
            )
    sides = (_with_salt_counts(df, hot_keys, on) for df in (rows, table))
    join_hint = (
        "shuffle_hash" if table_bytes <= n_partitions * _HASH_JOIN_BYTES else "merge"
    )
    return _salted_join(*sides, on, how, salt_by, join_hint)


def group_after_shuffle(joined: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group the output of a shuffle join by `keys`.

    A join task rarely holds two rows of the same group, so map-side aggregation would not help.
    """
    return joined.repartition(*keys).groupBy(*keys)


def measure(table: DataFrame) -> Extent:
    """Estimate the size of a table with numeric, string and numeric array columns."""
    row_bytes = " + ".join([str(_ENTRY_BYTES), *map(_field_bytes, table.schema)])
    return Extent(
        *table.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first()
    )


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"{_STRING_BYTES} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"{_ARRAY_BYTES} + 8 * coalesce(array_size(`{field.name}`), 0)"
    return "8"


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Return the hash ``_key`` and salt count of each key with too many rows for one task."""
    rows_per_salt = MAX_ROWS_PER_KEY.of(rows.sparkSession) * _SAMPLE_FRACTION
    # Checkpoint so that both sides see the same estimate, even when a task is retried.
    return checkpoint(
        rows.select(xxhash64(*on).alias("_key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    joined = df.withColumn("_key", xxhash64(*on)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined.drop("_key").fillna(1, "_salts")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    salt_by: str,
    join_hint: str,
) -> DataFrame:
    left = rows.withColumn("_salt", pmod(xxhash64(salt_by), "_salts"))
    right = table.withColumn("_salt", expr("explode(sequence(0L, _salts - 1))"))
    joined = left.drop("_salts").join(
        right.drop("_salts").hint(join_hint), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def _bucketed_join(
    rows: DataFrame,
    table: DataFrame,
    hot_entries: DataFrame,
    key: str,
    how: str,
    salt_by: str,
) -> DataFrame:
    """Join to a bucketed table by shuffling each row to the bucket of its join key.

    Rows with hot keys are matched by a broadcast join and then spread across arbitrary buckets,
    which avoids skew while computing `rows` only once.
    """
    entry = struct(*columns_except(table, key))
    is_hot = col("_salts") > 1
    salt_key = xxhash64(salt_by).cast(table.schema[key].dataType)
    hot_joined = rows.join(
        broadcast(hot_entries.select(key, entry.alias("_hot"))), key, "left"
    )
    routed = hot_joined.withColumn("_route", when(is_hot, salt_key).otherwise(col(key)))
    bucketed_table = table.select(col(key).alias("_route"), entry.alias("_cold")).hint(
        "merge"
    )
    matched_entry = when(is_hot, col("_hot")).otherwise(col("_cold"))
    joined = routed.join(bucketed_table, "_route", "left").withColumn(
        "_found", matched_entry
    )
    result = joined if how == "left" else joined.filter("_found IS NOT NULL")
    return result.select(key, *columns_except(rows, key, "_salts"), "_found.*")
