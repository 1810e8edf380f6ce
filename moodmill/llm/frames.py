"""DataFrame helpers for the corpus operators, built from native Spark expressions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from moodmill.operators.ranking import with_row_number

# Number of 64-bit words in a Bloom filter. Bounds the broadcast size regardless of the key count.
_BLOOM_FILTER_WORDS = 1 << 18


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], *names: str
) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    structs = [struct(*(lit(value) for value in row)) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs))).toDF(*names)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, then add `columns`."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo `pack_columns` and add `columns`, replacing packed columns of the same name in place."""
    packed_names = df.schema["row"].dataType.names
    unpacked = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in packed_names
    ]
    return df.select(
        *unpacked, *(column.alias(name) for name, column in columns.items())
    )


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *on: str, how: str = "left"
) -> DataFrame:
    """Null-safe join `df`, whose keys may be skewed, to a lookup table with unique keys.

    A null-safe join gets its own shuffles, even after an aggregation on the same key. This lets
    adaptive query execution split a hot key across tasks, or broadcast a table found to be small.
    """
    key_aliases = {name: f"_{name}" for name in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_position(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its `key` group and the group size ``n_fellows``.

    Unlike a window function, this distributes the sort of a hot key across many tasks.
    """
    ranked = with_row_number(df, [key, *order], "position")
    group_aggs = F.min("position").alias("_first"), count("*").alias("n_fellows")
    joined = join_lookup(ranked, ranked.groupBy(key).agg(*group_aggs), key)
    return joined.withColumn("position", expr("position - _first")).drop("_first")


def with_bloom_flag(
    df: DataFrame, keys: DataFrame, column: str, flag: str
) -> DataFrame:
    """Flag every row whose `column` occurs in `keys`, plus false positives, without shuffling `df`.

    The keys are hashed into a fixed-size bitmap. The false positive rate rises as it fills.
    """
    word_index = expr(f"pmod(shiftright(xxhash64({column}), 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({column}) & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce(bit_mask.bitwiseAND(col("_bits")) != 0, lit(False))
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(flag, is_set).drop("_word", "_bits")


def bloom_prefilter(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drop most non-matching rows before an exact join to `keys` to reduce its shuffle."""
    return (
        with_bloom_flag(df, keys, column, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, independent of the input partitioning.

    A prefilter limits the candidates to about twice `max_rows` in total rather than per task.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Split each bucket into tiles of bounded weight for comparing members of different groups.

    `members` has ``bucket``, ``node``, ``weight`` and ``group``, which identifies nodes already
    known to be connected. A bucket within `capacity` is one tile. A larger one is split into
    chunks, and each tile is a pair of chunks. Chunks of the heaviest group are never paired with
    each other, so a large group of near-duplicates costs linear work. Single-group buckets produce
    no tiles.

    Adds ``tile``, ``is_left`` and ``is_right``. Any two members of a bucket from different groups
    appear on opposite sides of at least one tile.
    """
    groups = members.groupBy("bucket", "group").agg(F.sum("weight").alias("weight"))
    buckets = (
        groups.groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "group")).alias("main"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "bucket",
            "main.group AS main_group",
            f"ceil((total - main.weight) / {capacity}) AS n_loose",
            f"IF(total > {capacity}, ceil(main.weight / {capacity}), 0) AS n_main",
        )
    )
    chunked = join_lookup(members, buckets, "bucket", how="inner").selectExpr(
        "*",
        "group != main_group AS is_loose",
        """IF(is_loose OR n_main = 0, pmod(xxhash64(node), n_loose),
              n_loose + pmod(xxhash64(node), n_main)) AS chunk""",
    )
    partners_sql = (
        "explode(sequence(0L, n_loose + IF(is_loose, n_main, 0) - 1)) AS partner"
    )
    return chunked.selectExpr("*", partners_sql).selectExpr(
        *members.columns,
        "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile",
        "is_loose AND chunk <= partner AS is_left",
        "chunk >= partner AS is_right",
    )
