"""Train/test splits and mini-batch assignment, independent of input partitioning and order."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    ifnull,
    lit,
    md5,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from moodmill.operators.ranking import select_kth_keys

SEED = 42
BATCH_SIZE = 256
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = SPLITS = ("train", "test")
# Upper limit on epochs * buckets, which bounds the size of the bucket offset table.
_MAX_SHUFFLE_BUCKETS = 1 << 20


def head(docs: DataFrame, n_rows: int) -> DataFrame:
    """Return the `n_rows` rows with the lowest ``doc_id``, using a filter Spark can push down."""
    if n_rows < 0:
        raise ValueError(f"Cannot take {n_rows} rows.")
    cutoffs = select_kth_keys(
        docs, lit(0), col("doc_id"), lambda sizes: {0: min(n_rows, sizes.get(0, 0))}
    )
    return docs.filter(col("doc_id") <= cutoffs[0] if cutoffs else lit(False))


def holdout_quotas(
    sizes: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ceil(n * test_fraction) test rows across labels by the largest-remainder method."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}."
        )
    total = sum(sizes.values())
    n_test = math.ceil(total * test_fraction)
    exact_quotas = {
        label: Fraction(n_test * size, total or 1) for label, size in sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_split(
    docs: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), giving each label its exact quota of test rows.

    A label's test rows are those with the smallest seeded hashes of ``doc_id``. Only the cutoff
    hash is searched for, so the rows themselves are never shuffled or sorted. The hash of a
    bigint is one-to-one, which rules out ties. Rows with a null label get a null split.
    """
    label = col("label")
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    cutoffs = select_kth_keys(
        docs.filter(label.isNotNull()),
        label,
        doc_hash,
        lambda sizes: holdout_quotas(sizes, test_fraction),
    )
    split = when(label.isNull(), None)
    for label_value, cutoff in sorted(cutoffs.items()):
        split = split.when((label == label_value) & (doc_hash <= cutoff), TEST)
    return docs.withColumn("split", split.otherwise(TRAIN))


def with_time_split(
    docs: DataFrame, time_col: str, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add ``split``, marking the latest ceil(n * test_fraction) rows as 'test' without sorting.

    Rows with a null `time_col` are treated as the oldest. Ties are broken by ``doc_id``.
    """
    timestamp = ifnull(unix_micros(time_col), lit(-(2**63)))
    doc_id = col("doc_id")
    n_rows = docs.count()
    n_train = n_rows - math.ceil(n_rows * test_fraction)
    if not n_train:
        return docs.withColumn("split", lit(TEST))
    cutoff_time = select_kth_keys(docs, lit(0), timestamp, lambda _: {0: n_train})[0]
    is_older = timestamp < cutoff_time
    is_tied = timestamp == cutoff_time
    n_tied = n_train - docs.filter(is_older).count()
    cutoff_id = select_kth_keys(
        docs.filter(is_tied), lit(0), doc_id, lambda _: {0: n_tied}
    )[0]
    is_train = is_older | (is_tied & (doc_id <= cutoff_id))
    return docs.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def train_rows(docs: DataFrame) -> DataFrame:
    """Return the rows that `with_stratified_split` assigned to the training set."""
    return docs.filter(col("split") == TRAIN)


def held_out_rows(docs: DataFrame) -> DataFrame:
    """Return the rows that `with_stratified_split` assigned to the test set."""
    return docs.filter(col("split") == TEST)


def with_batches(
    df: DataFrame, epochs: Sequence[int], batch_size: int, seed: int = SEED
) -> DataFrame:
    """Repeat the rows once per epoch, adding ``epoch``, a shuffled ``pos`` and ``batch_no``.

    Each epoch is ordered by the MD5 of 'seed:epoch:doc_id'. The hash prefix splits the rows evenly
    into buckets, which are ranked in parallel and offset by the row count of preceding buckets.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}.")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(32 * n_partitions, _MAX_SHUFFLE_BUCKETS // len(epochs))
    bucketed_df = (
        df.withColumn("epoch", explode(lit(list(epochs))))
        .withColumn("_draw", md5(concat_ws(":", lit(seed), "epoch", "doc_id")))
        .withColumn(
            "_bucket", expr(f"bigint(conv(left(_draw, 8), 16, 10)) * {n_buckets} >> 32")
        )
    )
    cumulative_window = Window.partitionBy("epoch").orderBy("_bucket")
    offsets = (
        bucketed_df.groupBy("epoch", "_bucket")
        .count()
        .select(
            "epoch",
            "_bucket",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("epoch", "_bucket").orderBy("_draw", "doc_id")
    )
    return (
        bucketed_df.withColumn("_rank", rank)
        .join(broadcast(offsets), ["epoch", "_bucket"], "left")
        .select(*df.columns, "epoch", expr("_start + _rank - 1 AS pos"))
        .withColumn("batch_no", expr(f"pos DIV {batch_size}"))
    )
