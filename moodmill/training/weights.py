"""Model weights and gradients, with one row per feature ``idx`` and one value per class.

Weights are held in an array when small enough to broadcast, and in persisted shards otherwise.
Both representations implement the same small interface, which is all the solvers depend on.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from moodmill.frames import union_with_key
from moodmill.functions.sparse import matrix_to_lists, lists_to_matrix
from moodmill.session import MAX_BROADCAST_WEIGHTS, MAX_COLLECTED_WEIGHTS
from moodmill.training.kernels import BIAS
from moodmill.training.shards import (
    INCOMING,
    ShardFunction,
    Shard,
    ShardedVectors,
    StoredVector,
)

# Avoid saving a small model as one tiny file per core.
_ROWS_PER_PARTITION = 100_000
# Below this size, sharding is not worth the overhead, regardless of the number of passes.
_FEW_WEIGHTS = 1 << 16


class Weights(Protocol):
    """Weight operations used by the solvers. The bias is the row whose ``idx`` is `BIAS`."""

    def frame(self) -> DataFrame:
        """Return a DataFrame of (idx, weights), including the bias row."""

    def bias(self) -> tuple[float, ...]:
        """Return the bias of each class."""

    def map(self, features: Callable, bias: Callable) -> Self:
        """Apply element-wise arithmetic: `features` to the feature rows, `bias` to the bias row."""

    def times(self, other: Self) -> Self:
        """Return the element-wise product."""

    def plus(self, *terms: tuple[float, Self]) -> Self:
        """Add a linear combination of other weights, given as (factor, weights) pairs."""

    @staticmethod
    def dots(left: Sequence["Weights"], right: Sequence["Weights"]) -> np.ndarray:
        """Return the matrix of pairwise dot products between `left` and `right`."""

    def settled(self) -> Self:
        """Return the weights in materialized form. Solvers call this after each update."""
        return self


# Builds the two arguments of `Weights.dots` from weights and their gradient.
Factors = Callable[[Weights, Weights], tuple[Sequence[Weights], Sequence[Weights]]]


class LossEvaluation(NamedTuple):
    loss: float
    gradient: Weights


class MeasuredEvaluation(NamedTuple):
    """A loss evaluation with its materialized weights and the dot products of `Factors`."""

    loss: float
    gradient: Weights
    weights: Weights
    dots: np.ndarray


@dataclass(frozen=True, eq=False)
class ArrayWeights(Weights):
    """In-memory weights. `values` has one row per entry of `idx`, which is sorted ascending."""

    spark: SparkSession
    idx: np.ndarray
    values: np.ndarray

    def holding(self, values: np.ndarray) -> Self:
        return ArrayWeights(self.spark, self.idx, values)

    def rows(self, idx: np.ndarray) -> np.ndarray:
        """Look up the weights of the given features, returning zeros for unknown features."""
        positions = self.idx.searchsorted(idx) % len(self.idx)
        return np.where(
            (self.idx[positions] == idx)[:, None], self.values[positions], 0.0
        )

    def frame(self) -> DataFrame:
        table = pa.table({"idx": self.idx, "weights": matrix_to_lists(self.values)})
        return self.spark.createDataFrame(table).coalesce(
            1 + len(table) // _ROWS_PER_PARTITION
        )

    def bias(self) -> tuple[float, ...]:
        return tuple(self.values[0].tolist())

    def map(self, features: Callable, bias: Callable) -> Self:
        return self.holding(
            np.vstack([bias(self.values[:1]), features(self.values[1:])])
        )

    def times(self, other: Self) -> Self:
        return self.holding(self.values * other.values)

    def plus(self, *terms: tuple[float, Self]) -> Self:
        return self.holding(
            sum((factor * other.values for factor, other in terms), self.values)
        )

    @staticmethod
    def dots(
        left: Sequence["ArrayWeights"], right: Sequence["ArrayWeights"]
    ) -> np.ndarray:
        return np.array(
            [[np.einsum("ij,ij", a.values, b.values) for b in right] for a in left]
        )


@dataclass(frozen=True, eq=False)
class TableWeights(Weights):
    """Sharded weights: either a stored vector or a lazy per-shard `formula` over stored vectors."""

    vectors: ShardedVectors
    sources: frozenset[StoredVector]
    formula: ShardFunction
    stored: StoredVector | None = None

    @classmethod
    def of(cls, vectors: ShardedVectors, stored: StoredVector) -> Self:
        key = stored.key
        return cls(vectors, frozenset([stored]), methodcaller("vector", key), stored)

    @classmethod
    def incoming(cls, vectors: ShardedVectors) -> Self:
        """Return a formula placeholder for the partial results `ShardedVectors.take_in` sums."""
        return cls(vectors, frozenset(), methodcaller("vector", INCOMING))

    def frame(self) -> DataFrame:
        return self.vectors.frame(self.sources, self.formula)

    def bias(self) -> tuple[float, ...]:
        return tuple(self.vectors.row(self.settled().stored, BIAS).tolist())

    def map(self, features: Callable, bias: Callable) -> Self:
        return _combine_weights(partial(_map_values, features, bias), self)

    def times(self, other: Self) -> Self:
        return _combine_weights(_multiply_values, self, other)

    def plus(self, *terms: tuple[float, Self]) -> Self:
        factors = [factor for factor, _ in terms]
        return _combine_weights(
            partial(_add_scaled_values, factors), self, *(other for _, other in terms)
        )

    @staticmethod
    def dots(
        left: Sequence["TableWeights"], right: Sequence["TableWeights"]
    ) -> np.ndarray:
        shard_dots = compute_shard_dots(left, right)
        return shard_dots.vectors.sums(shard_dots.sources, shard_dots.formula).reshape(
            len(left), -1
        )

    def settled(self) -> Self:
        if self.stored:
            return self
        return self.of(self.vectors, self.vectors.store(self.sources, self.formula))


def compute_shard_dots(
    left: Sequence[TableWeights], right: Sequence[TableWeights]
) -> TableWeights:
    """Lazily compute each shard's contribution to `dots`, flattened in row-major order."""
    n_left = len(left)

    def compute_dot_products(_: np.ndarray, *values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.vdot(a, b) for a in values[:n_left] for b in values[n_left:]]
        )

    return _combine_weights(compute_dot_products, *left, *right)


def _combine_weights(
    operation: Callable[..., np.ndarray], *operands: TableWeights
) -> TableWeights:
    """Lazily apply `operation` to each shard's ``idx`` and the operands' values."""
    return TableWeights(
        operands[0].vectors,
        frozenset().union(*(operand.sources for operand in operands)),
        partial(_apply_operation, operation, [operand.formula for operand in operands]),
    )


# A formula may have hundreds of terms. Partials of these functions pickle far faster than closures.
def _apply_operation(
    operation: Callable, formulas: Sequence[ShardFunction], shard: Shard
) -> np.ndarray:
    return operation(shard.idx, *map(shard.value, formulas))


def _map_values(
    features: Callable, bias: Callable, idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.where(idx[:, None] == BIAS, bias(values), features(values))


def _multiply_values(_: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return ours * theirs


def _add_scaled_values(
    factors: Sequence, _: np.ndarray, ours: np.ndarray, *others: np.ndarray
) -> np.ndarray:
    return sum(map(np.multiply, factors, others), ours)


def load_weights(
    tables: Sequence[DataFrame], n_classes: int, n_passes: int = 1
) -> list[Weights]:
    """Load (idx, weights) tables as arrays, or as shards if their total exceeds the broadcast limit.

    Each pass collects a gradient for every array, so a large `n_passes` lowers that limit.
    """
    spark = tables[0].sparkSession
    distinct_tables = dict(enumerate(dict.fromkeys(tables)))
    max_occurrences = max(Counter(tables).values())
    max_weights_per_pass = max(
        MAX_COLLECTED_WEIGHTS.of(spark) // max(n_passes, 1), _FEW_WEIGHTS
    )
    max_rows = min(MAX_BROADCAST_WEIGHTS.of(spark), max_weights_per_pass) // (
        n_classes * max_occurrences
    )
    combined_df = union_with_key(distinct_tables, "source")
    if combined_df.count() > max_rows:
        sharded = {
            table: ShardedVectors(table, n_classes)
            for table in distinct_tables.values()
        }
        loaded = {
            table: TableWeights.of(vectors, vectors.start)
            for table, vectors in sharded.items()
        }
    else:
        # A new model is all zeros. Collect all-zero rows as nulls to reduce data transfer.
        null_if_zero_expr = (
            "IF(forall(weights, weight -> weight <=> 0), NULL, weights) AS weights"
        )
        collected, loaded = (
            combined_df.selectExpr("source", "idx", null_if_zero_expr).toArrow(),
            {},
        )
        for source, table in distinct_tables.items():
            rows = collected.filter(pc.field("source") == source).sort_by("idx")
            idx = rows["idx"].to_numpy().astype(np.int64)
            values = np.zeros((len(idx), n_classes))
            nullable_weights = rows["weights"].combine_chunks()
            values[np.asarray(nullable_weights.is_valid(), bool)] = lists_to_matrix(
                nullable_weights.drop_null(), n_classes
            )
            loaded[table] = ArrayWeights(spark, idx, values)
    return [loaded[table] for table in tables]


def load_weight_table(table: DataFrame, n_classes: int) -> Weights:
    return load_weights([table], n_classes)[0]
