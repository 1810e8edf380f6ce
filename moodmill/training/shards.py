"""Sharded storage in the checkpoint directory for vectors too large for one machine.

All vectors of a model are co-partitioned, so any number of them can be combined per shard, and the
result stored, without a shuffle. They are serialized as *pieces*: rows with a ``shard`` ID and its
binary-encoded ``records``, each consisting of an ``idx`` and one value per class.
"""

import math
import threading
import uuid
import weakref
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from moodmill.functions.sparse import matrix_to_lists, lists_to_matrix
from moodmill.session import rebind_to_session, session_without_aqe
from moodmill.sources import files
from moodmill.workspace import enable_shuffle_cleanup, checkpoint

_SHARD_NUMBERS = 1 << 16
# A task that sends or aggregates pieces holds roughly this many shards' worth of values.
_FAN_IN = 16
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Per-shard LRU cache size for formula results, since formulas in one step share subexpressions.
_REMEMBERED = 32

PIECE_SCHEMA = "shard bigint, records binary"
# Vector key that formulas passed to `ShardedVectors.take_in` use to read the aggregated pieces.
INCOMING = "incoming"


class ShardLayout(NamedTuple):
    """Defines the hash partitioning of features into shards and the record dtype."""

    n_shards: int
    n_classes: int

    @property
    def record(self) -> np.dtype:
        return np.dtype([("idx", np.int64), ("weights", np.float64, (self.n_classes,))])

    def shard_of(self, idx: np.ndarray) -> np.ndarray:
        return (idx.astype(np.uint64) * _MIXER >> np.uint64(32)).astype(
            np.int64
        ) % self.n_shards

    def n_regions(self, n_records: int) -> int:
        """Return the number of regions needed for each (shard, region) group to fit in a task."""
        values_per_shard = n_records * self.n_classes / self.n_shards
        return max(math.ceil(values_per_shard / (_FAN_IN * _SHARD_NUMBERS)), 1)

    def records(self, idx: np.ndarray, weights: np.ndarray) -> np.ndarray:
        records = np.empty(len(idx), self.record)
        records["idx"], records["weights"] = idx, weights
        return records

    def summed(self, records: np.ndarray) -> np.ndarray:
        """Sum records by ``idx`` and return them in ascending ``idx`` order."""
        return self.records(*_sum_by_index(records["idx"], records["weights"]))

    def pieces(self, idx: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Partition records of any dtype, one per ``idx``, into per-shard pieces."""
        shards = self.shard_of(idx).astype(np.min_scalar_type(self.n_shards))
        shard_ids, sizes = np.unique(shards, return_counts=True)
        runs = encode_runs(records.take(shards.argsort(kind="stable")), sizes)
        return pa.record_batch({"shard": shard_ids.astype(np.int64), "records": runs})


ShardFunction = Callable[["Shard"], np.ndarray]


class Shard:
    """A task-local view of one shard: its sorted ``idx`` and the records of each loaded vector."""

    def __init__(self, layout: ShardLayout, keys: pa.Array, runs: pa.Array):
        buffers = defaultdict(list)
        for key, run in zip(keys.to_pylist(), runs, strict=True):
            buffers[key].append(run.as_buffer())
        self._none = np.empty(0, layout.record)
        self._remembered = {}
        self._records = {
            key: _concat_runs(buffers[key], layout.record) for key in buffers
        }
        incoming = layout.summed(self._records.pop(INCOMING, self._none))
        self.idx = next(iter(self._records.values()), self._none)["idx"]
        self._records[INCOMING] = incoming

    def vector(self, key: str, idx: np.ndarray | None = None) -> np.ndarray:
        """Return a vector's rows for `idx` (default: the shard's), zero-filling missing rows."""
        return _align_weights(
            self._records.get(key, self._none), self.idx if idx is None else idx
        )

    def value(self, formula: ShardFunction) -> np.ndarray:
        """Evaluate a formula on this shard, memoizing the result in an LRU cache."""
        value = (
            self._remembered.pop(formula)
            if formula in self._remembered
            else formula(self)
        )
        self._remembered[formula] = value
        if len(self._remembered) > _REMEMBERED:
            del self._remembered[next(iter(self._remembered))]
        return value


@dataclass(frozen=True, eq=False)
class StoredVector:
    """A vector stored as one row per shard in `pieces`, identified by the ``key`` column."""

    key: str
    pieces: DataFrame

    @property
    def own_pieces(self) -> DataFrame:
        return self.pieces.filter(col("key") == self.key)


class ShardedVectors:
    """Manages one model's stored vectors, which share the features of `start` (idx, weights).

    A vector's files are deleted once it is unreferenced, and shuffle files are cleaned up after
    each pass, so disk usage does not grow with the number of passes.
    """

    def __init__(self, start: DataFrame, n_classes: int):
        self._home = start.sparkSession
        self.session = session_without_aqe(start.sparkSession)
        enable_shuffle_cleanup(self.session)
        self._in_frames: set[StoredVector] = set()
        self._unused_folders: list[str] = []
        self._removing = threading.Lock()
        weights_df = checkpoint(start.select("idx", "weights"))
        self.layout = layout = ShardLayout(
            shard_count(weights_df, weights_df.count() * n_classes), n_classes
        )

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                idx = batch["idx"].to_numpy()
                weights = lists_to_matrix(batch["weights"], n_classes)
                yield layout.pieces(idx, layout.records(idx, weights))

        pieces_df = rebind_to_session(weights_df, self.session).mapInArrow(
            split_by_shard, PIECE_SCHEMA
        )
        self.start = self._stored(
            self._totals(partition_by_shard(pieces_df, layout), "shard")
        )

    def take_in(
        self,
        pieces_df: DataFrame,
        n_regions: int,
        sources_df: DataFrame,
        formulas: Sequence[ShardFunction],
        numbers: ShardFunction,
    ) -> tuple[list[StoredVector], np.ndarray]:
        """Sum pieces, fusing `store` for `formulas` and `sums` for `numbers` into the same tasks.

        Both can read the vectors in `sources_df` (see `gather_pieces`) and the summed pieces under
        the key `INCOMING`. Multiple regions, numbered from 0, are combined by tree aggregation.
        """
        layout = self.layout
        keys = [uuid.uuid4().hex for _ in formulas]
        while n_regions > 1:
            region_totals_df = self._totals(pieces_df, "shard", "region")
            pieces_df = region_totals_df.withColumn(
                "region", expr(f"region DIV {_FAN_IN}")
            )
            n_regions = math.ceil(n_regions / _FAN_IN)
        incoming_df = partition_by_shard(
            pieces_df.selectExpr("shard", "records", f"'{INCOMING}' AS key"), layout
        )

        def evaluate_shard(shard: Shard) -> dict:
            runs = [
                layout.records(shard.idx, shard.value(formula)).tobytes()
                for formula in formulas
            ]
            return {"numbers": numbers(shard).tolist(), "runs": runs}

        result_type = "struct<numbers: array<double>, runs: array<binary>>"
        checkpoint_df = checkpoint(
            self._per_shard(sources_df.union(incoming_df), evaluate_shard, result_type)
        )
        stack_args = ", ".join(
            f"result.runs[{i}], '{key}'" for i, key in enumerate(keys)
        )
        stored_df = checkpoint_df.selectExpr(
            "shard", f"stack({len(keys)}, {stack_args}) AS (records, key)"
        )
        self._keep_while_used(checkpoint_df, stored_df)
        return [StoredVector(key, stored_df) for key in keys], _elementwise_sum(
            checkpoint_df, "result.numbers"
        )

    def store(
        self, sources: Collection[StoredVector], formula: ShardFunction
    ) -> StoredVector:
        """Evaluate `formula` over `sources` and checkpoint the resulting vector."""
        return self._stored(self._pieces(sources, formula))

    def frame(
        self, sources: Collection[StoredVector], formula: ShardFunction
    ) -> DataFrame:
        """Return the result of `formula` as an (idx, weights) DataFrame in the original session."""
        layout = self.layout
        # Keep the sources alive: a plan reading this DataFrame holds no Python reference to them.
        self._in_frames.update(sources)
        self._remove_unused()

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = decode_runs(batch["records"], layout.record)
                idx = records["idx"]
                weights = matrix_to_lists(records["weights"])
                yield pa.record_batch({"idx": idx, "weights": weights})

        pieces_df = rebind_to_session(self._pieces(sources, formula), self._home)
        return pieces_df.mapInArrow(unpack, "idx bigint, weights array<double>")

    def sums(
        self, sources: Collection[StoredVector], formula: ShardFunction
    ) -> np.ndarray:
        """Evaluate `formula` on each shard and sum the small result arrays element-wise."""
        partials_df = self._per_shard(gather_pieces(sources), formula, "array<double>")
        return _elementwise_sum(partials_df, "result")

    def row(self, vector: StoredVector, idx: int) -> np.ndarray:
        """Return the values for ``idx``, or zeros if absent. Collects its shard to the driver."""
        [shard_id] = self.layout.shard_of(np.array([idx])).tolist()
        rows = vector.own_pieces.filter(col("shard") == shard_id).collect()
        records = np.frombuffer(
            b"".join(row.records for row in rows), self.layout.record
        )
        return records["weights"][records["idx"] == idx].sum(axis=0)

    def _stored(self, pieces_df: DataFrame) -> StoredVector:
        key = uuid.uuid4().hex
        checkpoint_df = checkpoint(pieces_df.withColumn("key", lit(key)))
        self._keep_while_used(checkpoint_df, checkpoint_df)
        return StoredVector(key, checkpoint_df)

    def _keep_while_used(self, checkpoint_df: DataFrame, pieces_df: DataFrame) -> None:
        checkpoint_dir = (
            checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        # Defer deletion: a finalizer may interrupt a JVM call, so it must not make one itself.
        weakref.finalize(pieces_df, self._unused_folders.append, checkpoint_dir)
        self._remove_unused()

    def _remove_unused(self) -> None:
        with self._removing:
            while self._unused_folders:
                file_system, path = files.get_fs_and_path(
                    self.session, self._unused_folders.pop()
                )
                recursive = True
                file_system.delete(path, recursive)

    def _totals(self, pieces_df: DataFrame, *key: str) -> DataFrame:
        layout = self.layout

        @arrow_udf("binary")
        def sum_records(runs: pa.Array) -> bytes:
            return layout.summed(decode_runs(runs, layout.record)).tobytes()

        return pieces_df.groupBy(*key).agg(sum_records("records").alias("records"))

    def _pieces(
        self, sources: Collection[StoredVector], formula: ShardFunction
    ) -> DataFrame:
        layout = self.layout

        def encode_shard(shard: Shard) -> bytes:
            return layout.records(shard.idx, formula(shard)).tobytes()

        pieces_df = self._per_shard(gather_pieces(sources), encode_shard, "binary")
        return pieces_df.withColumnRenamed("result", "records")

    def _per_shard(
        self, pieces_df: DataFrame, func: Callable[[Shard], object], return_type: str
    ) -> DataFrame:
        """Apply `func` to each shard of pieces tagged with ``key``, returning (shard, result)."""
        layout = self.layout

        @arrow_udf(return_type)
        def apply_to_shard(keys: pa.Array, runs: pa.Array) -> object:
            return func(Shard(layout, keys, runs))

        return pieces_df.groupBy("shard").agg(
            apply_to_shard("key", "records").alias("result")
        )


def gather_pieces(sources: Collection[StoredVector]) -> DataFrame:
    """Union the pieces of `sources`, including those of any vectors checkpointed with them."""
    return reduce(DataFrame.union, {vector.pieces for vector in sources})


def partition_by_shard(rows: DataFrame, layout: ShardLayout) -> DataFrame:
    """Repartition rows by ``shard`` so they are co-partitioned with the stored vectors."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(n_partitions, layout.n_shards), "shard")


def shard_count(rows: DataFrame, n_values: int) -> int:
    """Return a shard count that uses all cores and keeps shards within the target size."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_values / _SHARD_NUMBERS))


def encode_runs(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split records into consecutive runs of the given sizes and encode each as a binary value."""
    offsets = np.append(0, sizes.cumsum() * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode_runs(runs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the output of `encode_runs` into a single array of records."""
    return _concat_runs([run.as_buffer() for run in runs], dtype)


def _concat_runs(runs: Sequence[pa.Buffer], dtype: np.dtype) -> np.ndarray:
    """Concatenate runs into one array of records. Zero-copy when there is only one run."""
    return np.frombuffer(runs[0] if len(runs) == 1 else b"".join(runs), dtype)


def _elementwise_sum(rows: DataFrame, array_col: str) -> np.ndarray:
    totals = rows.select(posexplode(array_col)).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(totals)])


def _align_weights(records: np.ndarray, idx: np.ndarray) -> np.ndarray:
    if np.array_equal(records["idx"], idx):
        return records["weights"].copy()
    _, target_pos, source_pos = np.intersect1d(
        idx, records["idx"], assume_unique=True, return_indices=True
    )
    weights = np.zeros((len(idx), records["weights"].shape[1]))
    weights[target_pos] = records["weights"][source_pos]
    return weights


def _sum_by_index(idx: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of `values` by `idx` and return the distinct indices and per-group sums."""
    unique_idx, group_ids = np.unique(idx, return_inverse=True)
    n_classes = values.shape[1]
    bins = group_ids[:, None] * n_classes + np.arange(n_classes)
    return unique_idx, np.bincount(bins.ravel(), values.ravel()).reshape(-1, n_classes)
