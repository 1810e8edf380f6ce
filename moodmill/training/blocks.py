"""Training rows cached on the executors, and the Spark job that makes one pass over them."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, posexplode

from moodmill.frames import run_concurrently
from moodmill.session import (
    MAX_COLLECTED_VALUES,
    MAX_COLLECTED_WEIGHTS,
    rebind_to_session,
    session_without_aqe,
)
from moodmill.training import kernels
from moodmill.training.kernels import (
    BIAS,
    PARTIAL_SCHEMA,
    LossSpec,
    Statistic,
    LocalEpoch,
)
from moodmill.training.routes import Routes, cache_partitioned
from moodmill.training.shards import ShardLayout
from moodmill.training.weights import (
    LossEvaluation,
    ArrayWeights,
    Factors,
    MeasuredEvaluation,
    Weights,
)
from moodmill.workspace import Scratch, enable_shuffle_cleanup

# Bounds on the input size of one task. Each task returns a model-sized partial sum, so fewer tasks
# are better as long as all cores are busy.
_MIN_CELLS_PER_TASK = 200_000
_MAX_CELLS_PER_TASK = 50_000_000
# Target size of a bundle: a group of blocks that share the weights sent from a model's shards.
_CELLS_PER_BUNDLE = 3_000_000
# Approximate size of the Arrow batches sent to Python. A worker holds several in memory at once.
_BATCH_BYTES = 2 << 20
# Keep row groups small: each block is one large row, and a reader buffers a whole row group.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True, eq=False)
class LossRequest:
    """A request for the mean class-weighted cross-entropy of one part, and for its gradient.

    `floor` is added to probabilities in the loss. If `statistic` is set, the result holds that
    per-feature statistic instead of the gradient. If `sweep` is set, each block runs a local
    mini-batch epoch from `weights`, and the result holds the mean weight update. If `factors` is
    set, the result is a `MeasuredEvaluation`, which needs no extra pass for a sharded model.
    """

    blocks: "Blocks"
    part: int
    weights: Weights
    class_weights: np.ndarray
    floor: float = 0.0
    statistic: Statistic | None = None
    sweep: LocalEpoch | None = None
    factors: Factors | None = None


class Blocks:
    """Rows of (part, label, cells), packed into sparse blocks that stay cached until closed.

    A part is a set of rows that the loss is averaged over: a whole matrix, or one mini-batch. The
    blocks are also written to compressed storage, so after an executor failure they are reloaded
    rather than recomputed.

    By default, rows are packed within their existing partitions. With `block_rows`, they are
    hash-partitioned by ``doc_id`` into blocks of one to two times that many rows, which makes the
    blocks independent of the input partitioning.
    """

    def __init__(self, rows: DataFrame, n_classes: int, block_rows: int | None = None):
        self.spark = rows.sparkSession
        self.n_classes = n_classes
        packed_df = _pack_blocks(
            rows.filter(f"label BETWEEN 0 AND {n_classes - 1}"), n_classes, block_rows
        )
        indexed_df = packed_df.withColumn("block_id", monotonically_increasing_id())
        self._scratch = Scratch(self.spark, "blocks")
        stored_df = self._scratch.table(indexed_df, options=_SMALL_ROW_GROUPS)
        # Sessions share a cache and rebinding evicts the table from it, so rebind before caching.
        self._in_passes = rebind_to_session(stored_df, _pass_session(self.spark))
        self._blocks = stored_df.persist()
        self._cached = [self._blocks]
        self._routes: dict[ShardLayout, Routes] = {}
        self._n_partial = 0
        per_class_df = self._blocks.selectExpr(
            "part",
            "length(values) DIV 8 AS n_cells",
            "length(labels) DIV 4 AS n_rows",
            "class_sizes",
        ).select("*", posexplode("class_sizes").alias("label", "size"))
        agg_exprs = F.sum("size"), F.sum("n_cells"), F.max("n_rows")
        # Safe to collect: one row per part and class.
        summary = sorted(
            per_class_df.groupBy("part", "label").agg(*agg_exprs).collect()
        )
        self._class_sizes = defaultdict(list)
        self._cells = {}
        self._most_rows = {}
        for part, _, size, n_cells, max_rows in summary:
            self._class_sizes[part].append(size)
            self._cells[part], self._most_rows[part] = n_cells, max_rows

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for df in reversed(self._cached):
            df.unpersist()
        self._scratch.__exit__(*exc_info)

    @property
    def parts(self) -> list[int]:
        """The ids of the non-empty parts, in ascending order."""
        return sorted(self._class_sizes)

    def class_sizes(self, part: int) -> list[int]:
        return self._class_sizes.get(part, [0] * self.n_classes)

    def most_rows(self, part: int) -> int:
        """Return the row count of a part's largest block."""
        return self._most_rows.get(part, 0)

    def zeros(self, part: int) -> DataFrame:
        """Return zero weights for the bias and for every feature that occurs in a part."""
        features_df = self._blocks.filter(col("part") == part).selectExpr(
            "explode(columns) AS idx"
        )
        indices_df = features_df.union(
            self.spark.range(BIAS, BIAS + 1, numPartitions=1)
        ).distinct()
        return indices_df.selectExpr(
            "idx", f"array_repeat(0D, {self.n_classes}) AS weights"
        )

    def answer(
        self, requests: Sequence[LossRequest]
    ) -> list[LossEvaluation | MeasuredEvaluation]:
        """Evaluate loss requests, which must all use the same kind of weights.

        Array weights share a single pass; sharded weights are evaluated concurrently.
        """
        specs = [
            LossSpec(
                request.part,
                sum(self.class_sizes(request.part)),
                request.class_weights,
                request.floor,
                request.statistic,
                request.sweep,
            )
            for request in requests
        ]
        if not isinstance(requests[0].weights, ArrayWeights):
            return self._answer_by_routes(specs, requests)
        results = self._answer_by_broadcast(
            specs, [request.weights for request in requests]
        )
        return list(map(_with_dots, requests, results))

    def _answer_by_broadcast(
        self, questions: list[LossSpec], models: list[ArrayWeights]
    ) -> list[LossEvaluation]:
        parts = {spec.part for spec in questions}
        n_tasks = self._n_tasks(sum(self._cells.get(part, 0) for part in parts))
        blocks_df = self._in_passes.filter(
            f"part IN ({', '.join(map(str, parts))})"
        ).coalesce(n_tasks)
        shapes = [
            spec.abridged(model.values).shape for spec, model in zip(questions, models)
        ]
        broadcast = self.spark.sparkContext.broadcast(
            [(model.idx, model.values) for model in models]
        )
        try:
            kernel = partial(
                kernels.answer_from_broadcast, questions=questions, models=broadcast
            )
            partials_df = blocks_df.mapInArrow(kernel, PARTIAL_SCHEMA)
            n_values = sum(model.values.size for model in models)
            self._n_partial += n_tasks * n_values
            is_long_run = self._n_partial > MAX_COLLECTED_WEIGHTS.of(self.spark) // 2
            if is_long_run or n_tasks * n_values > MAX_COLLECTED_VALUES.of(self.spark):
                by_slice_df = partials_df.repartition(n_tasks, "probe", "start")
                partials_df = by_slice_df.mapInArrow(kernels.add_slices, PARTIAL_SCHEMA)
            arrow_table = partials_df.toArrow()
        finally:
            broadcast.destroy()

        totals = [np.zeros(1 + math.prod(shape)) for shape in shapes]
        for request_idx, start, values in kernels.read_slices(arrow_table.to_batches()):
            totals[request_idx][start : start + len(values)] += values
        return [
            LossEvaluation(
                float(total[0]), model.holding(spec.completed(total[1:].reshape(shape)))
            )
            for spec, model, shape, total in zip(
                questions, models, shapes, totals, strict=True
            )
        ]

    def _answer_by_routes(
        self, questions: list[LossSpec], requests: Sequence[LossRequest]
    ) -> list[LossEvaluation | MeasuredEvaluation]:
        for layout in {
            request.weights.vectors.layout for request in requests
        } - self._routes.keys():
            self._routes[layout] = Routes(self._addressable, layout)
            self._cached.append(self._routes[layout].table)

        def evaluate(
            pair: tuple[LossSpec, LossRequest],
        ) -> LossEvaluation | MeasuredEvaluation:
            spec, request = pair
            routes = self._routes[request.weights.vectors.layout]
            if request.factors:
                return routes.measure(spec, request.weights, request.factors)
            return routes.answer(spec, request.weights)

        pairs = dict(enumerate(zip(questions, requests, strict=True)))
        return list(run_concurrently(self.spark, evaluate, pairs).values())

    def _n_tasks(self, n_cells: int) -> int:
        parallelism = min(
            n_cells // _MIN_CELLS_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        return max(parallelism, math.ceil(n_cells / _MAX_CELLS_PER_TASK), 2)

    @cached_property
    def _addressable(self) -> DataFrame:
        min_bundles = math.ceil(
            max(self._cells.values(), default=0) / _CELLS_PER_BUNDLE
        )
        n_bundles = max(min_bundles, self.spark.sparkContext.defaultParallelism)
        bundle_id = expr(f"xxhash64(part, pmod(xxhash64(block_id), {n_bundles}))")
        self._blocks.unpersist()
        self._cached.append(
            cache_partitioned(self._in_passes.withColumn("bundle", bundle_id), "bundle")
        )
        return self._cached[-1]


def _pass_session(spark: SparkSession) -> SparkSession:
    session = session_without_aqe(spark)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    enable_shuffle_cleanup(session)
    return session


def _with_dots(
    probe: LossRequest, answer: LossEvaluation
) -> LossEvaluation | MeasuredEvaluation:
    if probe.factors is None:
        return answer
    dot_products = probe.weights.dots(*probe.factors(probe.weights, answer.gradient))
    return MeasuredEvaluation(*answer, probe.weights, dot_products)


def _pack_blocks(rows: DataFrame, n_classes: int, block_rows: int | None) -> DataFrame:
    if block_rows is None:
        pack = partial(kernels.pack, n_classes=n_classes)
        return rows.select("part", "label", "cells").mapInArrow(
            pack, kernels.BLOCK_SCHEMA
        )
    # Safe to broadcast: one row per feature matrix.
    counts_df = rows.groupBy("part").agg(
        expr(f"greatest(count(*) DIV {block_rows}, 1) AS n_blocks")
    )
    bucketed_df = rows.join(F.broadcast(counts_df), "part").selectExpr(
        "part", "doc_id", "label", "cells", "pmod(xxhash64(doc_id), n_blocks) AS block"
    )
    return bucketed_df.groupBy("part", "block").applyInArrow(
        lambda block: kernels.pack_sorted_block(block, n_classes), kernels.BLOCK_SCHEMA
    )
