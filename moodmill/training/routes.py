"""Loss and gradient evaluation over the training blocks for a sharded model.

Blocks are grouped into bundles of bounded size. Each bundle receives only the weights for its own
columns, in one message per shard, and returns its gradient the same way. A feature is shuffled once
per bundle, however many of its blocks use it. Bundles are hashed into regions, each with its own
shard replicas, which bounds the work per task even for hot features that appear in every bundle.

The tasks that aggregate a shard's gradient also hold the same shard of the earlier vectors, so they
compute the dot products requested by the solver locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64

from moodmill.training import kernels
from moodmill.training.kernels import LOSS, Block, LossSpec
from moodmill.training.shards import (
    INCOMING,
    PIECE_SCHEMA,
    ShardLayout,
    Shard,
    encode_runs,
    partition_by_shard,
    decode_runs,
    gather_pieces,
)
from moodmill.training.weights import (
    LossEvaluation,
    Factors,
    MeasuredEvaluation,
    TableWeights,
    compute_shard_dots,
)

_ROUTED_PIECE_SCHEMA = f"{PIECE_SCHEMA}, bundle bigint"
_IDX = np.dtype(np.int64)


def cache_partitioned(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition, sort and cache `df` so that grouping by `key_cols` needs no further shuffle."""
    return df.repartition(*key_cols).sortWithinPartitions(*key_cols).persist()


class Routes:
    """A cached routing `table` of the features each ``bundle`` of blocks needs from each shard."""

    def __init__(self, blocks_df: DataFrame, layout: ShardLayout):
        self._blocks, self._layout = blocks_df, layout

        def build_routes(bundle: pa.Table) -> pa.Table:
            idx = pc.unique(pc.list_flatten(bundle["columns"])).sort().to_numpy()
            bundle_keys = {name: bundle[name][0] for name in ("bundle", "part")}
            return pa.table(_with_labels(layout.pieces(idx, idx), **bundle_keys))

        by_bundle = blocks_df.select("columns", "bundle", "part").groupBy("bundle")
        routes_df = by_bundle.applyInArrow(
            build_routes, f"{_ROUTED_PIECE_SCHEMA}, part bigint"
        )
        part_sizes_df = routes_df.groupBy("part").agg(
            F.sum(length("records")).alias("n_bytes")
        )
        max_bytes = part_sizes_df.agg(F.max("n_bytes")).first()[0] or 0
        self._n_regions = layout.n_regions(max_bytes // _IDX.itemsize)
        if self._n_regions == 1:
            self.table = (
                partition_by_shard(routes_df, layout)
                .sortWithinPartitions("shard")
                .persist()
            )
        else:
            self.table = cache_partitioned(
                self._with_region(routes_df), "shard", "region"
            )

    def answer(self, spec: LossSpec, model: TableWeights) -> LossEvaluation:
        """Compute the loss and gradient in one pass."""
        model, formulas = self._servable(model), [
            TableWeights.incoming(model.vectors).formula
        ]
        sources_df = gather_pieces(model.sources)
        partials_df = self._partials(spec, model, sources_df)
        [gradient], [loss] = model.vectors.take_in(
            partials_df, self._n_regions, sources_df, formulas, _shard_loss
        )
        return LossEvaluation(float(loss), TableWeights.of(model.vectors, gradient))

    def measure(
        self, spec: LossSpec, model: TableWeights, factors: Factors
    ) -> MeasuredEvaluation:
        """Compute the loss, gradient and `factors` dot products, and store `model`, in one pass."""
        model, gradient = self._servable(model), TableWeights.incoming(model.vectors)
        left, right = factors(model, gradient)
        dots = compute_shard_dots(left, right)
        sources_df = gather_pieces(model.sources | dots.sources)
        dots_formula = dots.formula
        stored_vectors, totals = model.vectors.take_in(
            self._partials(spec, model, sources_df),
            self._n_regions,
            sources_df,
            [gradient.formula, model.formula],
            lambda shard: np.append(_shard_loss(shard), dots_formula(shard)),
        )
        gradient, materialized = (
            TableWeights.of(model.vectors, vector) for vector in stored_vectors
        )
        return MeasuredEvaluation(
            float(totals[0]), gradient, materialized, totals[1:].reshape(len(left), -1)
        )

    def _servable(self, model: TableWeights) -> TableWeights:
        """Materialize weights for replication across regions; one region computes them lazily."""
        return model if self._n_regions == 1 else model.settled()

    def _partials(
        self, spec: LossSpec, model: TableWeights, sources_df: DataFrame
    ) -> DataFrame:
        """Compute each bundle's partial loss and gradient as pieces tagged with its ``region``."""
        layout = self._layout

        def compute_gradient(bundle: pa.Table, weight_pieces: pa.Table) -> pa.Table:
            records = decode_runs(weight_pieces["records"], layout.record)
            order = records["idx"].argsort()
            idx = records["idx"][order]
            weights = records["weights"].take(order, axis=0)
            del records, order
            loss, gradient = 0.0, np.zeros_like(weights)
            for row in range(len(bundle)):
                loss += kernels.accumulate_gradient(
                    Block(bundle, row), idx, weights, spec, gradient
                )
            del weights
            idx, gradient = kernels.prepend_loss(loss, idx, gradient)
            pieces = layout.pieces(idx, layout.records(idx, gradient))
            return pa.table(_with_labels(pieces, bundle=bundle["bundle"][0]))

        by_bundle = self._blocks.filter(col("part") == spec.part).groupBy("bundle")
        cogrouped = by_bundle.cogroup(
            self._parcels(spec.part, model, sources_df).groupBy("bundle")
        )
        return self._with_region(
            cogrouped.applyInArrow(compute_gradient, _ROUTED_PIECE_SCHEMA)
        )

    def _parcels(
        self, part: int, model: TableWeights, sources_df: DataFrame
    ) -> DataFrame:
        """Return the weights each bundle of `part` needs from each shard, as (bundle, records)."""
        layout, formula = self._layout, model.formula

        def route_weights(routes: pa.Table, pieces: pa.Table) -> pa.Table:
            shard = Shard(layout, pieces["key"], pieces["records"])
            records = layout.records(shard.idx, formula(shard))
            requested = records.take(
                kernels.column_positions(
                    decode_runs(routes["records"], _IDX), shard.idx
                )
            )
            sizes = pc.binary_length(routes["records"]).to_numpy() // _IDX.itemsize
            return pa.table(
                {"bundle": routes["bundle"], "records": encode_runs(requested, sizes)}
            )

        if self._n_regions == 1:
            pieces_df, key_cols = sources_df, ["shard"]
        else:
            region_expr = f"explode(sequence(0L, {self._n_regions - 1})) AS region"
            pieces_df = model.stored.own_pieces.selectExpr("*", region_expr)
            key_cols = ["shard", "region"]
        grouped_routes = self.table.filter(col("part") == part).groupBy(key_cols)
        cogrouped = grouped_routes.cogroup(pieces_df.groupBy(key_cols))
        return cogrouped.applyInArrow(route_weights, "bundle bigint, records binary")

    def _with_region(self, df: DataFrame) -> DataFrame:
        return df.withColumn("region", pmod(xxhash64("bundle"), self._n_regions))


def _shard_loss(shard: Shard) -> np.ndarray:
    """Return the loss as a one-element array. Only one shard holds it; the others return 0."""
    return shard.vector(INCOMING, np.array([LOSS]))[0, :1]


def _with_labels(batch: pa.RecordBatch, **labels: pa.Scalar) -> pa.RecordBatch:
    for name, value in labels.items():
        batch = batch.append_column(name, pa.repeat(value, len(batch)))
    return batch
