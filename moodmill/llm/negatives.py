"""Hard negative mining for contrastive training. Hard negatives have a different label from the
anchor and are nearly as similar to it as its positives, but not enough to suggest mislabelling.

The search does not shuffle the candidate rows. Anchors are broadcast in blocks of bounded size,
each task keeps its top matches using `threshold_join`, and only those are shuffled. The result is
exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, ifnull, lit

from moodmill.frames import create_small_df, union_all
from moodmill.llm.arrays import sizes_to_offsets
from moodmill.llm.threshold_join import HIGHEST, LOWEST, WindowedTopK
from moodmill.operators.ranking import with_row_number, top_k
from moodmill.workspace import Scratch

_WINDOW_TYPE = (
    "struct<low: bigint, high: bigint, positive_id: bigint, positive_score: bigint>"
)
_MATCH_SCHEMA = (
    f"anchor_id bigint, window {_WINDOW_TYPE}, found_id bigint, score bigint"
)
# Larger components are treated as infinite because their squares could overflow.
_MAX_MAGNITUDE = 1e100


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Each component x is quantised to floor(`scale` * x), so scores are exact.

    A negative must score between `low_percent` and `high_percent` of its positive's score.
    `block_numbers` limits the vector components per anchor block and does not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_numbers: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.block_numbers) < 1:
            raise ValueError("The counts and the scale must be positive.")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("The percentages must ascend, from 0 to at most 100.")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets for the anchors in `embeddings` (vec_id, embedding, label).

    Rows are ranked by inner product with the anchor, with ties broken by smaller vec_id. Positives
    are the top other rows with the anchor's label. For each positive, negatives are the top rows
    with a different label within the score window set by `mining`; a positive that scores below 0
    has no negatives.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), with
    1-based ranks. Rows with a null id, label or vector, or a null or non-finite component, are
    excluded, as are pairs whose score overflows 64 bits. Vectors may differ in length and are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and vector. Other columns
    are ignored, and empty input returns no rows.
    """
    with Scratch(embeddings.sparkSession, "negatives") as scratch:
        rows = scratch.table(_prepare_embeddings(embeddings, is_anchor))
        anchors = rows.filter("is_anchor")
        search = partial(_search_top_k, rows, mining, scratch)
        unbounded = expr(
            f"array(CAST(({LOWEST}L, {HIGHEST}L, NULL, NULL) AS {_WINDOW_TYPE}))"
        )
        positives = search(anchors.withColumn("windows", unbounded), same_label=True)
        negatives = search(
            anchors.join(_windows(positives, mining), "vec_id"), same_label=False
        )
        triplets = negatives.selectExpr(
            "anchor_id",
            "window.positive_id",
            "rank",
            "found_id AS negative_id",
            "window.positive_score",
            "score AS negative_score",
        )
        return scratch.result(triplets)


def _prepare_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Drop invalid rows, deduplicate by id and add ``width``, the length padded to a power of two.

    Rows are range-partitioned and sorted by width, label and id, so each task sees few labels and a
    large label is spread across many tasks.
    """
    anchor_flag = ifnull(is_anchor, lit(False)).alias("is_anchor")
    rows = embeddings.select(
        col("vec_id").cast("bigint"), "label", "embedding", anchor_flag
    )
    is_finite = f"forall(embedding, x -> abs(x) < {_MAX_MAGNITUDE})"
    valid = rows.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    deduped = valid.groupBy("vec_id").agg(
        expr("min(struct(label, embedding, is_anchor)) AS row")
    )
    width = "shiftleft(1L, int(ceil(log2(greatest(size(row.embedding), 1) - 0.25)))) AS width"
    sort_cols = "width", "label", "vec_id"
    with_width = deduped.selectExpr("vec_id", "row.*", width)
    return with_width.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _windows(positives: DataFrame, mining: MiningConfig) -> DataFrame:
    """Return (vec_id, windows): each anchor's score ranges for negatives, one per positive."""
    low = f"ceil(CAST(score AS decimal(25)) * {mining.low_percent} / 100)"
    high = f"floor(CAST(score AS decimal(25)) * {mining.high_percent} / 100)"
    windows = f"collect_list(CAST(({low}, {high}, found_id, score) AS {_WINDOW_TYPE})) AS windows"
    return positives.groupBy(col("anchor_id").alias("vec_id")).agg(expr(windows))


def _search_top_k(
    rows: DataFrame,
    mining: MiningConfig,
    scratch: Scratch,
    anchors: DataFrame,
    *,
    same_label: bool,
) -> DataFrame:
    """Return the top rows in each of the anchors' ``windows``, as `_MATCH_SCHEMA` plus ``rank``."""
    spark = rows.sparkSession
    count = mining.n_positives if same_label else mining.n_negatives
    results = []
    for block in _blocks(anchors, mining.block_numbers):
        broadcast_block = spark.sparkContext.broadcast(block)
        scan = partial(
            _scan_partition,
            block=broadcast_block,
            count=count,
            scale=mining.scale,
            same_label=same_label,
        )
        matches = rows.drop("is_anchor").mapInArrow(scan, _MATCH_SCHEMA)
        top_matches = top_k(
            matches, ["anchor_id", "window"], [desc("score"), "found_id"], count, "rank"
        )
        try:
            results.append(scratch.table(top_matches))
        finally:
            broadcast_block.destroy()
    return union_all(
        results or [create_small_df(spark, [], f"{_MATCH_SCHEMA}, rank int")]
    )


def _blocks(anchors: DataFrame, max_components: int) -> Iterator[pa.Table]:
    """Yield same-width anchor blocks of up to `max_components` components, or one wider vector."""
    numbered = with_row_number(anchors, ["width", "label", "vec_id"], "number")
    # Safe to collect: there is only one row per power of two.
    row_ranges = (
        numbered.groupBy("width").agg(F.min("number"), F.max("number")).collect()
    )
    for width, first, last in row_ranges:
        block_size = max(max_components // width, 1)
        for start in range(first, last + 1, block_size):
            in_block = col("number").between(start, min(start + block_size - 1, last))
            yield numbered.filter(in_block).toArrow().combine_chunks()


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    count: int,
    scale: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    """Score a partition's rows against a block of anchors and yield the top matches."""
    anchors = _AnchorBlock(*block.value.to_batches(), count, scale)
    add_candidates = anchors.offer_positives if same_label else anchors.offer_negatives
    for batch in batches:
        for width in pc.unique(batch["width"]):
            add_candidates(batch.filter(pc.equal(batch["width"], width)))
    yield anchors.best()


class _AnchorBlock:
    """Per-task top-k state for an anchor block. Labels are encoded as indices into its labels."""

    def __init__(self, block: pa.RecordBatch, count: int, scale: int):
        self._scale = scale
        self._width = block["width"][0].as_py()
        self._ids = block["vec_id"].to_numpy()
        self._labels = pc.unique(block["label"])
        self._codes = self._label_codes(block)
        n_windows = block["windows"].value_lengths().to_numpy()
        self._limits = block["windows"].flatten()
        self._first_limits = sizes_to_offsets(n_windows)
        mask = np.arange(n_windows.max()) < n_windows[:, None]
        lows = np.full(mask.shape, HIGHEST)
        highs = np.full(mask.shape, LOWEST)
        lows[mask], highs[mask] = (
            self._limits.field(bound) for bound in ("low", "high")
        )
        self._windows = WindowedTopK(self._quantised(block), lows, highs, count)

    def offer_positives(self, rows: pa.RecordBatch) -> None:
        codes = self._label_codes(rows)
        for code in np.unique(codes[codes >= 0]):
            same_label_rows = rows.take(np.flatnonzero(codes == code))
            ids = same_label_rows["vec_id"].to_numpy()
            self._offer(
                np.flatnonzero(self._codes == code), same_label_rows, self._ids, ids
            )

    def offer_negatives(self, rows: pa.RecordBatch) -> None:
        self._offer(
            np.arange(len(self._ids)), rows, self._codes, self._label_codes(rows)
        )

    def best(self) -> pa.RecordBatch:
        anchors, windows, ids, scores = self._windows.best()
        limits = self._limits.take(self._first_limits[anchors] + windows)
        return pa.record_batch(
            {
                "anchor_id": self._ids[anchors],
                "window": limits,
                "found_id": ids,
                "score": scores,
            }
        )

    def _offer(
        self,
        anchor_indices: np.ndarray,
        rows: pa.RecordBatch,
        anchor_keys: np.ndarray,
        row_keys: np.ndarray,
    ) -> None:
        """Score each selected anchor against the rows whose key differs from its own."""
        if (row_keys == row_keys[0]).all():
            anchor_indices = anchor_indices[anchor_keys[anchor_indices] != row_keys[0]]
        vectors = self._quantised(rows)
        ids = rows["vec_id"].to_numpy()
        self._windows.offer(
            anchor_indices,
            vectors,
            ids,
            lambda anchor, row: anchor_keys[anchor] != row_keys[row],
        )

    def _label_codes(self, rows: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows["label"], self._labels).fill_null(-1).to_numpy()

    def _quantised(self, rows: pa.RecordBatch) -> np.ndarray:
        """Convert same-width rows to a zero-padded, quantised matrix.

        Components beyond the anchors' width are dropped because they cannot contribute to a score.
        """
        vectors = rows["embedding"]
        mask = (
            np.arange(rows["width"][0].as_py())
            < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix = np.zeros(mask.shape)
        matrix[mask] = vectors.flatten().to_numpy()
        return np.floor(self._scale * matrix[:, : self._width])
