"""Executor-side kernels that pack training rows into blocks and compute the loss and gradient."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from moodmill.functions.sparse import SparseRows, row_slices

# Reserved index for the bias, a constant feature with value 1 in every row.
BIAS = -1
# Reserved index for the loss, which a sharded pass returns as an extra gradient row.
LOSS = -2

BLOCK_SCHEMA = (
    "part bigint, class_sizes array<bigint>, columns array<bigint>,"
    " labels binary, lengths binary, slots binary, values binary"
)
# One slice of a flat array: the loss, then the `abridged` gradient in broadcast weight order.
PARTIAL_SCHEMA = "probe bigint, start bigint, numbers binary"
_SLICE_NUMBERS = 1 << 15

# Computes a per-column statistic from a matrix and row weights. Must be additive across blocks.
Statistic = Callable[[SparseRows, np.ndarray], np.ndarray]


class LocalEpoch(NamedTuple):
    """Settings for an SGD epoch that each block runs locally on `n_steps` shuffled mini-batches."""

    n_steps: int
    rate: float
    penalty: float
    seed: tuple[int, ...]


class LossSpec(NamedTuple):
    """Specifies what to aggregate over the `n_rows` rows of one part. See `blocks.LossRequest`."""

    part: int
    n_rows: int
    class_weights: np.ndarray
    floor: float
    statistic: Statistic | None
    sweep: LocalEpoch | None

    def abridged(self, result: np.ndarray) -> np.ndarray:
        """Drop the class columns of a result that can be reconstructed from the rest.

        A statistic is identical for all classes. Gradients and updates sum to zero across classes.
        """
        return result[:, :1] if self.statistic else result[:, 1:]

    def completed(self, compact: np.ndarray) -> np.ndarray:
        """Restore the class columns dropped by `abridged`."""
        if self.statistic:
            return compact.repeat(len(self.class_weights), axis=1)
        return np.hstack([0 - compact.sum(axis=1, keepdims=True), compact])


class Block:
    """A few thousand labelled rows, deserialized from one `BLOCK_SCHEMA` row.

    The matrix has one column per ``idx`` in `columns`.
    """

    def __init__(self, batch: pa.RecordBatch | pa.Table, row: int):
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(batch[name][row].as_buffer(), dtype)

        self.part = batch["part"][row].as_py()
        self.columns = batch["columns"][row].values.to_numpy()
        self.labels = read_array("labels", np.int32).astype(np.intp)
        lengths = read_array("lengths", np.int32)
        slots = read_array("slots", np.int32).astype(np.intp)
        self.matrix = SparseRows(
            lengths, slots, read_array("values", np.float64), len(self.columns)
        )


def pack(batches: Iterable[pa.RecordBatch], n_classes: int) -> Iterator[pa.RecordBatch]:
    """Pack each batch of (part, label, cells) rows into blocks, each containing a single part."""
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in row_slices(len(input_batch), n_classes)
    ):
        parts = batch["part"].to_numpy()
        yield from (
            _block(batch.filter(parts == part), n_classes) for part in np.unique(parts)
        )


def pack_sorted_block(rows: pa.Table, n_classes: int) -> pa.Table:
    """Pack rows from one part into a single block, sorted by ``doc_id``."""
    batch = pa.concat_batches(rows.sort_by("doc_id").to_batches())
    return pa.table(_block(batch, n_classes))


def _block(rows: pa.RecordBatch, n_classes: int) -> pa.RecordBatch:
    labels = rows["label"].to_numpy()
    lengths = rows["cells"].value_lengths().to_numpy()
    row_offsets = np.cumsum(lengths) - lengths
    cells = rows["cells"].flatten()
    idx = np.insert(cells.field("idx").to_numpy(), row_offsets, BIAS)
    values = np.insert(cells.field("val").to_numpy(), row_offsets, 1.0)
    columns, slots = np.unique(idx, return_inverse=True)
    return pa.record_batch(
        {
            "part": [rows["part"][0].as_py()],
            "class_sizes": [np.bincount(labels, minlength=n_classes)],
            "columns": [columns.astype(np.int64)],
            "labels": [labels.astype(np.int32).tobytes()],
            "lengths": [(lengths + 1).astype(np.int32).tobytes()],
            "slots": [slots.astype(np.int32).tobytes()],
            "values": [values.astype(np.float64).tobytes()],
        }
    )


def answer_from_broadcast(
    batches: Iterator[pa.RecordBatch], questions: Sequence[LossSpec], models: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield this task's partial sum for each loss spec, using broadcast (idx, values) models."""
    losses, gradient_sums = {}, {}
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block(batch, row)
            for probe, (spec, (idx, weights)) in enumerate(
                zip(questions, models.value)
            ):
                if spec.part == block.part:
                    if probe not in gradient_sums:
                        losses[probe], gradient_sums[probe] = 0.0, np.zeros_like(
                            weights
                        )
                    losses[probe] += accumulate_gradient(
                        block, idx, weights, spec, gradient_sums[probe]
                    )
    for probe, gradient_sum in gradient_sums.items():
        values = np.append(losses[probe], questions[probe].abridged(gradient_sum))
        for start in range(0, len(values), _SLICE_NUMBERS):
            yield _slice_to_batch(probe, start, values[start : start + _SLICE_NUMBERS])


def accumulate_gradient(
    block: Block,
    idx: np.ndarray,
    weights: np.ndarray,
    spec: LossSpec,
    gradient_sum: np.ndarray,
) -> float:
    """Add a block's gradient to `gradient_sum` (aligned with `idx`) and return its partial loss."""
    positions = column_positions(block.columns, idx)
    loss, gradient = answer(block, weights.take(positions, axis=0), spec)
    gradient_sum[positions] = gradient_sum.take(positions, axis=0) + gradient
    return loss


def column_positions(columns: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Return the position of each of `columns` in `idx`, which must be sorted ascending."""
    positions = np.searchsorted(idx, columns)
    if not np.array_equal(idx[positions[positions < len(idx)]], columns):
        raise ValueError("The rows hold a feature that the starting weights lack.")
    return positions


def answer(
    block: Block, weights: np.ndarray, spec: LossSpec
) -> tuple[float, np.ndarray]:
    """Compute a block's partial loss and gradient, given the weights for its columns."""
    if spec.sweep:
        return _run_local_epoch(block, weights, spec)
    if spec.statistic:
        row_weights = spec.class_weights[block.labels] / spec.n_rows
        return 0.0, np.broadcast_to(
            spec.statistic(block.matrix, row_weights).T, weights.shape
        )
    loss, gradient = _loss_and_gradient(block.matrix, block.labels, weights, spec)
    return loss / spec.n_rows, gradient / spec.n_rows


def _loss_and_gradient(
    matrix: SparseRows, labels: np.ndarray, weights: np.ndarray, spec: LossSpec
) -> tuple[float, np.ndarray]:
    """Compute the class-weighted cross-entropy summed over the rows, and its gradient.

    Softmax depends only on logit differences and each row's residuals sum to zero, so the first
    class is skipped in both the forward and backward matrix products.
    """
    row_weights = spec.class_weights[labels]
    margins = matrix.row_sums(np.ascontiguousarray(weights.T[1:] - weights.T[0]))
    logits = np.vstack([np.zeros(len(labels)), margins])
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    normalizers = exp_logits.sum(axis=0)
    one_hot = labels == np.arange(len(logits))[:, None]
    log_probabilities = (logits * one_hot).sum(axis=0) - np.log(normalizers)
    if spec.floor:
        log_probabilities = np.log(np.exp(log_probabilities) + spec.floor)
    gradient = matrix.column_sums(
        ((exp_logits / normalizers - one_hot) * row_weights)[1:]
    )
    return (
        -float(np.sum(row_weights * log_probabilities)),
        np.vstack([-gradient.sum(0), gradient]).T,
    )


def _run_local_epoch(
    block: Block, weights: np.ndarray, spec: LossSpec
) -> tuple[float, np.ndarray]:
    """Run an SGD epoch on a block and return its partial loss and weight update, excluding decay.

    Each step updates only the weights used by its mini-batch. Weight decay is applied lazily to
    the rest, so the cost scales with the batch's stored entries rather than the block's columns.
    """
    n_steps, learning_rate, penalty, seed = spec.sweep
    decay = np.where(block.columns == BIAS, 1.0, 1 - learning_rate * penalty)[:, None]
    updated = weights.copy()
    decay_steps = np.zeros(decay.shape, int)
    total_loss = 0.0
    shuffled = np.random.default_rng(seed).permutation(len(block.labels))
    for step, rows in enumerate(np.array_split(shuffled, n_steps)):
        active_cols, batch = block.matrix.excerpt(rows)
        current = updated[active_cols] * decay[active_cols] ** (
            step - decay_steps[active_cols]
        )
        loss, gradient = _loss_and_gradient(batch, block.labels[rows], current, spec)
        updated[active_cols] = current - learning_rate / max(len(rows), 1) * gradient
        decay_steps[active_cols], total_loss = step, total_loss + loss
    updated *= decay ** (n_steps - decay_steps)
    row_fraction = len(block.labels) / spec.n_rows
    return total_loss / spec.n_rows, row_fraction * (updated - weights * decay**n_steps)


def curvature_bounds(matrix: SparseRows, row_weights: np.ndarray) -> np.ndarray:
    """Return per-column upper bounds on the loss curvature, valid when all weights change at once.

    Each row's curvature, at most 1/2, is split across its entries in proportion to their magnitude.
    """
    magnitudes = matrix.mapped(np.abs)
    return magnitudes.column_sums(
        magnitudes.row_sums(np.ones((1, matrix.width))) * row_weights / 2
    )


def squares(matrix: SparseRows, row_weights: np.ndarray) -> np.ndarray:
    """Return each column's weighted sum of squares, counting duplicate rows once.

    Duplicates of a row add curvature in only one direction. Counting them all would overestimate
    the curvature of every feature in that row, and the solver would need several times more passes.
    """
    [fingerprints] = matrix.row_sums(
        np.random.default_rng(0).random((1, matrix.width))
    ).round(12)
    _, group_ids, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    return matrix.mapped(np.square).column_sums((row_weights / counts[group_ids])[None])


def prepend_loss(
    loss: float, idx: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend the loss to a gradient as an extra row with the reserved index `LOSS`."""
    return np.append(LOSS, idx), np.vstack(
        [np.full((1, gradient.shape[1]), loss), gradient]
    )


def add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the ``numbers`` arrays element-wise, grouped by ``probe`` and ``start``."""
    totals = defaultdict(float)
    for probe, start, values in read_slices(batches):
        totals[probe, start] += values
    return (_slice_to_batch(*key, values) for key, values in totals.items())


def read_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Decode `PARTIAL_SCHEMA` batches into (probe, start, numbers) tuples."""
    for batch in batches:
        for probe, start, values in zip(*batch.columns, strict=True):
            yield probe.as_py(), start.as_py(), np.frombuffer(values.as_buffer())


def _slice_to_batch(probe: int, start: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"probe": [probe], "start": [start], "numbers": [numbers.tobytes()]}
    )
