"""Helpers for running NumPy code over the Arrow batches of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from moodmill.llm.arrays import list_array, iter_chunk_slices

# Number of elements per slice when summing a matrix across tasks.
_SLICE_SIZE = 4096
_SLICE_SCHEMA = "start bigint, numbers array<double>"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, and each core holds several copies of it
    outside the executor's heap. A text over the limit is still sent whole, last in its batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, max_bytes)


def map_texts(text: Column | str, transform: BatchTransform, data_type: str) -> Column:
    """Apply `transform` to a column as an Arrow UDF, one chunk of whole texts at a time."""
    return map_texts_with_setup(text, lambda: transform, data_type)


def map_texts_with_setup(
    text: Column | str, setup: Callable[[], BatchTransform], data_type: str
) -> Column:
    """Like `map_texts`, but for a stateful transform that `setup` creates once per task."""

    @arrow_udf(data_type)
    def transform_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = setup()
        return (
            transform(texts[chunk])
            for texts in batches
            for chunk in iter_chunk_slices(texts)
        )

    # Stop the optimiser from evaluating the UDF twice, for a filter and again for the projection.
    return transform_chunks.asNondeterministic()(text)


def summed(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate `df` into a fixed-shape matrix, which `add_batch` updates in place for each batch.

    Partial matrices are summed on the executors, so the driver collects only one.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        starts = range(0, total.size, _SLICE_SIZE)
        return _slices_to_batches(
            (start, total.ravel()[start : start + _SLICE_SIZE]) for start in starts
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for start, values in _batches_to_slices(batches):
            totals[start] += values
        return _slices_to_batches(totals.items())

    slices = (
        df.mapInArrow(accumulate, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(merge, _SLICE_SCHEMA)
    )
    result = np.zeros(shape)
    for start, values in _batches_to_slices(slices.toArrow().to_batches()):
        result.flat[start : start + len(values)] = values
    return result


def _slices_to_batches(
    slices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for start, values in slices:
        if values.any():
            lists = list_array(values, np.array([0, len(values)]))
            yield pa.record_batch({"start": [start], "numbers": lists})


def _batches_to_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, list_scalar in zip(
            batch["start"].to_pylist(), batch["numbers"], strict=True
        ):
            yield start, list_scalar.values.to_numpy()
