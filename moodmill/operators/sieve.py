"""Prefilter that drops rare n-grams before the shuffle and always retains frequent ones.

Most distinct bigrams occur once or twice, and an exact count shuffles a row for each. Instead, a
first pass adds their occurrences to hashed counters, which take three bytes each to shuffle (Park,
Chen and Yu, 1995; a single-row count-min sketch). A counter never underestimates, so n-grams whose
counter is below the threshold can be dropped. Tasks receive a bitmap with one bit per counter.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from moodmill.frames import estimate_size_bytes
from moodmill.functions.portions import iter_bag_chunks, iter_term_chunks
from moodmill.session import MAX_BROADCAST_BYTES

# Counters are aggregated in slices, sized so that an index within a slice fits in two bytes.
_SLICE_SIZE = 1 << 16
_COUNTER_DTYPE = np.dtype([("place", np.uint16), ("n", np.uint8)])
_MAX_COUNT = np.iinfo(np.uint8).max
# Number of n-grams a task buffers before flushing their partial counts.
_BUFFERED_GRAMS = 1 << 19
# Above this many input bytes per counter, nearly all counters reach any typical threshold.
_MAX_BYTES_PER_COUNTER = 256


def drop_rare_grams(
    docs: DataFrame, orders: Sequence[int], min_freq: int, n_counters: int | None = None
) -> DataFrame:
    """Drop rare n-grams of the given `orders` from each ``bag``. Eagerly scans `docs` once.

    An n-gram is kept in all documents or in none, and ordering is preserved. N-grams with at least
    `min_freq` occurrences are always kept; a larger `n_counters` gives fewer false positives. The
    default is one counter per input byte, capped by the broadcast limit; input large enough to
    saturate those counters is returned unchanged.
    """
    spark = docs.sparkSession
    n_bytes = estimate_size_bytes(docs)
    n_slices = min(
        -(-(n_counters or n_bytes) // _SLICE_SIZE),
        8 * MAX_BROADCAST_BYTES.of(spark) // _SLICE_SIZE,
    )
    would_saturate = (
        n_counters is None and n_bytes > _MAX_BYTES_PER_COUNTER * n_slices * _SLICE_SIZE
    )
    if min_freq <= 1 or not orders or not n_slices or would_saturate:
        return docs
    field_names = [f"order_{order}" for order in orders]
    size = n_slices * _SLICE_SIZE
    bitmap = spark.sparkContext.broadcast(
        _build_threshold_bitmap(docs, field_names, size, min(min_freq, _MAX_COUNT))
    )

    @arrow_udf(docs.schema["bag"].dataType)
    def filter_bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in iter_bag_chunks(batches):
            fields = {field.name: bags.field(field.name) for field in bags.type}
            fields |= {
                name: _filter_by_bitmap(fields[name], bitmap.value, size)
                for name in field_names
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return docs.withColumn("bag", filter_bags("bag"))


def _build_threshold_bitmap(
    docs: DataFrame, field_names: list[str], size: int, threshold: int
) -> np.ndarray:
    """Return a packed bitmap marking which of the `size` counters reach the threshold."""

    def build_slice_bitmap(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLICE_SIZE)
        for batch in batches:
            partial_counts = np.frombuffer(
                b"".join(batch["tallies"].to_pylist()), _COUNTER_DTYPE
            )
            counts += np.bincount(
                partial_counts["place"], partial_counts["n"], _SLICE_SIZE
            )
        slice_bitmap = np.packbits(counts >= threshold, bitorder="little").tobytes()
        yield pa.record_batch({"slice": [key[0].as_py()], "bits": [slice_bitmap]})

    grams = docs.select(*(f"bag.{name}" for name in field_names))
    counts_df = grams.mapInArrow(
        partial(_count_hashed_grams, size=size), "slice bigint, tallies binary"
    )
    slices = (
        counts_df.groupBy("slice")
        .applyInArrow(build_slice_bitmap, "slice bigint, bits binary")
        .toArrow()
    )
    bitmap = np.zeros((size // _SLICE_SIZE, _SLICE_SIZE // 8), np.uint8)
    for slice_id, slice_bitmap in zip(
        slices["slice"].to_pylist(), slices["bits"], strict=True
    ):
        bitmap[slice_id] = np.frombuffer(slice_bitmap.as_buffer(), np.uint8)
    return bitmap.ravel()


def _count_hashed_grams(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    counter_ids, counts = [], []
    for gram_lists in iter_term_chunks(
        column for batch in batches for column in batch.columns
    ):
        grams = gram_lists.flatten()
        counter_ids.append(_hash_to_counters(grams, size))
        counts.append(grams.field("n").to_numpy().copy())
        if sum(map(len, counts)) >= _BUFFERED_GRAMS:
            yield _group_by_slice(np.concatenate(counter_ids), np.concatenate(counts))
            counter_ids, counts = [], []
    if any(map(len, counts)):
        yield _group_by_slice(np.concatenate(counter_ids), np.concatenate(counts))


def _group_by_slice(counter_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    unique_ids, inverse = np.unique(counter_ids, return_inverse=True)
    partial_counts = np.empty(len(unique_ids), _COUNTER_DTYPE)
    partial_counts["place"], partial_counts["n"] = (
        unique_ids % _SLICE_SIZE,
        np.bincount(inverse, counts).clip(max=_MAX_COUNT),
    )
    slice_ids, starts = np.unique(unique_ids // _SLICE_SIZE, return_index=True)
    payloads = [chunk.tobytes() for chunk in np.split(partial_counts, starts[1:])]
    return pa.record_batch({"slice": slice_ids, "tallies": payloads})


def _filter_by_bitmap(
    gram_lists: pa.ListArray, bitmap: np.ndarray, size: int
) -> pa.ListArray:
    grams = gram_lists.flatten()
    counter_ids = _hash_to_counters(grams, size)
    keep_mask = (bitmap[counter_ids // 8] >> (counter_ids % 8) & 1).astype(bool)
    doc_indices = gram_lists.value_parent_indices().to_numpy()[keep_mask]
    offsets = np.searchsorted(doc_indices, np.arange(len(gram_lists) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, grams.filter(keep_mask))


def _hash_to_counters(grams: pa.StructArray, size: int) -> np.ndarray:
    encoded = grams.field("term").dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return (hashes % np.uint64(size)).astype(np.int64)[encoded.indices.to_numpy()]
