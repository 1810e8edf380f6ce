"""Convert documents to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from moodmill.llm.arrays import (
    sizes_to_offsets,
    build_byte_class_table,
    list_array,
    iter_chunk_slices,
    split_words,
)
from moodmill.llm.frames import document_key

_BYTE_CLASSES = build_byte_class_table(b" \t\n\v\f\r", default=1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_SCHEMA = "size bigint, digest binary, shingles array<bigint>"


def shingle_documents(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return (doc, size, digest, shingles) for each row. Equal shingle sets have equal digests.

    ``shingles`` holds only the hashes in the lowest `sample_fraction` of the hash range. Sampling
    is therefore consistent: a shingle is kept in every document that contains it, or in none.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
    keyed = docs.select(document_key().alias("doc"), "text")
    schema = StructType([keyed.schema["doc"], *StructType.fromDDL(_SHINGLE_SET_SCHEMA)])

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hash_sets = list(shingle_sets(batch["text"], width))
        sampled = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in hash_sets
        ]
        columns = [
            batch["doc"],
            pa.array(map(len, hash_sets), pa.int64()),
            pa.array(map(xxh3_128_digest, hash_sets), pa.binary()),
            list_array(
                np.concatenate(sampled), sizes_to_offsets(list(map(len, sampled)))
            ),
        ]
        return pa.record_batch(columns, schema.names)

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            shingle_batch(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    return keyed.mapInArrow(shingle_partition, schema)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    A text with at least one but fewer than `width` words has a single shingle.
    """
    words = split_words(texts, _BYTE_CLASSES, lower=True)
    # Zero-pad each text so that shingles never span two texts and a short text fills one shingle.
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners()] = words.hashes()
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ padded[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    for start, n_words in zip(
        starts.tolist(), np.diff(words.bounds).tolist(), strict=True
    ):
        n_shingles = max(n_words - padding, min(n_words, 1))
        hashes = np.sort(shingles[start : start + n_shingles].view(np.int64))
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
