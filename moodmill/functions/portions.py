"""Split Arrow batches, which Spark sizes by row count, into chunks bounded by content size.

Text processing uses many times the input size in memory. Rows are never split: a row that crosses
the limit ends its chunk.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 20
_CHUNK_TERMS = 1 << 17


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from _cut(texts, pc.binary_length(texts), _CHUNK_BYTES)


def iter_term_chunks(batches: Iterable[pa.ListArray]) -> Iterator[pa.ListArray]:
    for docs in batches:
        yield from _cut(docs, docs.value_lengths(), _CHUNK_TERMS)


def iter_bag_chunks(batches: Iterable[pa.StructArray]) -> Iterator[pa.StructArray]:
    for bags in batches:
        yield from _cut(bags, bags.field("n_terms"), _CHUNK_TERMS)


def _cut(batch: pa.Array, row_sizes: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    sizes = row_sizes.fill_null(0).to_numpy()
    _, starts = np.unique(
        (sizes.cumsum(dtype=np.int64) - sizes) // chunk_size, return_index=True
    )
    return (
        batch[start:stop] for start, stop in pairwise([*starts.tolist(), len(batch)])
    )
