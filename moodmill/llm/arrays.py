"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Texts are worked on in portions of about this size, which bounds a task's temporary arrays.
_CHUNK_BYTES = 512 << 10


class Words(NamedTuple):
    """The words of some texts. Text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    # The distinct words, as bytes; a code is a position in this array.
    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word in turn."""
        spellings = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]

    def owners(self) -> np.ndarray:
        """The number of its text, for each word in turn."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def iter_chunk_slices(rows: pa.Array) -> Iterator[slice]:
    """Cut an array of texts or lists into runs of whole rows, of about half a megabyte each."""
    is_list = pa.types.is_list(rows.type)
    offsets = (
        4 * rows.offsets.to_numpy().astype(np.int64)
        if is_list
        else texts_to_bytes(rows)[1]
    )
    starts = np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_BYTES, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(rows)])


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets where each begins and the last ends."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of `text_bytes`, as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_byte_class_table(*classes: bytes, default: int) -> bytes:
    """A table that gives each byte the position of the class that lists it, or `default`."""
    listed = {
        byte: number for number, members in enumerate(classes) for byte in members
    }
    return bytes(listed.get(byte, default) for byte in range(256))


def split_words(texts: pa.Array, classes: bytes, *, lower: bool) -> Words:
    """Cut texts into runs of bytes of one class, and drop those of class 0. Null has no words.

    `lower` folds A-Z only.
    """
    data, offsets = texts_to_bytes(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    kinds = np.frombuffer(content.translate(classes), np.uint8)
    is_cut = np.ones(len(kinds) + 1, bool)
    is_cut[1:-1] = kinds[1:] != kinds[:-1]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    is_word = kinds[cuts[:-1]] != 0
    words = bytes_to_binary_array(content, cuts).filter(is_word).dictionary_encode()
    bounds = np.searchsorted(cuts[:-1][is_word], offsets)
    return Words(words.dictionary, words.indices.to_numpy(), bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin when laid end to end, and where the last one ends."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def union_groups(
    leaders: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge groups along links. `leaders` gives each item the smallest item of its group."""
    leaders = leaders.copy()
    while (apart := leaders[left] != leaders[right]).any():
        left = leaders[left[apart]]
        right = leaders[right[apart]]
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while ((above := leaders[leaders]) != leaders).any():
            leaders = above
    return leaders
