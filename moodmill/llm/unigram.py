"""SentencePiece unigram encoding using Viterbi search, with lossless decoding."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from moodmill.llm.arrays import (
    sizes_to_offsets,
    bytes_to_binary_array,
    list_array,
    iter_chunk_slices,
    concat_ranges,
    texts_to_bytes,
)
from moodmill.llm.batches import map_texts
from moodmill.llm.piece_model import PieceModel
from moodmill.llm.trie import DoubleArrayTrie

_SPACE = ord(" ")
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


class UnigramTokenizer:
    """Encodes and decodes Arrow arrays of texts, vectorised over their distinct words."""

    def __init__(self, model: PieceModel):
        pieces = {model.surfaces[piece_id]: piece_id for piece_id in model.text_ids}
        self._trie = DoubleArrayTrie(pieces)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._lengths = np.array(list(map(len, model.surfaces)), np.int32)
        self._byte_ids = model.byte_ids
        self._prefix = " " * model.adds_space
        self._scores = model.log_scores.copy()
        fallback_score = self._scores[model.text_ids].min() - _FALLBACK_PENALTY
        self._scores[model.byte_ids] = np.where(
            _is_utf8_start_byte(np.arange(256)), fallback_score, 0
        )
        # Words can be encoded independently as long as no piece spans a word boundary.
        self._by_word = not any(b" " in piece.lstrip(b" ") for piece in pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_bytes(texts)
        if self._prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
            offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._by_word & (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._best_paths(*texts_to_bytes(words.dictionary)).take(
            words.indices
        )
        id_offsets = ids_by_word.offsets.take(word_offsets.searchsorted(offsets))
        return pa.ListArray.from_arrays(
            id_offsets, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._surfaces))
        data, offsets = texts_to_bytes(
            self._surfaces.take(pa.array(flat_ids, mask=is_unknown))
        )
        text_offsets = offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            content.decode(errors="replace").removeprefix(self._prefix)
            for content in bytes_to_binary_array(data, text_offsets).to_pylist()
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each word's highest-scoring pieces. Step i extends all paths from their byte i."""
        sizes = np.diff(offsets)
        pos_in_word = concat_ranges(np.zeros_like(sizes), sizes)
        starts, ids = self._lattice(data, np.repeat(sizes, sizes) - pos_in_word)
        steps = pos_in_word.astype(np.min_scalar_type(sizes.max(initial=0)))[starts]
        order = steps.argsort(kind="stable")
        starts, ids = starts[order], ids[order]

        best_scores = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for low, high in pairwise(
            np.unique(sizes_to_offsets(np.bincount(steps))).tolist()
        ):
            piece_starts = starts[low:high]
            pieces = ids[low:high]
            path_scores = self._scores[pieces] + (
                best_scores[piece_starts] if low else 0
            )
            ends = piece_starts + self._lengths[pieces]
            improved = np.flatnonzero(path_scores > best_scores[ends])
            best_scores[ends[improved]], last_piece[ends[improved]] = (
                path_scores[improved],
                pieces[improved],
            )

        is_piece_end = np.zeros(len(data) + 1, bool)
        ends = offsets[1:]
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[pos_in_word[ends] > 0]
        return list_array(last_piece[is_piece_end], is_piece_end.cumsum()[offsets])

    def _lattice(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, ids) of all matching pieces and byte fallbacks for unknown characters."""
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int32))
        starts, ids = map(
            np.concatenate,
            zip(empty, *self._trie.matches(data, max_lengths), strict=True),
        )
        char_idx = _is_utf8_start_byte(data).cumsum(dtype=np.int32)
        first_char = char_idx[starts]
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[
            first_char[first_char == char_idx[starts + self._lengths[ids] - 1]]
        ] = True
        fallback_starts = np.flatnonzero(~has_piece[char_idx])
        return np.append(starts, fallback_starts), np.append(
            ids, self._byte_ids[data[fallback_starts]]
        )


def encode(text: Column | str, tokenizer: UnigramTokenizer) -> Column:
    """Encode a whole text as the sequence of piece ids with the highest total log score.

    The text is not normalised. Out-of-vocabulary characters use byte fallback, as does a literal
    whitespace marker, which would otherwise be indistinguishable from a space. Control strings such
    as ``<s>`` are treated as ordinary text. Ties are broken in favour of the longer last piece.
    Returns null for null input and no ids for empty text. Duplicate rows get identical ids, and an
    empty table stays empty.
    """
    return map_texts(text, tokenizer.encode, "array<int>")


def decode(ids: Column | str, tokenizer: UnigramTokenizer) -> Column:
    """Decode piece ids to text, restoring spaces and removing the prefix space added by `encode`.

    Returns null for null input. Control pieces, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            tokenizer.decode(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch)
        )

    return decode_pieces(ids)


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
