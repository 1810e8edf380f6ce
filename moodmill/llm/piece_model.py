"""Read pieces and scores from a SentencePiece model file."""

import struct
from collections import defaultdict
from io import BytesIO
from typing import NamedTuple

import numpy as np

from moodmill.llm.tokenizer_files import resolve_tokenizer_path

_DEFAULT_FILE = "piece_bpe_32k.model"
_WHITESPACE_MARKER = "▁".encode()
# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNIGRAM = 3, 1
_ADD_DUMMY_PREFIX = 3
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_FIXED_WIRE_SIZES = {1: 8, 5: 4}


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, indexed by piece id."""

    # Each piece's bytes, with the whitespace marker replaced by a space. Empty for control pieces.
    surfaces: list[bytes]
    log_scores: np.ndarray
    # Ids of the pieces that can match text, and the fallback piece id for each byte value.
    text_ids: list[int]
    byte_ids: np.ndarray
    # Whether a space is prepended to each text.
    adds_space: bool


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a model with byte fallback, defaulting to the one in TOKENIZER_DIR.

    A unigram model's scores are log probabilities. Other model types only rank their pieces, so
    their log probabilities are derived from those ranks using Zipf's law.
    """
    model = _fields(resolve_tokenizer_path(path, _DEFAULT_FILE).read_bytes())
    surfaces = []
    scores = []
    text_ids = []
    byte_ids = {}
    for piece_id, piece in enumerate(map(_fields, model[_PIECES])):
        text = _last_field_value(piece, _TEXT, b"")
        kind = _last_field_value(piece, _KIND, _NORMAL)
        scores += struct.unpack("<f", _last_field_value(piece, _SCORE, bytes(4)))
        if kind == _BYTE:
            surfaces.append(bytes([int(text[1:-1], 16)]))
            byte_ids[surfaces[-1]] = piece_id
        elif kind in (_NORMAL, _USER_DEFINED):
            surfaces.append(text.replace(_WHITESPACE_MARKER, b" "))
            text_ids.append(piece_id)
        else:
            surfaces.append(b"")
    if len(byte_ids) < 256:
        raise ValueError(
            "The model has no byte fallback, so it cannot encode every text."
        )

    log_scores = np.array(scores)
    if (
        _last_field_value(
            _fields(_last_field_value(model, _TRAINER, b"")), _MODEL_TYPE, _UNIGRAM
        )
        != _UNIGRAM
    ):
        zipf_weights = 1 / np.arange(1, len(text_ids) + 1)
        log_scores[text_ids] = np.log(zipf_weights / zipf_weights.sum())
    adds_space = _last_field_value(
        _fields(_last_field_value(model, _NORMALIZER, b"")), _ADD_DUMMY_PREFIX, True
    )
    ids_by_byte = np.array(
        [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
    )
    return PieceModel(surfaces, log_scores, text_ids, ids_by_byte, bool(adds_space))


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into a mapping from field number to values."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type:
            fields[field_number].append(
                stream.read(_FIXED_WIRE_SIZES.get(wire_type) or _read_varint(stream))
            )
        else:
            fields[field_number].append(_read_varint(stream))
    return fields


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _last_field_value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default
