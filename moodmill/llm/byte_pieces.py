r"""Pre-tokenization for byte-level BPE: split text into pieces whose boundaries no token crosses.

The boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but each depends only on a few surrounding characters, so streaming needs only that much context.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.arrays import bytes_to_binary_array

# Separator between texts. This byte never occurs in valid UTF-8.
BREAK = b"\xff"
# A boundary depends only on bytes within this distance.
CONTEXT_BYTES = 16

_OTHER, _LETTER, _NUMBER, _SPACE, _BREAK = range(5)
_WHITE_SPACE = r"[\x09-\x0d\x85\p{Z}]"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_piece_starts(text: bytes) -> np.ndarray:
    """Return the start offset of each piece. `text` may start or end mid-character."""
    data = np.frombuffer(text + BREAK * 3, np.uint8)
    offsets = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[offsets]
    char_classes = _char_classes_at(data, offsets)
    is_boundary = np.append(True, char_classes[1:] != char_classes[:-1])

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[lead_bytes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_boundary & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        next_bytes = lead_bytes[apostrophes[:, None] + np.arange(1, len(suffix) + 1)]
        matches = apostrophes[(next_bytes == list(suffix)).all(axis=1)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return offsets[is_boundary]


def _char_classes_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Classify the character at each offset, looking up each distinct non-ASCII one only once."""
    lead_bytes = data[offsets]
    class_table = np.append(
        _classify_chars([chr(code) for code in range(128)]), [_BREAK] * 128
    )
    char_classes = class_table.astype(np.uint8)[lead_bytes]
    is_multibyte = (lead_bytes >= 128) & (lead_bytes != ord(BREAK))
    multibyte = (
        bytes_to_binary_array(data, np.append(offsets, len(data)))
        .filter(is_multibyte)
        .dictionary_encode()
    )
    characters = [
        char.decode(errors="replace") for char in multibyte.dictionary.to_pylist()
    ]
    char_classes[is_multibyte] = _classify_chars(characters)[
        multibyte.indices.to_numpy()
    ]
    return char_classes


def _classify_chars(characters: list[str]) -> np.ndarray:
    strings = pa.array(characters, pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(strings),
        _NUMBER: pc.utf8_is_numeric(strings),
        _SPACE: pc.match_substring_regex(strings, _WHITE_SPACE),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _OTHER)
