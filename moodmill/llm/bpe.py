"""Streaming byte-level BPE: an encoder from bytes to token ids, and a decoder from ids to text.

Each task encodes or decodes its own rows, so no shuffle is needed. The encoder and decoder keep
fixed-size state regardless of text or word length.
"""

import codecs
import json
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from moodmill.llm.arrays import bytes_to_binary_array, texts_to_bytes
from moodmill.llm.batches import map_texts_with_setup
from moodmill.llm.byte_pieces import BREAK, CONTEXT_BYTES, find_piece_starts
from moodmill.llm.merges import MergeList
from moodmill.llm.tokenizer_files import resolve_tokenizer_path

# Sentinel id that an `Encoder` emits for each `BREAK`.
BREAK_ID = -1

_DEFAULT_FILE = "byte_bpe_50k.json"
# Input chunk sizes for the encoder and the decoder.
_CHUNK_BYTES, _CHUNK_IDS = 1 << 20, 1 << 16
# Limits of the encoder's LRU cache: number of pieces, and bytes per cached piece.
_CACHED_PIECES, _CACHED_BYTES = 1 << 18, 64
# Tokenizer options that would change the ids and must therefore be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Tokenizer files store these bytes as is and map the rest to characters starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BpeModel:
    merges: MergeList
    # Added tokens such as <|endoftext|>, which encode to a single id wherever they occur.
    added: dict[bytes, int]
    # Token bytes, indexed by id.
    spellings: pa.Array


def read_bpe_model(path: str | None = None) -> BpeModel:
    """Read a byte-level BPE file in `tokenizers` format, by default the one in TOKENIZER_DIR."""
    file = resolve_tokenizer_path(path, _DEFAULT_FILE)
    config = json.loads(file.read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(
            f"{file} is not a byte-level BPE tokenizer without further options."
        )
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    unicode_to_byte = dict(enumerate(remapped_bytes, start=256))

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    model = config["model"]
    vocab = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = MergeList(
        vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token for token, token_id in (*vocab.items(), *added_tokens.items())
    }
    token_bytes = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    return BpeModel(merges, added_tokens, pa.array(token_bytes, pa.large_binary()))


def encode(text: Column | str, model: BpeModel) -> Column:
    """Encode text as token ids, matching the `tokenizers` library with no special tokens added.

    An added token in the text is encoded as its id. Null returns null, empty text returns no ids,
    and invalid UTF-8 is treated as U+FFFD. Texts are never truncated. Each result depends only on
    the row's text, so duplicate rows get the same ids and an empty table stays empty.
    """
    return map_texts_with_setup(
        make_valid_utf8(text), lambda: Encoder(model).encode_all, "array<int>"
    )


def decode(ids: Column | str, model: BpeModel) -> Column:
    """Decode an array of token ids to text, including added tokens. Inverse of `encode`.

    Null returns null. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return map_texts_with_setup(ids, lambda: Decoder(model).decode_all, "string")


class Encoder:
    """Encodes UTF-8 chunks of any size, emitting each token once later input cannot change it.

    Every text must end with a `BREAK`, which also flushes the buffer.
    """

    def __init__(self, model: BpeModel):
        self._merges = model.merges
        self._marks = model.added | {BREAK: BREAK_ID}
        longest_first = sorted(self._marks, key=len, reverse=True)
        self._find_marks = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        self._margin = CONTEXT_BYTES + len(longest_first[0])
        self._remembered = lru_cache(_CACHED_PIECES)(self._packed_ids)
        # The most recently encoded bytes, and the buffered bytes not yet encoded.
        self._context, self._held = b"", b""

    @property
    def n_held(self) -> int:
        """The number of buffered bytes not yet encoded."""
        return len(self._held)

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the token ids that are now final."""
        data = self._context + self._held + chunk
        start = len(self._context)
        masked, boundaries = self._cut(data, start)
        stable_end = max(len(data) - self._margin, data.rfind(BREAK) + 1, start)
        boundaries = np.append(
            start, boundaries[(start < boundaries) & (boundaries <= stable_end)]
        )
        stable_ids, n_bytes = self._merges.stable_tokens(
            masked[boundaries[-1] : stable_end].rstrip(BREAK)
        )
        end = boundaries[-1] + n_bytes
        self._context, self._held = (
            masked[max(end - CONTEXT_BYTES, 0) : end],
            data[end:],
        )
        return np.append(
            self._ids(bytes_to_binary_array(data, boundaries)),
            np.array(stable_ids, np.int32),
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of complete texts, returning one list of ids per text."""
        data, offsets = texts_to_bytes(texts)
        stream = np.insert(data, offsets[1:], ord(BREAK))
        chunks = np.split(stream, range(_CHUNK_BYTES, len(stream), _CHUNK_BYTES))
        ids = np.concatenate([self.feed(chunk.tobytes()) for chunk in chunks])
        token_offsets = np.append(
            0, np.flatnonzero(ids == BREAK_ID) - np.arange(len(texts))
        )
        tokens = ids[ids != BREAK_ID]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), tokens, mask=texts.is_null()
        )

    def _cut(self, data: bytes, start: int) -> tuple[bytes, np.ndarray]:
        """Return `data` with added tokens masked by `BREAK`, and piece and added-token offsets."""
        masked = bytearray(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        for match in self._find_marks(data, start):
            masked[match.start() : match.end()] = BREAK * len(match[0])
            is_boundary[match.start()] = is_boundary[match.end()] = True
        is_boundary[find_piece_starts(masked)] = True
        return bytes(masked), np.flatnonzero(is_boundary)

    def _ids(self, pieces: pa.Array) -> np.ndarray:
        encoded = pieces.dictionary_encode()
        packed = [
            (
                self._remembered(piece)
                if len(piece) <= _CACHED_BYTES
                else self._packed_ids(piece)
            )
            for piece in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return texts_to_bytes(
            pa.array(packed, pa.large_binary()).take(encoded.indices)
        )[0].view(np.int32)

    def _packed_ids(self, piece: bytes) -> bytes:
        ids = (
            [self._marks[piece]] if piece in self._marks else self._merges.tokens(piece)
        )
        return array("i", ids).tobytes()


class Decoder:
    """Decodes id chunks of any size, emitting each character once its last byte arrives.

    Its only state is the one to three bytes of an incomplete UTF-8 character.
    """

    def __init__(self, model: BpeModel):
        self._spellings = model.spellings
        self._unfinished = b""

    def feed(self, ids: np.ndarray, *, final: bool = False) -> str:
        """Consume ids and return the completed characters. `final` marks the end of the text."""
        return self._advance(self._spell(ids)[0].tobytes(), final)

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a batch of complete id lists, returning one text per list."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts, fragments = [], []
        for start in range(0, len(ids) + 1, _CHUNK_IDS):
            data, offsets = self._spell(ids[start : start + _CHUNK_IDS])
            boundaries = [
                0,
                *offsets[ends[(start <= ends) & (ends < start + _CHUNK_IDS)] - start],
            ]
            for begin, end in pairwise(boundaries):
                texts.append(
                    "".join(
                        [*fragments, self._advance(data[begin:end].tobytes(), True)]
                    )
                )
                fragments = []
            fragments.append(self._advance(data[boundaries[-1] :].tobytes(), False))
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        return texts_to_bytes(self._spellings.take(pa.array(ids, mask=is_unknown)))

    def _advance(self, data: bytes, final: bool) -> str:
        buffer = self._unfinished + data
        text, n_consumed = codecs.utf_8_decode(buffer, "replace", final)
        self._unfinished = buffer[n_consumed:]
        return text


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, _MODEL_OPTIONS),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in _ADDED_TOKEN_OPTIONS
        ),
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
