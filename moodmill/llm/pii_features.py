"""Tokenization, candidate span generation and span-level feature hashing for PII detection."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from moodmill.llm.arrays import bytes_to_binary_array
from moodmill.llm.pii_patterns import luhn_sum

MAX_SPAN_TOKENS = 16

_HEX_GROUP = "[0-9a-f]{1,4}"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STARTS_PER_CHUNK = 8192
# Window widths for feature extraction. Each start uses the narrowest one that fits its spans.
_WIDTHS = (1, 2, 4, 8, MAX_SPAN_TOKENS)
# Symbols spelled out as words.
_SPELT_SYMBOLS = ("at", "dot")
# Token classes for words and symbols. All unlisted symbols share one additional class.
_TOKEN_CLASSES = (
    *("number", "lower", "title", "upper", "mixed", "code", "long code"),
    *(*_SPELT_SYMBOLS, *"\n@.,:-+()[]_/"),
)
_TOKEN_FEATURES = (
    *("word", "shape", "outline", "class_bit", "is_word", "is_anchor"),
    *("n_digits", "luhn", "luhn_shifted", "is_large"),
)


class CandidateSpans(NamedTuple):
    """Token spans sorted by start index, with one row of hashed features per span."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class TokenClassPatterns(NamedTuple):
    """Hashes of token class sequences (`whole`) and of all their proper prefixes (`begun`)."""

    whole: np.ndarray
    begun: np.ndarray


class Tokens:
    """Lines tokenized into alphanumeric runs and single symbols, with newlines around each line."""

    def __init__(self, lines: Sequence[str]):
        starts, ends, tokens = _cut("\n".join(["", *lines, ""]))
        self._codes = tokens.indices.to_numpy()
        self._traits = dict(
            zip(_TOKEN_FEATURES, _token_feature_matrix(tokens.dictionary), strict=True)
        )
        self._is_break = self._codes == self._codes[0]
        self._is_spaced = np.append(False, starts[1:] > ends[:-1]).astype(np.uint64)
        self._anchors_before = np.append(
            0, self._trait("is_anchor", slice(None)).cumsum(dtype=int)
        )
        # Each token's context cue is the nearest preceding word or line break.
        is_cue = self._is_break | (self._trait("is_word", slice(None)) > 0)
        self._cue = np.append(
            0, np.maximum.accumulate(np.arange(len(starts)) * is_cue)[:-1]
        )

        self.breaks = np.flatnonzero(self._is_break)
        self._cue[self.breaks] = self.breaks
        self.line = self._is_break.cumsum() - 1
        # Start and end offsets of each token within its line, in code points.
        self.start, self.end = (
            offsets - ends[self.breaks][self.line] for offsets in (starts, ends)
        )

    def located(self, line: int, start: int, end: int) -> range | None:
        """Map offsets in a line to a token range, or None if not token-aligned or too long."""
        line_tokens = np.arange(self.breaks[line] + 1, self.breaks[line + 1])
        first = line_tokens[self.start[line_tokens] == start]
        last = line_tokens[self.end[line_tokens] == end]
        is_valid = (
            len(first) and len(last) and 0 <= last[0] - first[0] < MAX_SPAN_TOKENS
        )
        return range(first[0], last[0] + 1) if is_valid else None

    def forms(self, spans: Sequence[range]) -> TokenClassPatterns:
        """Return the token class patterns of the spans that have no anchor (a digit or "@")."""
        unanchored = (
            span for span in spans if not self._is_anchored(span.start, span.stop)
        )
        prefix_hashes = [
            self._in_sequence("class_bit", np.array([span]))[0] for span in unanchored
        ]
        full_hashes = np.array([h[-1] for h in prefix_hashes], np.uint64)
        return TokenClassPatterns(
            np.unique(full_hashes),
            np.unique(np.hstack([full_hashes[:0], *(h[:-1] for h in prefix_hashes)])),
        )

    def candidates(self, patterns: TokenClassPatterns) -> Iterator[CandidateSpans]:
        """Yield, in chunks, all spans that contain an anchor or match one of `patterns`.

        Spans stay within one line and have at most `MAX_SPAN_TOKENS` tokens.
        """
        for offset in range(0, len(self.line), _STARTS_PER_CHUNK):
            starts = offset + np.flatnonzero(
                ~self._is_break[offset : offset + _STARTS_PER_CHUNK]
            )
            valid = self._valid_lengths(starts, patterns)
            max_lengths = np.where(
                valid.any(axis=1), MAX_SPAN_TOKENS - valid[:, ::-1].argmax(axis=1), 0
            )
            buckets = (
                ((width // 2 < max_lengths) & (max_lengths <= width), width)
                for width in _WIDTHS
            )
            parts = [
                self._from(starts[mask], valid[mask, :width]) for mask, width in buckets
            ]
            spans = CandidateSpans(*map(np.concatenate, zip(*parts, strict=True)))
            order = spans.starts.argsort(kind="stable")
            yield CandidateSpans(*(column[order] for column in spans))

    def _valid_lengths(
        self, starts: np.ndarray, patterns: TokenClassPatterns
    ) -> np.ndarray:
        """Return a candidate mask with a row per start and a column per span length (1, 2, ...)."""
        valid = np.zeros((len(starts), MAX_SPAN_TOKENS), bool)
        positions = np.arange(MAX_SPAN_TOKENS)
        limits = np.minimum(
            starts + MAX_SPAN_TOKENS, self.breaks[self.line[starts] + 1]
        )
        anchored = np.flatnonzero(self._is_anchored(starts, limits))
        ends = starts[anchored, None] + positions + 1
        limit = limits[anchored, None]
        valid[anchored] = (ends <= limit) & self._is_anchored(
            starts[anchored, None], ends.clip(max=limit)
        )

        rows = np.arange(len(starts))
        hashes = np.zeros(len(starts), np.uint64)
        for position in positions:
            hashes = hashes + self._step("class_bit", starts[rows] + position, position)
            valid[rows[np.isin(hashes, patterns.whole)], position] = True
            can_extend = np.isin(hashes, patterns.begun) & (
                starts[rows] + position + 1 < limits[rows]
            )
            rows = rows[can_extend]
            hashes = hashes[can_extend]
            if not len(rows):
                break
        return valid

    def _from(self, starts: np.ndarray, valid: np.ndarray) -> CandidateSpans:
        window = np.minimum(
            starts[:, None] + np.arange(valid.shape[1]), len(self.line) - 1
        )
        rows, last_offsets = np.nonzero(valid)
        first = starts[rows]
        last = starts[rows] + last_offsets
        get_feature = self._trait

        cumulative_digits = get_feature("n_digits", window).cumsum(axis=1)
        is_odd = cumulative_digits % 2 == 1
        # A token's Luhn checksum term depends on whether an odd number of digits follows it.
        luhn_terms = get_feature("luhn", window), get_feature("luhn_shifted", window)
        odd_sums, even_sums = (
            np.where(is_odd, *luhn_terms[::step]).cumsum(axis=1) for step in (1, -1)
        )
        n_digits = np.minimum(cumulative_digits[valid], 20)
        passes_luhn = (np.where(is_odd, odd_sums, even_sums)[valid] % 10 == 0) & (
            n_digits >= 13
        )
        classes = np.bitwise_or.accumulate(get_feature("class_bit", window), axis=1)[
            valid
        ]
        has_large_number = np.maximum.accumulate(
            get_feature("is_large", window), axis=1
        )[valid]
        shape, coarse_shape = (
            self._in_sequence(name, window)[valid] for name in ("shape", "outline")
        )
        cue_indices = self._cue[first]
        cue = get_feature("word", cue_indices)
        prev_cue = get_feature("word", self._cue[cue_indices])
        first_class = get_feature("class_bit", first)
        last_class = get_feature("class_bit", last)
        prev_class = get_feature("class_bit", first - 1)
        next_class = get_feature("class_bit", last + 1)
        feature_crosses = (
            [np.zeros(len(first), np.uint64)],
            [shape, passes_luhn],
            [coarse_shape, has_large_number, passes_luhn],
            [classes, n_digits, passes_luhn],
            [classes, last_offsets],
            [
                classes,
                n_digits > 0,
                np.where(n_digits > 0, get_feature("word", last), last_class),
            ],
            [first_class, prev_class, self._is_spaced[first]],
            [last_class, next_class, self._is_spaced[last + 1]],
            [first_class, cue],
            [coarse_shape, cue],
            [prev_class, cue],
            [first_class, cue, prev_cue],
        )
        features = [
            _combine_hashes(*parts, index)
            for index, parts in enumerate(feature_crosses)
        ]
        return CandidateSpans(first, last_offsets + 1, np.stack(features, axis=1))

    def _trait(self, name: str, indices: np.ndarray | slice) -> np.ndarray:
        return self._traits[name][self._codes[indices]]

    def _is_anchored(
        self, start: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray:
        return self._anchors_before[end] > self._anchors_before[start]

    def _in_sequence(self, name: str, window: np.ndarray) -> np.ndarray:
        """Compute prefix hashes of a token feature and the spacing along each row of `window`."""
        return self._step(name, window, np.arange(window.shape[1])).cumsum(axis=1)

    def _step(
        self, name: str, indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return _combine_hashes(
            self._trait(name, indices),
            self._is_spaced[indices] * (positions > 0),
            positions,
        )


def _cut(text: str) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Tokenize `text` into (starts, ends, tokens). It must begin and end with a newline."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    data = text.encode()
    alphabet = np.flatnonzero(np.bincount(code_points))
    is_alnum, is_blank = np.zeros((2, alphabet[-1] + 1), bool)
    is_alnum[alphabet] = [chr(code).isalnum() for code in alphabet]
    is_blank[alphabet] = [
        chr(code).isspace() and chr(code) != "\n" for code in alphabet
    ]

    in_run = is_alnum[code_points]
    bounds = np.flatnonzero(np.r_[True, ~(in_run[1:] & in_run[:-1]), True])
    is_token = ~is_blank[code_points[bounds[:-1]]]
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    tokens = (
        bytes_to_binary_array(data, byte_offsets[bounds])
        .filter(is_token)
        .view(pa.large_string())
    )
    return bounds[:-1][is_token], bounds[1:][is_token], tokens.dictionary_encode()


def _combine_hashes(acc: np.ndarray, *values: np.ndarray | int) -> np.ndarray:
    for value in values:
        acc = acc * _HASH_MULTIPLIER + np.asarray(value, np.uint64)
    acc = acc * _HASH_MULTIPLIER
    return (acc ^ acc >> np.uint64(29)) * _HASH_MULTIPLIER


def _token_feature_matrix(tokens: pa.Array) -> np.ndarray:
    """Build a matrix with a row per feature and a column per token.

    Most tokens are plain words, which are processed in bulk: apart from the word hash, their
    features depend only on case.
    """
    features = np.empty((len(_TOKEN_FEATURES), len(tokens)), np.uint64)
    is_special = pc.match_substring_regex(
        tokens, f"^({_HEX_GROUP}|{'|'.join(_SPELT_SYMBOLS)})$"
    )
    is_word = pc.and_not(pc.utf8_is_alpha(tokens), is_special)
    is_pending = np.ones(len(tokens), bool)
    for example, has_case in (("word", pc.utf8_is_lower), ("Word", pc.utf8_is_title)):
        mask = pc.and_(is_word, has_case(tokens)).to_numpy(zero_copy_only=False)
        words = pc.utf8_lower(tokens.filter(mask)).view(pa.large_binary())
        features[:, mask], is_pending[mask] = (
            np.array(_extract_token_features(example))[:, None],
            False,
        )
        features[0, mask] = list(
            map(xxh32_intdigest, words.to_numpy(zero_copy_only=False))
        )
    features[:, is_pending] = np.array(
        list(map(_extract_token_features, tokens.filter(is_pending).to_pylist()))
    ).T
    return features


def _extract_token_features(token: str) -> tuple[int, ...]:
    kind = _classify_token(token)
    number = token if kind == "number" else ""
    # The coarse shape (the "outline" feature) treats all short groups of hex digits as equal.
    shape = f"{kind}{len(number)}"
    coarse_shape = "group" if re.fullmatch(_HEX_GROUP, token) else kind
    string_features = (token.lower() if token.isalpha() else shape, shape, coarse_shape)
    return (
        *(xxh32_intdigest(feature.encode()) for feature in string_features),
        1
        << (
            _TOKEN_CLASSES.index(kind)
            if kind in _TOKEN_CLASSES
            else len(_TOKEN_CLASSES)
        ),
        token.isalpha(),
        kind in ("number", "code", "long code", "@"),
        len(number),
        luhn_sum(number),
        luhn_sum(f"{number}0"),
        (len(number), number) > (3, "255"),
    )


def _classify_token(token: str) -> str:
    if not token.isalnum() or token in _SPELT_SYMBOLS:
        return token
    if token.isascii() and token.isdigit():
        return "number"
    if not token.isalpha():
        return "long code" if len(token) >= 16 else "code"
    if token.istitle():
        return "title"
    return "lower" if token.islower() else "upper" if token.isupper() else "mixed"
