"""Line similarity settings and an exact word-level edit distance check as a Spark expression."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    array_size,
    call_function,
    col,
    decode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from moodmill.llm.frames import let

# Words are encoded as code points of five hex digits: by hash in [_HASHED, _NUMBERED), or by index
# in [_NUMBERED, _END) if the hash collides with that of another word in the two lines.
_HASHED = 0x10000
_NUMBERED = 0x80000
_END = 0x100000


@dataclass(frozen=True)
class LineMatching:
    """Settings for near-duplicate line matching.

    Lines are similar if 1 - word edit distance / longer line's word count >= `min_similarity`.

    SimHash finds nearly all pairs with few edits, but misses some near the threshold. The
    `exhaustive` search finds every pair, at several times the cost. Neither produces false
    positives. `tile_lines` bounds the work per task and does not affect the result.
    """

    min_similarity: float = 0.8
    exhaustive: bool = False
    tile_lines: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The least similarity must be above 0 and at most 1.")

    @property
    def slack(self) -> Fraction:
        """The number of edits allowed per word."""
        return 1 - Fraction(str(self.min_similarity))

    def allowed_edits(self, n_words: Column | str) -> Column:
        """Return the maximum edit distance between similar lines when the longer has `n_words`."""
        word_count = (col(n_words) if isinstance(n_words, str) else n_words).cast(
            "bigint"
        )
        edits = call_function(
            "div", word_count * self.slack.numerator, lit(self.slack.denominator)
        )
        return edits.cast("int")

    def are_similar(self, left: Column, right: Column) -> Column:
        """Check whether two arrays of words meet the similarity threshold.

        Many near-duplicates pass a Hamming distance check aligned at either end. For the rest,
        edit distance is computed after stripping the common prefix and suffix.
        """

        def check_similarity(lines: Column) -> Column:
            allowed = self.allowed_edits(
                greatest(array_size(lines[0]), array_size(lines[1]))
            )
            check_reversed = partial(
                _within_hamming_distance_or, otherwise=_within_edit_distance
            )
            return _within_hamming_distance_or(lines, allowed, otherwise=check_reversed)

        return let(array(left, right), check_similarity)


def _within_hamming_distance_or(
    lines: Column, allowed: Column, otherwise: Callable[[Column, Column], Column]
) -> Column:
    """Return true if the Hamming distance is at most `allowed`, else fall back to `otherwise`.

    The fallback receives the lines reversed and without their common prefix, neither of which
    changes the edit distance.
    """

    def check_distance(word_matches: Column) -> Column:
        start = array_position(word_matches, False).cast("int")
        reversed_suffixes = transform(
            lines, lambda words: reverse(F.slice(words, start, size(words)))
        )
        is_within_limit = array_size(array_remove(word_matches, True)) <= allowed
        return is_within_limit | let(
            reversed_suffixes, lambda suffixes: otherwise(suffixes, allowed)
        )

    return let(
        zip_with(lines[0], lines[1], lambda left, right: left.eqNullSafe(right)),
        check_distance,
    )


def _within_edit_distance(lines: Column, allowed: Column) -> Column:
    """Check the word-level Levenshtein distance by encoding each word as one character."""
    distance = let(
        _spellings(lines), lambda s: call_function("levenshtein", s[0], s[1], allowed)
    )
    return distance >= 0


def _spellings(lines: Column) -> Column:
    """Encode each line as a string, mapping each distinct word to a unique character."""

    def hash_word(word: Column) -> Column:
        return _HASHED + pmod(xxhash64(word), _NUMBERED - _HASHED)

    def keep_if_any_collision(words: Column) -> Column:
        n_codes = size(array_distinct(transform(words, hash_word)))
        return when(n_codes < size(words), words).otherwise(array())

    def find_colliding_words(sorted_by_code: Column) -> Column:
        return F.filter(
            sorted_by_code,
            lambda entry, i: entry.code == get(sorted_by_code, i - 1).code,
        ).word

    def encode_line(words: Column, colliding_words: Column) -> Column:
        def encode_word(word: Column) -> Column:
            indexed_code = _NUMBERED + array_position(colliding_words, word) % (
                _END - _NUMBERED
            )
            return F.hex(
                when(array_contains(colliding_words, word), indexed_code).otherwise(
                    hash_word(word)
                )
            )

        hex_digits = array_join(array_prepend(transform(words, encode_word), ""), "000")
        return decode(unhex(hex_digits), "UTF-32")

    word_codes = transform(
        let(array_distinct(flatten(lines)), keep_if_any_collision),
        lambda word: struct(hash_word(word).alias("code"), word.alias("word")),
    )
    return let(
        let(sort_array(word_codes), find_colliding_words),
        lambda colliding_words: transform(
            lines, lambda words: encode_line(words, colliding_words)
        ),
    )
