"""Word hashes (``marks``) that give a lower bound on the edit distance between two lines.

Lines that share a long passage have nearly equal signatures, however much they differ elsewhere.
Word hashes filter out these candidates before they are paired, and never reject similar lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from moodmill.llm.frames import let

# Up to this many repeats of a word are hashed as distinct words.
_MAX_REPEATS = 15
# Hashes are shuffled to each of a line's buckets, so longer lines get none and use the exact check.
_MAX_WORDS = 1024


def word_hashes(words: Column) -> Column:
    """Return distinct int hashes: one per word and one per repeat, up to `_MAX_REPEATS`."""

    def hash_occurrences(hashes: Column) -> Column:
        def hash_occurrence(word_hash: Column, index: Column) -> Column:
            start = greatest(index - _MAX_REPEATS, lit(0))
            first_pos = start + array_position(
                F.slice(hashes, start + 1, _MAX_REPEATS + 1), word_hash
            )
            is_repeat = get(hashes, index - 1) == word_hash
            return when(is_repeat, F.hash(word_hash, index - first_pos)).otherwise(
                word_hash
            )

        return array_distinct(transform(hashes, hash_occurrence))

    hashes = sort_array(transform(words, lambda word: F.hash(word)))
    return let(hashes, lambda arr: when(size(arr) <= _MAX_WORDS, hash_occurrences(arr)))


def edit_distance_lower_bound() -> Column:
    """Compute the bound from ``marks``, ``n_words``, ``other_marks`` and ``other_n_words``.

    A hash found in only one line is a word that must be substituted or deleted. If that line is
    the shorter one, the length difference must also be inserted.
    """
    left_cost = "array_size(marks) + greatest(other_n_words - n_words, 0)"
    right_cost = "array_size(other_marks) + greatest(n_words - other_n_words, 0)"
    n_common = "array_size(array_intersect(marks, other_marks))"
    return expr(f"ifnull(greatest({left_cost}, {right_cost}) - {n_common}, 0)")
