"""Column expressions for text normalisation, tokenisation and stemming."""

import string
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
)
from pyspark.sql.types import ArrayType, StringType

from moodmill.functions.porter import stem
from moodmill.functions.portions import iter_text_chunks

# Translation table for the letters whose lowercase form is in a-z. Unlike lower(), it does not
# depend on the JVM's locale.
_CAPITALS = (
    string.ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWER_CASE = string.ascii_lowercase + "ik"
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Matches any other character except whitespace. The cheap first character class rules out most
# of the input, which makes this several times faster than a single negated class.
_UNWANTED = rf"[^a-z ](?<![{_CAPITALS}{_WHITE_SPACE}])"
_STEMS_CACHED_PER_TASK = 1 << 17


def normalize(text: Column | str) -> Column:
    """Lowercase the text and remove all characters except a-z and whitespace. Null becomes ''."""
    return translate(_letters_and_spaces(text), _CAPITALS, _LOWER_CASE)


def tokens(text: Column | str) -> Column:
    """Normalise the text and return its tokens in order."""
    return regexp_extract_all(normalize(text), lit("[a-z]+"), 0)


def sentences(text: Column | str) -> Column:
    """Split the text on whitespace that follows '.', '!' or '?'. Null input returns null."""
    return split(text, f"(?<=[.!?])[{_WHITE_SPACE}]++")


def is_one_of(word: Column, words: Collection[str]) -> Column:
    """Check whether `word` is in a fixed set. Spark converts the list to a hash set."""
    return word.isin(sorted(words))


def drop_words(words: Column | str, excluded_words: Collection[str]) -> Column:
    """Remove `excluded_words` from an array of words, preserving order and duplicates."""
    return F.filter(words, lambda word: ~is_one_of(word, excluded_words))


def contains_any_word(text: Column | str, words: Collection[str]) -> Column:
    """Check whether any of the given a-z words is a token of the text."""
    return normalize(text).rlike(f"(?<![a-z])(?:{'|'.join(words)})(?![a-z])")


def stem_word(word: Column | str) -> Column:
    """Return the Porter stem of a single word. Intended for a column of distinct words."""

    @arrow_udf(StringType())
    def porter_stem(words: pa.Array) -> pa.Array:
        return _convert_each(words, stem)

    return porter_stem(word)


def stemmed_terms(text: Column | str, stop_words: frozenset[str]) -> Column:
    """Tokenise the text, remove stop words and stem the remaining tokens, preserving order.

    Spark has no stemmer, so this is the only cleaning step that runs in Python. Each text is
    passed to the UDF as a single string, and each distinct word in a chunk is processed once.
    """

    @arrow_udf(ArrayType(StringType()))
    def porter_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_STEMS_CACHED_PER_TASK)
        def to_term(word: str) -> str | None:
            return stem(word) if word and word not in stop_words else None

        for texts in iter_text_chunks(batches):
            yield _map_words(split_words(texts), to_term)

    return porter_terms(_letters_and_spaces(text))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split texts containing only letters and whitespace. Tokens may be empty."""
    # Arrow's utf8_split_whitespace reads past the end of a string with trailing whitespace, and
    # may leave that whitespace on the last word, depending on the bytes that follow.
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[^a-z ]", " ")
    return pc.split_pattern(normalized, " ")


def _letters_and_spaces(text: Column | str) -> Column:
    return regexp_replace(coalesce(text, lit("")), _UNWANTED, "")


def _map_words(
    word_lists: pa.ListArray, convert: Callable[[str], str | None]
) -> pa.ListArray:
    """Apply `convert` to every word in every list, dropping words that map to None."""
    words = word_lists.flatten().dictionary_encode()
    terms = _convert_each(words.dictionary, convert).take(words.indices)
    n_valid_before = np.append(
        0, np.cumsum(terms.is_valid().to_numpy(zero_copy_only=False))
    )
    offsets = pa.array(n_valid_before[word_lists.offsets.to_numpy()], pa.int32())
    return pa.ListArray.from_arrays(offsets, terms.drop_null())


def _convert_each(words: pa.Array, convert: Callable[[str], str | None]) -> pa.Array:
    return pa.array(
        list(map(convert, words.to_numpy(zero_copy_only=False))), pa.string()
    )
