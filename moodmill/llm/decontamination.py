"""Detect benchmark contamination in training documents by word n-gram overlap."""

import math
from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from moodmill.frames import union_all
from moodmill.llm.arrays import (
    sizes_to_offsets,
    build_byte_class_table,
    list_array,
    concat_ranges,
    split_words,
)
from moodmill.llm.batches import map_texts
from moodmill.llm.frames import join_lookup, pack_columns, unpack_columns
from moodmill.llm.wu_manber import WuManber
from moodmill.workspace import Scratch

# After lowercasing A-Z, every non-alphanumeric ASCII character is a word delimiter.
_BYTE_CLASSES = build_byte_class_table(
    bytes(byte for byte in range(128) if chr(byte) not in digits + ascii_lowercase),
    default=1,
)
_MATCH_RESULT_TYPE = (
    "struct<n_words:bigint, hit_words:array<int>, item_ids:array<string>>"
)


class BenchmarkIndex:
    """An index of benchmark n-grams, with one matcher per n-gram length."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), _BYTE_CLASSES, lower=True)
        self._vocabulary = words.spellings
        self._item_ids = items["item_id"].combine_chunks()
        # Each matcher is paired with an inverted index from its patterns to item indices.
        self._matchers: list[tuple[WuManber, pa.ListArray]] = []
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], ngram_counts)
            patterns, pattern_ids = _distinct_rows(
                sliding_window_view(words.codes, length)[starts]
            )
            postings = np.repeat(item_indices, ngram_counts)[
                pattern_ids.argsort()
            ].astype(np.int32)
            items_by_pattern = list_array(
                postings, sizes_to_offsets(np.bincount(pattern_ids))
            )
            self._matchers.append((WuManber(patterns), items_by_pattern))

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        words = split_words(texts, _BYTE_CLASSES, lower=True)
        vocab_ids = pc.index_in(words.spellings, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        sequence = vocab_ids.to_numpy()[words.codes]
        text_indices = words.owners()
        is_hit = np.zeros(len(sequence), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for matcher, items_by_pattern in self._matchers:
            starts, pattern_ids = matcher.find(sequence)
            within_text = (
                text_indices[starts] == text_indices[starts + matcher.length - 1]
            )
            starts = starts[within_text]
            pattern_ids = pattern_ids[within_text]
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            text_pattern_pairs = np.unique(text_indices[starts] << 32 | pattern_ids)
            items = items_by_pattern.take(text_pattern_pairs & 0xFFFFFFFF)
            matched_texts = np.repeat(
                text_pattern_pairs >> 32, items.value_lengths().to_numpy()
            )
            text_item_pairs.append(matched_texts << 32 | items.flatten().to_numpy())

        hits = np.flatnonzero(is_hit)
        unique_pairs = np.unique(np.concatenate(text_item_pairs))
        positions = (hits - words.bounds[text_indices[hits]]).astype(np.int32)
        item_offsets = (unique_pairs >> 32).searchsorted(np.arange(len(texts) + 1))
        columns = {
            "n_words": pa.array(np.diff(words.bounds)),
            "hit_words": list_array(positions, hits.searchsorted(words.bounds)),
            "item_ids": list_array(
                self._item_ids.take(unique_pairs & 0xFFFFFFFF), item_offsets
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Search the full text of `docs` (text, ...) for the items of `benchmark` (item_id, text).

    A-Z are lowercased and words are split on non-alphanumeric ASCII characters. Each item yields
    n-grams of `window` words, or a single n-gram of all its words if it is shorter. A document word
    is a hit if it falls within any matching n-gram. Adds or overwrites these columns:

    - ``n_words`` and ``hit_words``: the word count and the zero-based positions of the hits;
    - ``item_ids``: the items with a matching n-gram, as sorted strings;
    - ``contaminated``: whether there are hits and they cover at least `min_percent` of the words.

    Returns one row per input row, including duplicates. Null and empty texts in either table have
    no words. Items may share an id; an item with a null id produces hits but is not listed.

    A benchmark with up to `shard_bytes` of text is sent to every task, so documents are not
    shuffled. A larger one is matched shard by shard and the matches are joined back, with the same
    result.
    Empty `docs` return no rows, and an empty benchmark produces no hits.
    """
    annotated = _match_benchmark(docs, benchmark, window, shard_bytes)
    return unpack_columns(
        annotated,
        n_words=col("n_words"),
        hit_words=col("hit_words"),
        item_ids=sort_array(array_distinct(array_compact("item_ids"))),
        contaminated=_is_contaminated(min_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, leaving the rest unchanged."""
    annotated = _match_benchmark(docs, benchmark, window, shard_bytes)
    return unpack_columns(annotated.filter(~_is_contaminated(min_percent)))


def _is_contaminated(min_percent: float) -> Column:
    n_hits = size("hit_words").cast("bigint")
    return (n_hits > 0) & (100 * n_hits >= min_percent * col("n_words"))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return packed rows with (n_words, hit_words, item_ids). Ids are unsorted and may repeat."""
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)

    def match_shard(shard: DataFrame) -> Column:
        return map_texts(
            "text", BenchmarkIndex(shard.toArrow(), window).search, _MATCH_RESULT_TYPE
        )

    annotated = pack_columns(docs, found=match_shard(first_shard)).select(
        "row", "found.*"
    )
    if not other_shards:
        return annotated
    with Scratch(docs.sparkSession, "contamination") as scratch:
        shard_results = (
            docs.select(sha2("text", 256), match_shard(shard)) for shard in other_shards
        )
        hits = (
            df.toDF("digest", "found").filter("size(found.hit_words) > 0")
            for df in shard_results
        )
        # Duplicate texts have identical matches, so each set holds at most one entry per shard.
        by_digest = union_all(map(scratch.table, hits)).groupBy("digest")
        other_matches = scratch.result(
            by_digest.agg(collect_set("found").alias("more"))
        )
    with_digest = annotated.withColumn("digest", sha2("row.text", 256))
    return join_lookup(with_digest, other_matches, "digest").selectExpr(
        "row",
        "n_words",
        "sort_array(array_union(hit_words, ifnull(flatten(more.hit_words), array()))) AS hit_words",
        "item_ids || ifnull(flatten(more.item_ids), array()) AS item_ids",
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items and hash them into one or more shards of about `shard_bytes`."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), n_shards)
    return (items.filter(shard_id == index) for index in range(n_shards))


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and each input row's index among them."""
    row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse
