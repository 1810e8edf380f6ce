import re
from random import Random

import numpy as np
import pytest

from moodmill.llm.decontamination import drop_contaminated, find_contamination
from moodmill.llm.wu_manber import WuManber
from tests.llm.support import make_text, table, add_conflicting_columns
from tests.support import assert_rows, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
_RANDOM = Random(0)
QUESTION = make_text(_RANDOM, 30)
OTHER = make_text(_RANDOM, 13)
ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} again"),
    (3, OTHER),
    (3, OTHER),
    (4, "Short item É"),
    (None, "nameless"),
    (5, None),
    (6, " ?! "),
]
TEXTS = [
    None,
    "",
    QUESTION,
    QUESTION,
    ", ".join(QUESTION.split()[5:20]),
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:24]),
    f"{make_text(_RANDOM, 247)} {OTHER}",
    f"{make_text(_RANDOM, 248)} {OTHER}",
    "SHORT_item É, short item é and a nameless short",
    "item É",
    f"{make_text(_RANDOM, 20_000)} {OTHER}\n{OTHER}",
]


def reference_contamination(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams
        ):
            hits.update(range(start, start + n))
            item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        sorted(hits),
        sorted_ids,
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250], ids=["whole", "in shards"])
def test_contamination_matches_brute_force(spark, shard_bytes):
    docs_df = add_conflicting_columns(
        table(spark, enumerate(TEXTS)), "n_words", "found", "digest"
    )
    result_df = find_contamination(
        docs_df, table(spark, ITEMS, ITEMS_SCHEMA), shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text)) for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows(result_df.drop("text", "found", "digest"), expected)


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [(None, text) for text in TEXTS * 2]
    benchmark_df = table(spark, ITEMS, ITEMS_SCHEMA)
    clean_df = drop_contaminated(table(spark, rows), benchmark_df)
    assert_rows(
        clean_df, [row for row in rows if not reference_contamination(row[1])[-1]]
    )
    large_df = spark.range(10**12).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(
        drop_contaminated(large_df, benchmark_df)
    )


def test_handles_empty_tables(spark):
    docs_df = table(spark, enumerate(TEXTS))
    benchmark_df = table(spark, ITEMS, ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(TEXTS)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize(("length", "n_letters"), [(1, 90), (2, 9), (5, 3), (13, 2)])
def test_wu_manber_finds_all_occurrences(length, n_letters):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(n_letters, size=(40, length)), axis=0)
    text = rng.integers(n_letters, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        expected
        and sorted(np.transpose(WuManber(patterns).find(text)).tolist()) == expected
    )
