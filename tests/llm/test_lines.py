import os
import struct
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split, transform
from xxhash import xxh64_intdigest

from moodmill.frames import create_small_df
from moodmill.llm import lines as line_steps
from moodmill.llm import simhash
from moodmill.llm.line_matching import LineMatching
from moodmill.llm.lines import deduplicate_lines, drop_repeated_lines
from moodmill.llm.queries import read_texts
from moodmill.llm.word_marks import edit_distance_lower_bound, word_hashes
from tests.llm.support import (
    replace_random_words,
    make_text,
    side_by_side,
    find_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, to_sorted_rows


def blocks_by_counting_votes(words) -> list[int | None]:
    """Compute reference SimHash blocks by a per-bit majority vote.

    Codes here are unsigned offsets from the start of the hash ring, so their sign bit is flipped.
    """
    encoded = [word.encode() for word in words]
    ring = {
        xxh64_intdigest(w, seed=42) >> 36 << 4 ^ 2**31 | min(len(w), 15)
        for w in encoded
    }
    blocks = []
    for start in (16 * (i * 2**28 // 12) for i in range(12)):
        successors = sorted(((code - start) % 2**32, code ^ 2**31) for code in ring)
        features = [code for distance, code in successors[:7] if distance < 0.6 * 2**32]
        hashes = [
            xxh64_intdigest(struct.pack("<I", code), seed=42) for code in features
        ]
        bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
        block = sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] >= len(hashes))
        is_informative = sum(code & 15 for code in features) >= 24 or len(
            features
        ) >= 0.6 * len(ring)
        blocks.append(block if is_informative else None)
    return blocks


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_deduplicate_lines(
    texts: dict[int, str], words_per_edit: int = 5
) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    words = {
        (doc_id, line_no): tokens
        for doc_id in texts
        for line_no, line in enumerate(lines[doc_id])
        if (tokens := regex.findall(r"[\p{L}\p{Nd}]+", line.lower()))
    }
    edges = (
        (a, b)
        for a, b in combinations(words, 2)
        if words_per_edit * edit_distance(words[a], words[b])
        <= max(len(words[a]), len(words[b]))
    )
    duplicates = {
        line_key
        for line_key, root in find_connected_components(words, edges).items()
        if line_key != root
    }
    rows = []
    for doc_id, doc_lines in lines.items():
        remaining = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in duplicates
        ]
        rows.append(
            (
                doc_id,
                "\n".join(remaining),
                len(doc_lines),
                len(doc_lines) - len(remaining),
            )
        )
    return rows


def make_texts() -> dict[int, str]:
    """Generate texts with exact and near-duplicate lines, an edit chain and reordered words."""
    rng = Random(0)
    base_line = make_text(rng, 40)
    words = make_text(rng, 12).split()
    chain = [make_text(rng, 40)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 1))
    lines = [
        *(replace_random_words(rng, base_line, rng.randint(1, 3)) for _ in range(70)),
        *chain,
        *(" ".join(rng.sample(words, 12)) for _ in range(15)),
        *(" ".join([*words[shift:], *words[:shift]]) for shift in range(12)),
        *(make_text(rng, rng.randint(1, 30)) for _ in range(90)),
        *(["Accept cookies", "accept  COOKIES!", "", "* * *"] * 10),
    ]
    rng.shuffle(lines)
    return {7 * i - 50: "\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)}


def make_borderline_texts() -> dict[int, str]:
    """Generate line pairs at the edit limit or one over it, with no words shared between pairs."""
    rng, texts = Random(1), {}
    for n_words, extra_edits, _ in product([*range(1, 32), 50, 100], (0, 1), range(8)):
        words = [f"t{len(texts)}w{i}" for i in range(n_words)]
        edited = list(words)
        for pos in sorted(
            rng.sample(range(n_words), n_words // 5 + extra_edits), reverse=True
        ):
            word, new_word = words[pos], f"new{words[pos]}"
            edited[pos : pos + 1] = rng.choice(
                [[], [new_word], [new_word, word], [word, new_word]]
            )
        texts[len(texts)] = "\n".join(map(" ".join, rng.sample([words, edited], 2)))
    return texts


TEXTS = make_texts()
BORDERLINE = make_borderline_texts()
SMALL_VOCABULARY_TEXTS = {
    i: " ".join(Random(i).choices("abcdef", k=1 + i % 14)) for i in range(60)
}
LONG_TEXT = " ".join(f"w{i}" for i in range(70_000))
EDGE_CASE_ROWS = [
    (None, "shared\nnameless"),
    (1, None),
    (2, ""),
    (3, "shared\n\n--\nown\nOWN\r"),
    (3, "shared\n\n--\nown\nOWN\r"),
    (4, "Shared."),
    (5, f"{LONG_TEXT}\n{LONG_TEXT}"),
]


@pytest.fixture(scope="module")
def results(spark, data_root):
    docs_df = table(spark, TEXTS.items())
    edge_case_df = table(spark, EDGE_CASE_ROWS)
    exhaustive_matching = LineMatching(exhaustive=True)
    loose_matching = LineMatching(0.5, exhaustive=True)
    corpus_df = read_texts(spark, os.path.join(data_root, "sf0.01"))
    invoices_df = spark.range(10**6, 10**6 + 20_000).selectExpr(
        "id", "'Invoice ' || id % 1000000"
    )
    return side_by_side(
        spark,
        exhaustive=lambda: deduplicate_lines(docs_df, exhaustive_matching),
        small_tiles=lambda: deduplicate_lines(
            docs_df, LineMatching(exhaustive=True, tile_lines=4)
        ),
        borderline=lambda: deduplicate_lines(
            table(spark, BORDERLINE.items()), exhaustive_matching
        ),
        loose=lambda: deduplicate_lines(
            table(spark, SMALL_VOCABULARY_TEXTS.items()), loose_matching
        ),
        simhash=lambda: deduplicate_lines(
            docs_df.union(invoices_df), LineMatching(tile_lines=4)
        ),
        corpus=lambda: deduplicate_lines(corpus_df),
        odd=lambda: deduplicate_lines(
            add_conflicting_columns(edge_case_df, "kept", "n_lines", "row")
        ),
        dropped=lambda: drop_repeated_lines(edge_case_df),
        empty=lambda: deduplicate_lines(edge_case_df.limit(0)),
    )


@pytest.mark.parametrize("run", ["exhaustive", "small_tiles"])
def test_keeps_first_line_of_each_connected_component(results, run):
    assert_rows(results[run], reference_deduplicate_lines(TEXTS))


def collect_remaining_lines(result) -> set[tuple]:
    rows = to_sorted_rows(result.select(["doc_id", "text"]))
    return {
        (doc_id, line)
        for doc_id, text in rows
        for line in (text or "").split("\n")
        if line
    }


def test_simhash_has_no_false_positives(results):
    remaining = collect_remaining_lines(results["simhash"])
    assert sum(line.startswith("Invoice") for _, line in remaining) == 20_000
    assert remaining >= collect_remaining_lines(results["exhaustive"])
    n_removed, n_expected = (
        np.sum(results[run]["n_removed"]) for run in ("simhash", "exhaustive")
    )
    assert n_removed >= 0.9 * n_expected


def test_simhash_near_duplicate_recall_is_at_least_90_percent(
    spark, data_root, results
):
    def normalize_lines(texts) -> set[tuple]:
        lines = (
            regex.findall(r"[\p{L}\p{Nd}]+", line.lower())
            for _, line in collect_remaining_lines(texts)
        )
        return set(map(tuple, filter(None, lines)))

    input_lines = normalize_lines(
        read_texts(spark, os.path.join(data_root, "sf0.01")).toArrow()
    )
    # Prefix filter: similar lines share one of their rarest words, as edits cannot remove them all.
    counts = Counter(word for line in input_lines for word in line)
    inverted_index = defaultdict(set)
    for line in input_lines:
        for word in sorted(line, key=lambda word: (counts[word], word))[
            : len(line) // 5 + 1
        ]:
            inverted_index[word].add(line)
    candidate_pairs = {
        pair
        for lines in inverted_index.values()
        for pair in combinations(sorted(lines), 2)
    }
    filtered_pairs = (
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(set(a) - set(b)) <= max(len(a), len(b))
    )
    edges = (
        (a, b)
        for a, b in filtered_pairs
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    )
    roots = find_connected_components(input_lines, edges)
    remaining = normalize_lines(results["corpus"])
    assert {roots[line] for line in remaining} == set(roots.values())
    assert (
        len(input_lines - remaining)
        >= 0.9 * (len(input_lines) - len(set(roots.values())))
        > 100
    )


def test_words_with_colliding_hashes_count_as_edits(spark):
    # 3,000 words yield several hash collisions. Align one colliding pair at each position.
    words_by_hash = {}
    for word in (f"w{i}" for i in range(3000)):
        signed_hash = np.uint64(xxh64_intdigest(word.encode(), seed=42)).view(np.int64)
        words_by_hash.setdefault(signed_hash % 0x70000, []).append(word)
    left, right = zip(
        *(words[:2] for words in words_by_hash.values() if len(words) > 1)
    )
    pairs = [(left, right), (left, left), ((*"abcd", left[0]), (*"abcd", right[0]))]
    pairs_df = create_small_df(spark, pairs, "ours array<string>, theirs array<string>")
    result_df = pairs_df.select(LineMatching().are_similar(col("ours"), col("theirs")))
    assert [row[0] for row in result_df.collect()] == [False, True, True]


@pytest.mark.parametrize("words_per_edit", [2, 5])
def test_fast_paths_match_edit_distance_on_all_short_lines(spark, words_per_edit):
    lines = [
        "".join(words)
        for length in range(1, 7)
        for words in product("ab", repeat=length)
    ]
    pairs_df = create_small_df(
        spark, combinations(lines, 2), "ours string, theirs string"
    )
    matching = LineMatching(1 - 1 / words_per_edit)
    is_similar = matching.are_similar(split("ours", ""), split("theirs", ""))
    expected = [
        (a, b, words_per_edit * edit_distance(a, b) <= max(len(a), len(b)))
        for a, b in combinations(lines, 2)
    ]
    assert_rows(pairs_df.withColumn("similar", is_similar), expected)


def test_finds_all_pairs_within_threshold_at_any_length(results):
    expected = [
        reference_deduplicate_lines({i: text})[0] for i, text in BORDERLINE.items()
    ]
    assert {row[-1] for row in expected} == {0, 1}
    assert_rows(results["borderline"], expected)


def test_lower_threshold_allows_more_edits(results):
    assert_rows(
        results["loose"],
        reference_deduplicate_lines(SMALL_VOCABULARY_TEXTS, words_per_edit=2),
    )


def test_handles_nulls_duplicates_long_lines_and_conflicting_columns(results):
    assert results["odd"].column_names == [
        "doc_id",
        "text",
        "kept",
        "n_lines",
        "row",
        "n_removed",
    ]
    expected = [
        (None, "nameless", 2, 1),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "shared\n\n--\nown", 5, 1),
        (4, "", 1, 1),
        (5, LONG_TEXT, 2, 1),
    ]
    assert_rows(results["odd"].drop(["kept", "row"]), expected)
    assert_rows(results["dropped"], [row[:2] for row in expected if row[0] != 4])
    assert results["empty"].num_rows == 0


def test_simhash_matches_reference_without_python_udfs(spark):
    word_lists = [
        ["a"],
        ["a", "b", "a"],
        make_text(Random(0), 30).split(),
        LONG_TEXT.split(),
    ]
    words_df = table(spark, enumerate(word_lists), "id int, words array<string>")
    codes_df = words_df.select(
        "id", transform("words", simhash.word_code).alias("codes")
    )
    signatures_df = simhash.described(codes_df)
    actual = {
        row.id: [b and b % 2**64 for b in row.blocks] for row in signatures_df.collect()
    }
    assert actual == dict(enumerate(map(blocks_by_counting_votes, word_lists)))
    assert "Python" not in get_physical_plan(signatures_df)


def test_lines_sharing_only_a_passage_are_not_paired(spark, monkeypatch):
    # Synthetic lines that exceed the edit limit by two. The last is a near duplicate of one.
    passage = " ".join(f"common{i}" for i in range(50))
    texts = {
        i: " ".join([*(f"own{i}x{n}" for n in range(14)), passage]) for i in range(300)
    }
    texts[300] = texts[150].replace("common7 ", "")
    original_pairs_across = line_steps._pairs_across
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = original_pairs_across(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_steps, "_pairs_across", record_pair_count)
    result_df = deduplicate_lines(table(spark, texts.items()))
    assert_rows(result_df.filter("n_removed > 0").select("doc_id"), [(300,)])
    assert pair_counts and sum(pair_counts) < len(texts)


def test_word_hash_lower_bound_never_exceeds_edit_distance(spark):
    rng = Random(2)
    lines = [rng.choices("aaaabcdefgh", k=rng.randint(1, 70)) for _ in range(25)]
    rows = [(a, b, edit_distance(a, b)) for a, b in product(lines, repeat=2)]
    pairs_df = create_small_df(
        spark, rows, "words array<string>, other_words array<string>, edits int"
    )
    for prefix in ("", "other_"):
        words = col(f"{prefix}words")
        pairs_df = pairs_df.withColumns(
            {f"{prefix}marks": word_hashes(words), f"{prefix}n_words": size(words)}
        )
    assert (
        pairs_df.select(F.max(edit_distance_lower_bound() - col("edits"))).first()[0]
        == 0
    )


def test_tokenizes_lines_once_without_materializing_word_arrays(spark):
    distinct_df = line_steps._distinct_lines(
        table(spark, EDGE_CASE_ROWS[:-1]).repartition(2)
    )
    plan = distinct_df._jdf.queryExecution().optimizedPlan()
    schemas = set()
    assert plan.toString().count("regexp_extract_all") == 1
    while plan.children().nonEmpty():
        schemas.add(plan.schema().catalogString())
        plan = plan.children().head()
    assert not any("array<string>" in schema for schema in schemas)
    assert distinct_df.count() == 3
