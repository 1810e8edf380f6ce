"""All conversations in these tests are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from moodmill.frames import run_concurrently
from moodmill.llm import centroids
from moodmill.llm.prefix_trie import build_prefix_trie
from moodmill.llm.queries import trie_report
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def reference_prefix_trie(turns, extra_conv_ids=()) -> list[tuple]:
    turns_by_conv = {
        conv_id: [] for conv_id in (*extra_conv_ids, *(row[0] for row in turns))
    }
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    conversations = {
        conv_id: tuple(row[2:] for row in sorted(rows))
        for conv_id, rows in turns_by_conv.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[conversations[conv_id][:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def count_saved_words(prefix: tuple) -> int:
        words = re.findall("[^ \t-\r]+", prefix[-1][1]) if prefix else []
        return (len(ids_by_prefix[prefix]) - 1) * len(words)

    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(i) for i in ids if i is not None and conversations[i] == prefix
        )
        rows.append(
            (
                *(
                    ids[0],
                    len(prefix),
                    ids_by_prefix[prefix[:-1]][0] if prefix else None,
                ),
                *(len(ids), parents.count(prefix), len(set(subtree) - set(parents))),
                *(
                    sum(map(count_saved_words, subtree)),
                    sha256(terminal_ids.encode()).hexdigest(),
                ),
            )
        )
    return rows


def make_branching_turns() -> list[tuple]:
    """Generate turns for a long conversation, branches off earlier prefixes, and many duplicates."""
    rng, conversations = Random(0), [[("user", f"step {n}") for n in range(70)]]
    while len(conversations) < 60:
        base_turns = rng.choice(conversations)
        new_turns = [(rng.choice("ab"), "so " * rng.randrange(3)) for _ in range(3)]
        conversations.append(base_turns[: rng.randrange(len(base_turns))] + new_turns)
    conversations += [[("user", "Hi there"), ("assistant", "Hello")]] * 30
    return [
        (1500 * conv_index - 20_000, turn, *row)
        for conv_index, rows in enumerate(conversations)
        for turn, row in enumerate(rows)
    ]


BRANCHING_TURNS = make_branching_turns()
LONG_TEXT = "long word\x0b" * 30_000
EDGE_CASE_ROWS = [
    *[
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (1, 5, "user", LONG_TEXT),
        (1, 5, "assistant", "z"),
    ],
    *[
        (2, 0, "", ""),
        (2, 1, "assistant", "z"),
        (2, 2, "user", LONG_TEXT),
        (2, 3, "user", f"{LONG_TEXT}!"),
    ],
    *[
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "a", "bc"),
        (None, 0, "a", "x y"),
    ],
    *[(5, 0, "a", "1"), (5, 1, "a", "2"), (6, 0, "a", "2"), (6, 1, "a", "1")],
]
EXTRA_CONV_IDS = [-3, 9, 1]


@pytest.fixture(scope="module")
def tries(spark):
    branching_df = table(spark, BRANCHING_TURNS, TURNS_SCHEMA)
    edge_case_df = add_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, TURNS_SCHEMA), "node", "depth", "place", "position"
    )
    extra_ids_df = add_conflicting_columns(
        table(spark, zip(EXTRA_CONV_IDS), "conv_id bigint"), "turn"
    )
    builders = {
        "small_tasks": lambda: build_prefix_trie(branching_df, task_turns=32),
        "default": lambda: build_prefix_trie(branching_df),
        "odd": lambda: build_prefix_trie(edge_case_df, extra_ids_df),
        "empty": lambda: build_prefix_trie(edge_case_df.limit(0)),
    }
    return run_concurrently(spark, lambda build: build(), builders)


@pytest.mark.parametrize("name", ["default", "small_tasks"])
def test_subtree_totals_match_reference(tries, name):
    assert_rows(trie_report(tries[name]), reference_prefix_trie(BRANCHING_TURNS))


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(tries):
    assert_rows(
        trie_report(tries["odd"]), reference_prefix_trie(EDGE_CASE_ROWS, EXTRA_CONV_IDS)
    )
    assert trie_report(tries["empty"]).isEmpty()


def test_conversation_can_be_reconstructed_from_terminal_node(spark, tries):
    trie = tries["odd"]
    nodes = {
        bytes(row.node): row
        for row in trie.with_texts(table(spark, EDGE_CASE_ROWS, TURNS_SCHEMA)).collect()
    }
    node = nodes[bytes(trie.endings.filter("conv_id = 1").first().node)]
    turns = []
    while node.parent is not None:
        node, turns = nodes[bytes(node.parent)], [(node.role, node.text), *turns]
    assert turns == [
        ("", ""),
        ("assistant", "z"),
        ("user", LONG_TEXT),
        ("user", LONG_TEXT),
    ]


@pytest.mark.parametrize("reach", [1, 3, 5000])
def test_centroid_decomposition_depth_is_logarithmic_for_deep_and_wide_trees(
    reach, monkeypatch
):
    rng, n_nodes = np.random.default_rng(reach), 5000
    parents = np.maximum(np.arange(n_nodes) - rng.integers(1, reach + 1, n_nodes), 0)
    parents[4000] = 4000
    node_values = np.column_stack(
        [rng.integers(1, 4, n_nodes), rng.integers(-9, 9, n_nodes)]
    )
    expected = node_values.copy()
    for node in np.flatnonzero(parents != np.arange(n_nodes))[::-1]:
        expected[parents[node]] += expected[node]

    calls, original_tops = [], centroids._tops
    monkeypatch.setattr(
        centroids,
        "_tops",
        lambda parent_ids: calls.append(0) or original_tops(parent_ids),
    )
    assert (
        centroids.local_subtree_sums(parents, expected[:, 0], node_values) == expected
    ).all()
    assert len(calls) / 2 <= np.log2(expected[:, 0].max())
