"""Build a prefix trie of conversation turns and compute the savings from prefix sharing.

1. Hash each turn and assign its position within the conversation.
2. Identify each prefix by the XOR of its turn digests, each salted with its position. This is a
   running aggregate, so a very long conversation can be split across many tasks.
3. Group equal prefix ids into nodes. This is a plain aggregation, even if first turns are skewed.
4. Aggregate over each node's subtree with `centroids.compute_subtree_totals`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnotnull,
    lit,
    xxhash64,
    zeroifnull,
)

from moodmill.frames import union_all
from moodmill.llm.centroids import compute_subtree_totals
from moodmill.llm.frames import join_lookup, with_group_position, with_bloom_flag
from moodmill.workspace import Scratch

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TURN_DIGEST_SQL = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
# A node id consists of two 60-bit integers. Both are 0 for the root, which has no turns.
_HASH_HALVES = ("high", "low")
_ROOT_ID = bytes(15)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes.

    `nodes` has one row per distinct prefix, with these columns:

    - ``node``, ``parent`` and ``depth`` (the turn count); the root has depth 0 and no parent;
    - ``conv_id`` and ``parent_conv_id``: the minimum id of the conversations with this prefix and
      with the parent's prefix, respectively;
    - ``last_turn`` and ``n_words``: the digest and word count of the last turn;
    - ``n_convs`` and ``n_children``: counts of conversations with this prefix and of child nodes;
    - ``n_leaves`` and ``saved_tokens``: subtree totals, including the node itself. The latter
      counts the words saved by processing each node once for all of its conversations.

    `endings` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, looked up in `turns`."""
        turn_texts = _fill_nulls(turns).selectExpr(
            f"{_TURN_DIGEST_SQL} AS last_turn", "role", "text"
        )
        return join_lookup(self.nodes, turn_texts.distinct(), "last_turn")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, task_turns: int = 4096
) -> PrefixTrie:
    """Build a trie from `turns` (conv_id, turn, role, text), comparing turns by role and text.

    `conversations` may supply additional ``conv_id`` values; those without turns end at the root.
    `task_turns` limits the turns per task from one conversation or branch; it does not affect the
    result.

    Turns are ordered by ``turn``, nulls first, then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Texts are compared by digest, without truncation. Other columns are ignored. If
    there are no conversations, the trie has no nodes, not even a root.
    """
    with Scratch(turns.sparkSession, "prefix-trie") as scratch:
        digests = scratch.table(_hash_turns(turns))
        prefixes = scratch.table(_expand_prefixes(digests, conversations, task_turns))
        forest = scratch.table(_build_forest(prefixes))
        edges = prefixes.selectExpr("conv_id AS path", "parent", "node")
        nodes = compute_subtree_totals(
            forest, edges, ["n_leaves", "saved_tokens"], task_turns, scratch
        )
        terminal_nodes = prefixes.filter("n_onward = 1").select("conv_id", "node")
        return PrefixTrie(
            scratch.result(nodes.drop("path")), scratch.result(terminal_nodes)
        )


def _fill_nulls(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id", "turn", "ifnull(role, '') role", "ifnull(text, '') text"
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Hash each turn, returning (conv_id, turn, tie_break, last_turn, n_words).

    Role and text are retained only where they may be needed as a sort tiebreaker.
    """
    keyed_turns = _fill_nulls(turns).withColumn("place", xxhash64("conv_id", "turn"))
    duplicate_keys = keyed_turns.groupBy("place").count().filter("count > 1")
    return with_bloom_flag(keyed_turns, duplicate_keys, "place", "may_tie").selectExpr(
        "conv_id",
        "turn",
        "IF(may_tie, struct(role, text), NULL) AS tie_break",
        f"{_TURN_DIGEST_SQL} AS last_turn",
        f"bigint(regexp_count(text, r'{_WORD_PATTERN}')) AS n_words",
    )


def _expand_prefixes(
    digests: DataFrame, conversations: DataFrame | None, segment_size: int
) -> DataFrame:
    """Return one row per prefix of each conversation.

    ``n_onward`` counts the prefix itself and all longer prefixes of the same conversation.
    """
    id_source = digests if conversations is None else conversations
    conv_ids = digests.select("conv_id").union(id_source.select("conv_id")).distinct()
    turns_with_roots = union_all([digests, conv_ids.withColumn("n_words", lit(0))])
    sort_keys = [isnotnull("last_turn"), "turn", "tie_break"]
    salted_turns = with_group_position(
        turns_with_roots, "conv_id", sort_keys
    ).selectExpr(
        "conv_id",
        "last_turn",
        "n_words",
        "position AS depth",
        "n_fellows - position AS n_onward",
        f"position DIV {segment_size} AS segment",
        f"(n_fellows - 1) DIV {segment_size} AS last_segment",
        "ifnull(sha2(concat(last_turn, binary(string(position))), 256), '0') AS salted",
        "bigint(conv(left(salted, 15), 16, 10)) AS high",
        "bigint(conv(right(salted, 15), 16, 10)) AS low",
    )
    node_id_sql = "unhex(lpad(hex({}), 15, '0') || lpad(hex({}), 15, '0'))"
    return _with_running_xor(salted_turns.drop("salted")).selectExpr(
        *("conv_id", "depth", "n_onward", "last_turn", "n_words"),
        f"{node_id_sql.format('all_high', 'all_low')} AS node",
        f"IF(depth > 0, {node_id_sql.format('all_high ^ high', 'all_low ^ low')}, NULL) AS parent",
    )


def _with_running_xor(salted_turns: DataFrame) -> DataFrame:
    """Add ``all_<half>``: the running XOR within a segment, combined with all earlier segments."""
    non_final_segments = salted_turns.filter("segment < last_segment").groupBy(
        "conv_id", "segment"
    )
    segment_totals = non_final_segments.agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    carries = segment_totals.select(
        "conv_id",
        (col("segment") + 1).alias("segment"),
        *(
            bit_xor(half).over(conv_window).alias(f"carried_{half}")
            for half in _HASH_HALVES
        ),
    )
    segment_window = Window.partitionBy("conv_id", "segment").orderBy("depth")
    running_xors = {
        f"all_{half}": bit_xor(half)
        .over(segment_window)
        .bitwiseXOR(zeroifnull(f"carried_{half}"))
        for half in _HASH_HALVES
    }
    return join_lookup(salted_turns, carries, "conv_id", "segment").withColumns(
        running_xors
    )


def _build_forest(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into nodes, each with its own contribution to the subtree totals.

    ``weight`` is the subtree size, counting each node once per conversation.
    """
    nodes = prefixes.groupBy("node", "parent", "depth", "last_turn", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.sum("n_onward").alias("weight"),
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    joined = join_lookup(
        join_lookup(nodes, child_counts, "node"), parents, "parent"
    ).fillna(0, "n_children")
    return joined.withColumns(
        {
            "n_leaves": expr("bigint(n_children = 0)"),
            "saved_tokens": expr("(n_convs - 1) * n_words"),
            "top": lit(_ROOT_ID),
            "path": col("conv_id"),
        }
    )
