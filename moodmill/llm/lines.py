"""Exact and fuzzy line deduplication across a corpus, using only Spark expressions.

1. Exact duplicates are reduced to their first occurrence.
2. Lines are bucketed by the pigeonhole blocks of their `simhash` or, for an exhaustive search, by
   their `line_segments`.
3. Each line is compared word by word with the first line of each of its buckets, which links most
   near-duplicates. It is then compared with every bucket member it is not yet connected to, unless
   their `word_hashes` already show that the edit distance is too large.
4. Each document retains the lines that are the first occurrence in their group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    expr,
    get,
    greatest,
    ifnull,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from moodmill.frames import columns_except, union_all
from moodmill.llm import line_segments, simhash
from moodmill.llm.components import (
    connected_components,
    min_per_component,
    with_component_ids,
)
from moodmill.llm.frames import (
    join_lookup,
    document_key,
    let,
    bloom_prefilter,
    pack_columns,
    assign_tiles,
    unpack_columns,
)
from moodmill.llm.line_matching import LineMatching
from moodmill.llm.word_marks import edit_distance_lower_bound, word_hashes
from moodmill.workspace import Scratch

# A run of letters and digits of any script.
_WORD = r"\p{LD}+"
# Columns that identify a line's position: the document key fields and the line number.
_PLACE = ("no_id", "doc_id", "text_hash", "line_no")
_REWRITTEN = r"array_join(transform(staying, number -> lines[number]), '\n')"


def deduplicate_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Keep one occurrence of each group of equal or similar lines in `docs` (doc_id, text, ...).

    Within each group connected by `matching`, the first line is retained, ordered by doc_id (nulls
    last) and then by line number.

    Returns the columns of `docs` with ``text`` rewritten, plus ``n_lines`` and ``n_removed``, which
    overwrite existing columns of those names. Lines without words are always retained, as are null
    and empty texts; a text that loses every line becomes empty. Rows with the same id and text are
    deduplicated. Texts and lines are never truncated, and empty input returns no rows.
    """
    return unpack_columns(
        _with_retained_lines(docs, matching),
        text=expr(_REWRITTEN),
        n_lines=expr("bigint(ifnull(array_size(lines), 0))"),
        n_removed=expr("bigint(ifnull(array_size(lines) - array_size(staying), 0))"),
    )


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Like `deduplicate_lines`, but adds no columns and drops texts that lose all their words."""
    has_words = ifnull("row.text", lit("")).rlike(_WORD)
    retained_docs = _with_retained_lines(docs, matching).filter(
        isnotnull("kept") | ~has_words
    )
    return unpack_columns(retained_docs, text=expr(_REWRITTEN))


def tokenize_line(line: Column | str) -> Column:
    """Tokenize a line into lowercase runs of letters and digits for comparison."""
    return regexp_extract_all(lower(line), lit(_WORD), 0)


def _with_retained_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return packed documents with their ``lines`` and the line numbers to retain.

    ``kept`` lists the first occurrences; ``staying`` also includes lines without words.
    """
    first_occurrences = _find_first_occurrences(docs.select("doc_id", "text"), matching)
    # One aggregation deduplicates rows and attaches line numbers, so texts are shuffled only once.
    grouped = union_all(
        [pack_columns(docs, doc=document_key()), first_occurrences]
    ).groupBy("doc")
    joined = grouped.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("row", "kept"))
    )
    first_line_nos = ifnull("kept", array())
    other_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), first_line_nos
    )
    wordless_line_nos = F.filter(
        other_line_nos, lambda i: ~get("lines", i).rlike(_WORD)
    )
    retained = sort_array(concat(wordless_line_nos, first_line_nos))
    return joined.withColumn("lines", split("row.text", "\n")).withColumn(
        "staying", retained
    )


def _find_first_occurrences(texts: DataFrame, matching: LineMatching) -> DataFrame:
    """Return (doc, kept): per document, the numbers of the lines that are first in their group."""
    strategy = line_segments if matching.exhaustive else simhash
    max_edits = matching.allowed_edits(greatest("n_words", "other_n_words"))
    are_close = (
        expr("abs(n_words - other_n_words)") <= max_edits
    ) & strategy.are_candidates(max_edits)
    may_match = are_close & (edit_distance_lower_bound() <= max_edits)
    with Scratch(texts.sparkSession, "lines") as scratch:
        lines = scratch.table(strategy.described(_distinct_lines(texts)))
        member_dfs = strategy.bucket_members(lines, matching, scratch)
        candidates = scratch.table(
            _filter_to_members(union_all(member_dfs), lines.select("node", *_PLACE))
        )
        words = scratch.table(_load_candidate_words(candidates, texts))

        initial_edges = _filter_similar_pairs(
            _pair_with_bucket_first(union_all(member_dfs), are_close), words, matching
        )
        components = connected_components(initial_edges, scratch)
        pair_dfs = []
        for shard in member_dfs:
            grouped = scratch.table(with_component_ids(shard, components))
            scratch.discard(shard)
            multi_group = scratch.table(_filter_multi_group_buckets(grouped, words))
            scratch.discard(grouped)
            pair_dfs.append(
                scratch.table(
                    _pairs_across(multi_group, may_match, matching.tile_lines)
                )
            )
            scratch.discard(multi_group)
        cross_group_edges = _filter_similar_pairs(
            union_all(pair_dfs).distinct(), words, matching
        )
        edges = components.union(cross_group_edges.select("group", "other_group"))
        duplicates = _find_duplicate_positions(
            candidates, connected_components(edges, scratch)
        )
        return scratch.result(_retained_lines_by_document(lines, duplicates))


def _with_document_key(texts: DataFrame) -> DataFrame:
    return texts.select(document_key().alias("doc"), "text").select("doc.*", "text")


def _explode_lines(keyed_texts: DataFrame) -> DataFrame:
    numbered_lines = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    return keyed_texts.select(*_PLACE[:-1], numbered_lines)


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the ``node`` hash, first position, n_words and codes per non-empty normalised line."""

    def hash_words(words: Column) -> Column:
        codes = transform(words, simhash.word_code)
        return struct(xxhash64(words).alias("node"), codes.alias("codes"))

    # Avoid a separate words column, which would copy every word into a row and back out.
    hashed = _explode_lines(_with_document_key(texts)).withColumn(
        "hashes", let(tokenize_line("line"), hash_words)
    )
    encoded = hashed.select(
        "hashes.node", struct(*_PLACE, "hashes.codes").alias("line")
    )
    deduped = (
        encoded.groupBy("node")
        .agg(F.min("line").alias("line"))
        .filter("size(line.codes) > 0")
    )
    return deduped.select("node", "line.*", size("line.codes").alias("n_words"))


def _filter_to_members(members: DataFrame, lines: DataFrame) -> DataFrame:
    nodes = members.select("node").distinct()
    return bloom_prefilter(lines, nodes, "node").join(nodes, "node", "semi")


def _load_candidate_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (node, words) for candidate lines, with the words joined by spaces.

    Few lines need their words, so they are re-read from the source instead of stored.
    """
    position_hash = xxhash64(*_PLACE).alias("spot")
    candidate_docs = bloom_prefilter(_with_document_key(texts), candidates, "text_hash")
    lines = bloom_prefilter(
        _explode_lines(candidate_docs).select(position_hash, "line"),
        candidates.select(position_hash),
        "spot",
    )
    tokenized = lines.select(
        array_join(tokenize_line("line"), " ").alias("words")
    ).distinct()
    return tokenized.selectExpr("xxhash64(split(words, ' ')) node", "*").join(
        candidates, "node", "semi"
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _pair_with_bucket_first(members: DataFrame, are_close: Column) -> DataFrame:
    """Return candidate pairs (node, other) where ``other`` is first in a shared bucket."""
    first = F.min(struct(*_alias_as_other(*columns_except(members, "bucket")))).alias(
        "first"
    )
    joined = join_lookup(
        members, members.groupBy("bucket").agg(first), "bucket"
    ).select("*", "first.*")
    candidates = joined.filter("node != other_node").filter(are_close)
    return candidates.selectExpr("node", "other_node AS other").distinct()


def _filter_multi_group_buckets(members: DataFrame, words: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding their word hashes as ``marks``."""
    buckets = members.groupBy("bucket").agg(
        expr("min(group) != max(group) AS is_mixed")
    )
    multi_group = join_lookup(
        members, buckets.filter("is_mixed").select("bucket"), "bucket", how="inner"
    )
    member_words = words.join(multi_group.select("node").distinct(), "node", "semi")
    hashes = word_hashes(split("words", " ")).alias("marks")
    return join_lookup(multi_group, member_words.select("node", hashes), "node")


def _pairs_across(members: DataFrame, are_close: Column, tile_lines: int) -> DataFrame:
    """Return (node, other, group, other_group) for all cross-group candidate pairs."""
    member_cols = columns_except(members, "bucket")
    tiles = assign_tiles(members.withColumn("weight", lit(1)), tile_lines)
    left = tiles.filter("is_left").select("tile", *member_cols)
    right = tiles.filter("is_right").select("tile", *_alias_as_other(*member_cols))
    candidates = (
        left.join(right, "tile").filter("group != other_group").filter(are_close)
    )
    return candidates.selectExpr(
        "least(node, other_node) AS node",
        "greatest(node, other_node) AS other",
        "least(group, other_group) AS group",
        "greatest(group, other_group) AS other_group",
    ).distinct()


def _filter_similar_pairs(
    pairs: DataFrame, words: DataFrame, matching: LineMatching
) -> DataFrame:
    """Keep pairs whose word-level edit distance is within the threshold."""
    with_words = join_lookup(
        join_lookup(pairs, words, "node"), words.toDF("other", "other_words"), "other"
    )
    are_similar = matching.are_similar(split("words", " "), split("other_words", " "))
    return with_words.filter(are_similar).select(pairs.columns)


def _find_duplicate_positions(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the position of every line that is not the first in its connected component."""
    positions = candidates.select(
        "node", *(struct(*_PLACE).alias(n) for n in ("place", "first"))
    )
    return (
        min_per_component(positions, components, "first")
        .filter("place != first")
        .select("place.*")
    )


def _retained_lines_by_document(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    positions = lines.selectExpr(*_PLACE, "false AS repeats").union(
        duplicates.selectExpr("*", "true")
    )
    retained_expr = "array_except(collect_list(line_no), collect_list(line_no) FILTER (WHERE repeats))"
    # Lines are partitioned by line hash, so map-side aggregation would not shrink the shuffle.
    repartitioned = positions.repartition(*_PLACE[:-1])
    by_document = repartitioned.groupBy(*_PLACE[:-1]).agg(
        expr(retained_expr).alias("kept")
    )
    return by_document.select(struct(*_PLACE[:-1]).alias("doc"), "kept")
