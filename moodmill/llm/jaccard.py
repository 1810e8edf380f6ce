"""Exact grouping of near-duplicate documents by the Jaccard similarity of word shingles.

The similarity join is implemented in `voronoi`. It cannot start from pivots sampled from the whole
corpus, since nearly every document is at distance 1 from all of them and would fall in every
window. Instead, the initial regions are seeded by rare shingles, such that any two linked documents
share at least one region.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from moodmill.llm.components import min_per_component
from moodmill.llm.frames import (
    join_lookup,
    document_key,
    bloom_prefilter,
    pack_columns,
    with_bloom_flag,
)
from moodmill.llm.shingles import shingle_documents
from moodmill.llm.voronoi import join_regions
from moodmill.workspace import Scratch

# Extra fraction of shingles to screen, beyond the fraction that can be unique to a linked document.
_SCREENING_MARGIN = 0.12


def group_by_jaccard_similarity(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    task_shingles: int = 250_000,
) -> DataFrame:
    """Group `docs` (doc_id, text), linking every pair with Jaccard similarity >= `threshold`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A document's shingle set holds the
    64-bit hashes of its distinct `width`-word n-grams; a shorter text is a single shingle. A text
    that is null or has no words has an empty set and no links. `task_shingles` bounds task memory
    and does not affect the result.

    Returns doc_id, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (true for one document per group, which has that id). Rows with the same id and
    text are deduplicated. Rows that only share an id are evaluated separately, and null ids sort
    last. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    groups = _find_duplicate_groups(docs, threshold, width, task_shingles)
    return groups.selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "doc = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    task_shingles: int = 250_000,
) -> DataFrame:
    """Return one row, with all columns, per document kept by `group_by_jaccard_similarity`.

    Only potential duplicates are shuffled.
    """
    duplicates = _find_duplicate_groups(docs, threshold, width, task_shingles).filter(
        "doc != first OR count > 1"
    )
    flagged = with_bloom_flag(
        pack_columns(docs, doc=document_key()), duplicates, "doc", "may_go"
    )
    candidates = flagged.filter("may_go").dropDuplicates(["doc"])
    retained = candidates.join(duplicates.filter("doc != first"), "doc", "anti")
    return flagged.filter("NOT may_go").select("row.*").union(retained.select("row.*"))


def _find_duplicate_groups(
    docs: DataFrame, threshold: float, width: int, task_shingles: int
) -> DataFrame:
    """Return (doc, size, count, first): document key, set size, row count and group's min key."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    min_similarity = Fraction(threshold).limit_denominator()
    texts = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        screened = scratch.table(
            shingle_documents(texts, width, 1 - threshold + _SCREENING_MARGIN)
        )
        by_digest = screened.filter("size > 0").groupBy("digest", "size")
        distinct_sets = scratch.table(by_digest.agg(F.min("doc").alias("first")))
        candidates = _prune_isolated_sets(distinct_sets, screened, min_similarity)
        nodes = scratch.table(
            candidates.withColumn("node", monotonically_increasing_id())
        )

        candidate_texts = bloom_prefilter(texts, nodes.select("first.doc_id"), "doc_id")
        full_sets = (
            shingle_documents(candidate_texts, width)
            .drop("doc")
            .dropDuplicates(["digest"])
        )
        shingle_sets = scratch.table(
            full_sets.join(nodes.select("digest", "node"), "digest").drop("digest")
        )
        regions = scratch.table(_seed_regions(shingle_sets, min_similarity))
        components = join_regions(
            regions, shingle_sets, min_similarity, task_shingles, scratch
        )

        component_labels = min_per_component(nodes, components, "first").select(
            "digest", "first"
        )
        all_labels = component_labels.union(distinct_sets.select("digest", "first"))
        canonical_keys = all_labels.groupBy("digest").agg(F.min("first").alias("first"))
        documents = join_lookup(
            screened.groupBy("doc", "size", "digest").count(), canonical_keys, "digest"
        )
        result = documents.withColumn("first", coalesce("first", "doc"))
        return scratch.result(result.drop("digest"))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with any match."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _prune_isolated_sets(
    distinct_sets: DataFrame, screened: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets that have too many unshared shingles to match any other set.

    Using only the screened shingles can only undercount the unshared ones, so no link is lost.
    """
    set_hash = xxhash64("digest").alias("tag")
    exploded = screened.select(set_hash, "shingles").select(
        "tag", explode("shingles").alias("shingle")
    )
    hash_bounds = exploded.groupBy("shingle").agg(
        F.min("tag").alias("tag"), F.max("tag").alias("last")
    )
    unshared_counts = (
        hash_bounds.filter("tag = last").groupBy("tag").agg(count("*").alias("n_own"))
    )
    with_counts = (
        distinct_sets.select("*", set_hash)
        .join(unshared_counts, "tag", "left")
        .fillna(0, "n_own")
    )
    candidates = with_counts.filter(
        col("size") - col("n_own") >= _min_overlap(threshold)
    )
    return candidates.select("digest", "first")


def _seed_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (region, node, size), where the region id is the smallest node with a rare shingle.

    Uses prefix filtering: with shingles sorted by ascending frequency, the first shingle shared by
    two matching sets precedes the rest of their overlap. A set is therefore assigned to a shingle's
    region only if enough shingles follow it to reach the minimum overlap. Boilerplate sorts last,
    so it does not create oversized regions.
    """
    exploded = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("region")
    )
    shared = join_lookup(exploded, frequencies.filter("n > 1"), "shingle", how="inner")
    region_counts = shared.groupBy("node", "size", "n", "region").count()
    suffix_window = Window.partitionBy("node").orderBy(desc("n"), desc("region"))
    ranked = region_counts.withColumn("behind", F.sum("count").over(suffix_window))
    prefixes = ranked.filter(col("behind") >= _min_overlap(threshold))
    return prefixes.select("region", "node", "size").distinct()
