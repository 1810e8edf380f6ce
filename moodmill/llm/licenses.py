"""Per-file license detection for source repositories, using only native Spark expressions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    ifnull,
    inline,
    left,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from moodmill.frames import collect_if_small, columns_except
from moodmill.llm.frames import join_lookup, literal_table
from moodmill.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from moodmill.operators.joins import lookup_join
from moodmill.workspace import Scratch

# Assigned to license files that match no template.
UNKNOWN_LICENSE = "NOASSERTION"

# Upper bound on the squared sublinear TF per occurrence: (1 + ln n)^2 / n, which peaks at n = e.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)
# Split text into lines, paragraphs (separated by lines with no words) and sentences.
_PASSAGE_DELIMITERS = (r"\n", r"\n[^\p{LD}\n]*+\n", r"[.!?]\s")
# Template phrases that a match must contain, including their adjacent word pairs.
_REQUIRED_PHRASE_PATTERN = r"\[\[(.*?)\]\]"
# In a license file, a passage is an incidental mention (``aside``) if it is over _MARGIN_CHARS from
# both ends and under _ASIDE_SHARE of the file's length. Such passages cite other licenses, so they
# only match templates with more than _NAME_TERMS terms.
_MARGIN_CHARS = 300
_ASIDE_SHARE = 0.05
_NAME_TERMS = 40
# Maximum number of terms, across all templates, to inline as literals in a filter.
_MAX_LITERAL_TERMS = 5000


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_similarity: float = 0.6,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Detect the declared or inherited license of each row in `files` (doc_id, repo, path, text).

    Every line, paragraph and sentence, regardless of position or content, is compared with
    `templates` (license, text) by the cosine similarity of unigram and bigram TF-IDF vectors.
    License files are also compared as a whole. Files with identical passages, such as a common
    header, are compared once.

    Each passage is assigned its most similar matching template. A match must reach
    `min_similarity`, contain terms covering `min_coverage` of the template's squared norm, and
    include all template words in [[double brackets]]. A bare license name in the middle of a
    license file is ignored, since licenses cite each other. A file gets the license with the most
    matching text, with "all rights reserved" only as a fallback; ties go to the identifier that
    sorts last.

    A file with no match inherits from the nearest enclosing directory in its repo that contains a
    license file such as LICENSE or COPYING. An unrecognized license file yields NOASSERTION. If a
    directory has several license files, the best match is used.

    Returns doc_id, repo, path, ``license``, ``similarity`` and ``found_in`` (the path of the file
    that declares the license); the last three are null if no license is found. Each input row
    produces one output row, including duplicates. Null text is treated as empty, a null path as
    being in the repo root, and a null repo as a regular repo. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    spark = files.sparkSession
    if templates is None:
        templates = literal_table(spark, common_templates(), "license", "text")
    normalized_templates = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    n_licenses = normalized_templates.select("license").distinct().count()
    unknown_idf = 1 + math.log(n_licenses + 1)
    with Scratch(spark, "licenses") as scratch:
        index = scratch.table(_build_template_index(normalized_templates, n_licenses))
        keyword_filter = _keyword_filter_sql(index, min_coverage)
        candidate_filter = _candidate_filter_sql(
            index, unknown_idf, min_similarity, keyword_filter
        )
        file_passages = scratch.table(
            _with_passages(files, keyword_filter, candidate_filter)
        )
        notices = file_passages.filter("notice IS NOT NULL").select(
            "notice", "passages"
        )
        distinct_notices = notices.dropDuplicates(["notice"])
        matches = _find_best_matches(
            distinct_notices, index, unknown_idf, min_similarity, min_coverage
        )
        fallback_license = when(col("is_license_file"), UNKNOWN_LICENSE)
        matched = join_lookup(file_passages.drop("passages"), matches, "notice").drop(
            "notice"
        )
        declared = scratch.table(
            matched.withColumn("license", ifnull("license", fallback_license))
        )
        declared_sql = "struct(similarity, license, path AS found_in)"
        resolved = join_lookup(
            declared, _resolve_inherited_licenses(declared), "repo", "folder"
        ).selectExpr(
            "doc_id",
            "repo",
            "path",
            f"IF(license IS NULL, inherited, {declared_sql}) AS finding",
        )
        finding_columns = ("finding.license", "finding.similarity", "finding.found_in")
        return scratch.result(
            resolved.select("doc_id", "repo", "path", *finding_columns)
        )


def _keyword_filter_sql(index: DataFrame, min_coverage: float) -> str:
    """Build a SQL predicate that holds for at least one ``word`` in every matching passage.

    A template's keyword is its longest required word. If it has no required words, its keywords are
    enough of its longest words that the remaining terms cannot reach `min_coverage`.
    """
    longest_word_sql = "array_max(transform(split(term, ' '), word -> (length(word), word))) AS longest"
    window_sql = (
        "OVER (PARTITION BY template ORDER BY required IS NULL, longest DESC, term)"
    )
    ranked = index.selectExpr("term", longest_word_sql, "inline(postings)").selectExpr(
        "longest.word",
        f"IF(n_required > 0, row_number() {window_sql} = 1,"
        f" sum(weight * weight) {window_sql} - weight * weight <= {1 + 1e-6 - min_coverage}) is_key",
    )
    keywords = collect_if_small(
        ranked.filter("is_key").select("word").distinct(), _MAX_LITERAL_TERMS
    )
    if keywords is None:
        return "true"
    return "word IN ('{}')".format("', '".join(keywords["word"].to_pylist()))


def _candidate_filter_sql(
    index: DataFrame, unknown_idf: float, min_similarity: float, keyword_filter: str
) -> str:
    """Build a SQL predicate that accepts every matching ``passage``, with few false positives.

    Cosine similarity is bounded by the fraction of a passage's norm that comes from terms in the
    template vocabulary. That part is overestimated and the rest is underestimated: n distinct
    unknown words appear in at least n - 1 distinct unknown bigrams.
    """
    # Terms contain only letters, digits and spaces, so they need no escaping.
    # Order matters because map lookups are linear scans.
    vocabulary = index.orderBy(length("term"), "idf").select("term", "idf")
    if (collected := collect_if_small(vocabulary, _MAX_LITERAL_TERMS)) is None:
        return "true"
    if not (terms := list(zip(*collected.to_pydict().values(), strict=True))):
        return "false"
    known_terms = ", ".join(f"'{term}'" for term, _ in terms)
    squared_weights = ", ".join(
        f"'{term}', {_MAX_SQUARED_TF_PER_OCCURRENCE * idf**2}D" for term, idf in terms
    )
    bigrams_sql = "transform(ours, (word, i) -> get(ours, i - 1) || ' ' || word)"
    known_norm_sq = f"""aggregate(ours || filter({bigrams_sql}, pair -> pair IN ({known_terms})), 0D,
                               (total, term) -> total + map({squared_weights})[term])"""
    n_unknown = "(size(array_distinct(words)) - size(array_distinct(ours)))"
    unknown_norm_sq = f"greatest(2 * {n_unknown} - 1, 0) * {unknown_idf**2}D"
    # Similarities are rounded, so a value just below the threshold may still reach it.
    min_similarity_sq = max(min_similarity - 1e-6, 0) ** 2
    # Single-element arrays bind reused values to lambda variables.
    return rf"""exists(array(regexp_extract_all(passage, r'\p{{LD}}+', 0)), words ->
        exists(words, word -> {keyword_filter})
        AND exists(array(filter(words, word -> word IN ({known_terms}))), ours ->
            {1 - min_similarity_sq}D * {known_norm_sq} >= {min_similarity_sq}D * {unknown_norm_sq}))"""


def _with_passages(
    files: DataFrame, keyword_filter: str, candidate_filter: str
) -> DataFrame:
    """Replace ``text`` with candidate ``passages`` and their digest ``notice`` (null if none)."""
    path = ifnull("path", lit(""))
    parsed = files.select(
        "doc_id",
        "repo",
        "path",
        array_remove(regexp_extract_all(path, lit("([^/]++)/")), ".").alias("folder"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        lower("text").alias("text"),
    )
    full_text = array_compact(array(when(col("is_license_file"), col("text"))))
    has_keyword = expr(
        rf"exists(regexp_extract_all(text, r'\p{{LD}}+', 0), word -> {keyword_filter})"
    )
    split_text = array_distinct(
        concat(*(split("text", pattern) for pattern in _PASSAGE_DELIMITERS))
    )
    segments = when(has_keyword, split_text).otherwise(array())
    passages = array_union(
        full_text, expr(f"filter(pieces, passage -> {candidate_filter})")
    )
    flagged_passages = transform(
        passages,
        lambda passage: struct(
            passage.alias("text"), _is_incidental_mention(passage).alias("aside")
        ),
    )
    file_passages = parsed.withColumn("pieces", segments).withColumn(
        "passages", flagged_passages
    )
    notice_digest = when(size("passages") > 0, sha2(to_json("passages"), 256))
    return file_passages.withColumn("notice", notice_digest).drop("text", "pieces")


def _is_incidental_mention(passage: Column) -> Column:
    is_short = length(passage) < _ASIDE_SHARE * length("text")
    margins = (
        extract("text", length(passage) + _MARGIN_CHARS) for extract in (left, right)
    )
    return col("is_license_file") & is_short & ~concat(*margins).contains(passage)


def _term_weights(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into a (term, tf) row per distinct unigram and bigram, with sublinear TF."""
    keys = columns_except(texts, "text")
    words = texts.select(
        *keys, regexp_extract_all("text", lit(r"\p{LD}+"), 0).alias("words")
    )
    bigrams_sql = (
        "array_compact(transform(words, (word, i) -> get(words, i - 1) || ' ' || word))"
    )
    terms = words.selectExpr(*keys, f"explode(words || {bigrams_sql}) AS term")
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _build_template_index(templates: DataFrame, n_licenses: int) -> DataFrame:
    """Build an inverted index (term, idf, postings). IDF counts licenses rather than templates."""
    with_ids = templates.withColumn("template", xxhash64("license", "text"))
    phrases = explode(regexp_extract_all("text", lit(_REQUIRED_PHRASE_PATTERN))).alias(
        "text"
    )
    required = _term_weights(with_ids.select("template", phrases)).withColumnRenamed(
        "tf", "required"
    )
    terms = _term_weights(with_ids).join(required, ["template", "term"], "left")
    idf = 1 + ln((n_licenses + 1) / (count_distinct("license") + 1))
    weighted = terms.join(
        terms.groupBy("term").agg(idf.alias("idf")), "term"
    ).selectExpr(
        "*",
        "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS length",
        "count(required) OVER (PARTITION BY template) AS n_required",
        f"count(*) OVER (PARTITION BY template) <= {_NAME_TERMS} AS is_name",
    )
    posting_fields = "template, license, length, n_required, is_name, required, tf * idf / length weight"
    return weighted.groupBy("term", "idf").agg(
        expr(f"collect_list(struct({posting_fields})) postings")
    )


def _find_best_matches(
    notices: DataFrame,
    index: DataFrame,
    unknown_idf: float,
    min_similarity: float,
    min_coverage: float,
) -> DataFrame:
    """Return the best (notice, similarity, license) for each notice with a matching passage."""
    passages = notices.select(
        "notice", posexplode("passages").alias("passage", "marked")
    )
    term_frequencies = _term_weights(passages.select("notice", "passage", "marked.*"))
    terms = lookup_join(
        term_frequencies, index.drop("postings"), ["term"], "left", salt_by="notice"
    )
    weight = col("tf") * ifnull("idf", lit(unknown_idf))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("notice", "passage")))
    normalized = terms.select(
        "notice", "passage", "aside", "term", (weight / norm).alias("share")
    )
    similarities = (
        lookup_join(normalized, index.drop("idf"), ["term"], salt_by="notice")
        .select("notice", "passage", "aside", "share", inline("postings"))
        .filter("NOT (aside AND is_name)")
        .groupBy("notice", "passage", "template", "license", "length", "n_required")
        .agg(
            # Round so that floating-point summation order cannot affect tie-breaking.
            expr("round(sum(share * weight), 6) AS similarity"),
            expr("round(sum(weight * weight), 6) AS coverage"),
            expr("count(required) AS n_present"),
        )
        .filter("n_present = n_required")
        .filter(
            (col("similarity") >= min_similarity) & (col("coverage") >= min_coverage)
        )
    )
    best_match = expr(
        "max(struct(similarity, license, round(length, 6) AS length)) AS match"
    )
    passage_matches = (
        similarities.groupBy("notice", "passage")
        .agg(best_match)
        .select("notice", "match.*")
    )
    rank_fields = (
        f"license != '{ALL_RIGHTS_RESERVED}', similarity * length, similarity, license"
    )
    notice_matches = passage_matches.groupBy("notice").agg(
        expr(f"max(struct({rank_fields})) AS match")
    )
    return notice_matches.select("notice", "match.similarity", "match.license")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return (repo, folder, inherited) from the nearest license file in or above each folder.

    Folders with no such file are omitted.
    """
    best_license = expr(
        "max(struct(similarity, license, path AS found_in)) AS inherited"
    )
    licenses_by_folder = files.filter("is_license_file").groupBy(
        "repo", col("folder").alias("above")
    )
    ancestors_sql = "explode(transform(sequence(0, size(folder)), n -> slice(folder, 1, n))) AS above"
    ancestors = files.select("repo", "folder").distinct().selectExpr("*", ancestors_sql)
    candidates = join_lookup(
        ancestors, licenses_by_folder.agg(best_license), "repo", "above", how="inner"
    )
    return candidates.groupBy("repo", "folder").agg(
        expr("max_by(inherited, size(above)) inherited")
    )
