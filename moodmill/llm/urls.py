"""URL filtering with an allow/block list and mined association rules, in native Spark."""

import math
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    ifnull,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from moodmill.llm.frames import pack_columns, unpack_columns
from moodmill.operators.joins import lookup_join
from moodmill.workspace import Scratch, checkpoint

# Captures the scheme (everything before the first "://"), host, path, and query plus fragment.
_URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(.*)"
_URL_PARTS = ("scheme", "host", "path", "query")
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tokens are prefixed with the name of their URL part, so they cannot collide with labels.
_LABEL_PREFIX = "verdict:"
# Approximate limit on tokens per basket, since FP-growth enumerates all their combinations.
_MAX_BASKET_TOKENS = 10


def url_part(url: Column, name: str) -> Column:
    """Extract a URL's scheme, host, path or query; empty if the URL is null or has no "://"."""
    part = regexp_extract(
        ifnull(url, lit("")), _URL_PATTERN, _URL_PARTS.index(name) + 1
    )
    return (
        translate(part, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        if name == "host"
        else part
    )


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase words, each prefixed with its part, as in ``path:news``."""

    def tokenize_part(name: str) -> Column:
        words = regexp_extract_all(lower(url_part(url, name)), lit(r"\p{LD}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(concat(*map(tokenize_part, _URL_PARTS)))


def apply_rule_list(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify `pages` (url, ...) using a `rules` table (host, path, verdict) of any size.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match takes precedence, and ties go to "block". Adds or replaces the ``host``, ``path``,
    ``rule`` and ``verdict`` columns. The last two are null if no rule matches, as for a null URL.
    Returns one row per input row, including duplicates. Rules containing nulls are ignored. URLs
    are never truncated, and an empty table stays empty.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    # A host suffix with more labels than the deepest rule cannot match.
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    url = col("url")
    parsed = pack_columns(pages, host=url_part(url, "host"), path=url_part(url, "path"))

    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    hosts = parsed.select("host").distinct()
    domains = hosts.withColumn("domain", explode(array_distinct(suffixes)))
    entry_expr = "struct(length(host || path) AS length, verdict, host || path AS rule, path) AS entry"
    entries = domains.join(rules.selectExpr("host AS domain", entry_expr), "domain")
    rules_by_host = checkpoint(
        entries.groupBy("host").agg(collect_set("entry").alias("entries"))
    )

    joined = lookup_join(parsed, rules_by_host, ["host"], "left", salt_by="row.url")
    matching_rules = F.filter(
        "entries", lambda entry: col("path").startswith(entry.path)
    )
    classified = joined.withColumn("best", array_max(matching_rules))
    best = col("best")
    return unpack_columns(
        classified,
        host=col("host"),
        path=col("path"),
        rule=best.rule,
        verdict=best.verdict,
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.01,
    min_urls: int = 5,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine (tokens, verdict, support, confidence) from `labelled_urls` (url, verdict) by FP-growth.

    A rule has at most `max_tokens` tokens and predicts its verdict for URLs containing all of them.
    Support is the fraction of labelled rows that it classifies correctly, which must be at least
    `min_urls` rows. Confidence is the same fraction among the rows it matches. A rule is dropped if
    removing one of its tokens does not lower its confidence. Rows with a null verdict are excluded,
    and duplicates are counted separately. Other columns are ignored, and an empty table produces no
    rules.
    """
    with_verdict = labelled_urls.filter("verdict IS NOT NULL")
    with Scratch(labelled_urls.sparkSession, "url-rules") as scratch:
        urls = scratch.table(
            with_verdict.select(url_tokens(col("url")).alias("tokens"), "verdict")
        )
        n_urls = max(urls.count(), 1)
        min_count = max(math.ceil(round(min_support * n_urls, 9)), min_urls, 1)
        itemsets = scratch.table(
            _mine_frequent_itemsets(urls, n_urls, min_count, max_tokens)
        )
        match_counts = itemsets.filter("verdict IS NULL").selectExpr(
            "tokens", "freq AS n_matched"
        )
        rules = (
            itemsets.filter("verdict IS NOT NULL")
            .join(match_counts, "tokens")
            .selectExpr(
                "tokens",
                "verdict",
                f"freq / {n_urls} AS support",
                "freq / n_matched AS confidence",
            )
        )
        confident_rules = rules.filter(col("confidence") >= min_confidence)
        return scratch.result(_drop_redundant_rules(confident_rules))


def apply_mined_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify `pages` (url, ...) using the rules from `mine_rules`.

    A rule matches URLs that contain all of its tokens. Matches are ranked by confidence, then
    support, and ties go to "block". Adds or replaces the ``mined_rule``, ``mined_confidence`` and
    ``mined_verdict`` columns. If no rule matches, as for a null URL, they are null, null and
    `default`. Returns one row per input row, including duplicates.
    """
    # Safe to collect: rules contain only frequent tokens, and there are few of those.
    rule_tokens = [
        row[0] for row in rules.select(explode("tokens")).distinct().collect()
    ]
    # Deduplicate URLs by these tokens so that each distinct profile is classified only once.
    profile = array_join(_filter_tokens(url_tokens(col("url")), rule_tokens), " ")
    profiled = pack_columns(pages, profile=profile)
    profiles = (
        profiled.select("profile").distinct().withColumn("found", split("profile", " "))
    )
    rank_key = "struct(confidence, support, verdict, array_join(tokens, ' ') AS rule)"
    best_rules = (
        _join_matching_rules(profiles, rules)
        .groupBy("profile")
        .agg(expr(f"max({rank_key}) AS best"))
    )
    rule_by_profile = checkpoint(best_rules.select("profile", "best.*"))
    return unpack_columns(
        lookup_join(profiled, rule_by_profile, ["profile"], "left", salt_by="row.url"),
        mined_rule=col("rule"),
        mined_confidence=col("confidence"),
        mined_verdict=ifnull("verdict", lit(default)),
    )


def _mine_frequent_itemsets(
    urls: DataFrame, n_urls: int, min_count: int, max_tokens: int
) -> DataFrame:
    """Return (tokens, verdict, freq) for the itemsets found in at least `min_count` URLs.

    A null verdict means that the frequency covers all verdicts.

    FP-growth enumerates itemsets of every length, and k tokens have 2^k subsets. When long URLs are
    common, tokens are therefore hash-partitioned into groups, and each combination of `max_tokens`
    groups is mined under its own item prefix. Every set of up to `max_tokens` tokens falls within
    some combination, so its count is exact.
    """
    counts = urls.select(explode("tokens").alias("token")).groupBy("token").count()
    # There are at most (mean tokens per URL) / min_support frequent tokens to collect.
    frequent_tokens = [
        row.token for row in counts.filter(col("count") >= min_count).collect()
    ]
    pruned = urls.withColumn("tokens", _filter_tokens(col("tokens"), frequent_tokens))
    n_groups = math.ceil(
        max_tokens * max(_max_itemset_length(pruned, min_count) / _MAX_BASKET_TOKENS, 1)
    )
    group_sets = [list(groups) for groups in combinations(range(n_groups), max_tokens)]

    tokens_expr = f"filter(tokens, token -> array_contains(choice, pmod(hash(token), {n_groups})))"
    items_expr = f"transform({tokens_expr} || array('{_LABEL_PREFIX}' || verdict), item -> number || ' ' || item)"
    exploded = pruned.select("*", posexplode(lit(group_sets)).alias("number", "choice"))
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / (n_urls * len(group_sets)), 1)
    )
    itemsets = fp_growth.fit(exploded.selectExpr(f"{items_expr} AS items")).freqItemsets
    unprefixed = itemsets.filter(size("items") <= max_tokens + 1).selectExpr(
        "transform(items, item -> substring(item, instr(item, ' ') + 1)) AS items",
        "freq",
    )
    is_label = f"startswith(item, '{_LABEL_PREFIX}')"
    parsed = unprefixed.selectExpr(
        f"sort_array(filter(items, item -> NOT {is_label})) AS tokens",
        f"substring(get(filter(items, item -> {is_label}), 0), {len(_LABEL_PREFIX) + 1}) AS verdict",
        "freq",
    )
    return parsed.filter(size("tokens").between(1, max_tokens)).distinct()


def _max_itemset_length(urls: DataFrame, min_count: int) -> int:
    """Return the largest token count that `min_count` URLs reach, an upper bound on itemset size."""
    histogram = dict(urls.groupBy(size("tokens")).count().collect())
    for length in sorted(histogram, reverse=True):
        min_count -= histogram[length]
        if min_count <= 0:
            return length
    return 0


def _filter_tokens(tokens: Column, vocabulary: list[str]) -> Column:
    return F.filter(tokens, lambda token: token.isin(vocabulary))


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``found`` tokens.

    The inverted index stores each rule under its rarest token (the one used by the fewest rules),
    so a rule is checked at most once per row.
    """
    postings = rules.withColumn("token", explode("tokens"))
    rule_counts = postings.groupBy("token").agg(count("*").alias("n_rules"))
    rarest_token = min_by("token", struct("n_rules", "token")).alias("token")
    index = (
        postings.join(rule_counts, "token").groupBy(*rules.columns).agg(rarest_token)
    )
    probes = urls.withColumn("token", explode("found"))
    return probes.join(index, "token").filter("size(array_except(tokens, found)) = 0")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which removing one token gives a rule with equal or higher confidence."""
    token_subset = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    parent_rules = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS without"
    )
    rule_pairs = rules.withColumn("shorter", token_subset).join(
        parent_rules, ["shorter", "verdict"]
    )
    return rules.join(
        rule_pairs.filter("without >= confidence"), ["tokens", "verdict"], "anti"
    )
