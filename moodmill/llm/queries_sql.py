"""DuckDB equivalents of the queries in `queries` whose results do not depend on a fitted model."""

from moodmill.llm.queries import URL_RULES

# Connected components: label each id in `nodes` with the minimum id reachable via `links` (a, b).
_COMPONENTS_CTE = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION SELECT id, b FROM reached JOIN links ON other = a),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


def _lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _tokenize_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_lower_sql('text')}, '{pattern}'), [])"


_ALPHANUMERIC_WORDS_SQL = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_WORDS_SQL = _tokenize_sql(r"[^\x20\x09-\x0D]+")

# Computes `chat_report` directly from the input rows. Each backslash and special token adds one
# escape character to the formatted length.
CHAT_REPORT = r"""
WITH turns AS (
        SELECT conv_id, coalesce(role, '') AS who, coalesce(text, '') AS what,
               row_number() OVER talk AS n, lag(who) OVER talk IS DISTINCT FROM who AS opens
        FROM conversations
        WINDOW talk AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, who, what)),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(who || chr(10) || what || chr(10), '' ORDER BY n) AS said,
               coalesce(string_agg(what, '' ORDER BY n) FILTER (who = 'assistant'), '') AS learnt,
               string_agg(if(opens, who || ' ', '') || what || ' ', '') AS written,
               sum(length(if(opens, '<|role|><|text|><|over|>', '<|more|>')) - 1 - opens::INT) marks
        FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256,
       length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256,
       (length('<s></s>' || written) + marks + len(regexp_extract_all(written,
           '\\|</?s>|<\|(role|text|more|over)\|>|\[/?INST\]|<unk>')))::BIGINT AS formatted_chars
FROM joined
"""

# The part of `url_verdicts` determined by `URL_RULES`. The verdict is null if no rule matches.
URL_RULE_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    matched AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS m
        FROM pages),
    urls AS (SELECT page_id, {_lower_sql("m.h")} AS host, m.p AS path FROM matched)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT id, list_resize(v, max(len(v)) OVER (), 0) AS v FROM nodes
        WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
    links AS MATERIALIZED (
        SELECT one.id AS a, other.id AS b FROM usable one, usable other
        WHERE a != b AND list_cosine_similarity(one.v, other.v) >= 0.9),
    {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item_id, least(len(words), 13) AS n,
               unnest([array_to_string(words[i + 1 : i + n], ' ')
                       FOR i IN range(len(words) - n + 1)]) AS phrase
        FROM items WHERE len(words) > 0),
    texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
    runs AS (
        SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
               unnest([array_to_string(words[i + 1 : i + n], ' ')
                       FOR i IN range(len(words) - n + 1)]) AS phrase
        FROM texts, (SELECT DISTINCT n FROM windows)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
        FROM runs JOIN windows USING (n, phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT doc_id AS id,
               list_distinct([array_to_string(words[i + 1 : i + 5], ' ')
                              FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS s
        FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)),
    listed AS (SELECT id, len(s) AS size, unnest(s) AS shingle FROM nodes),
    links AS MATERIALIZED (
        SELECT one.id AS a, other.id AS b FROM listed one JOIN listed other USING (shingle)
        GROUP BY a, b, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
    {_COMPONENTS_CTE}
SELECT id AS doc_id, len(s) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""
