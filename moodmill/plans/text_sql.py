"""DuckDB reference SQL for the queries in `text`."""

from moodmill.plans.shared_sql import (
    PHRASES,
    REVIEWS,
    STEMS,
    STOP_SET,
    cleaning_ctes,
    normalized,
    build_query,
    tokens,
)

TEXT_NORMALIZE = (
    f"SELECT review_id, {normalized('review_text')} AS normalized FROM reviews"
)

TOKENIZE = build_query(
    tokens(PHRASES), "SELECT doc_id AS phrase_id, pos, token FROM tokens"
)

STOPWORD_SET = build_query(
    tokens(PHRASES),
    STOP_SET,
    """SELECT word, count(token) AS n_removed
       FROM stop_set LEFT JOIN tokens ON token = word GROUP BY word""",
)

STOPWORD_FILTER = build_query(
    tokens(REVIEWS),
    STOP_SET,
    """SELECT doc_id AS review_id,
              coalesce(string_agg(token, ' ' ORDER BY pos) FILTER (word IS NULL), '') AS tokens,
              count(token) - count(word) AS n_kept, count(word) AS n_dropped
       FROM texts LEFT JOIN tokens USING (doc_id) LEFT JOIN stop_set ON token = word
       GROUP BY doc_id""",
)

STEM_DICTIONARY = build_query(
    tokens(f"{PHRASES} UNION ALL BY NAME {REVIEWS}"),
    STEMS,
    """SELECT token, stem, count(*) AS n_occurrences
       FROM tokens JOIN stems USING (token) GROUP BY ALL""",
)

CLEAN_TEXT = build_query(
    cleaning_ctes(PHRASES),
    """SELECT doc_id AS phrase_id, coalesce(string_agg(term, ' ' ORDER BY pos), '') AS terms,
              count(term) AS n_terms
       FROM texts LEFT JOIN terms USING (doc_id) GROUP BY doc_id""",
)

NGRAM_EXPAND = build_query(
    cleaning_ctes(PHRASES),
    "SELECT doc_id AS phrase_id, gram_order, pos, term AS gram FROM grams WHERE gram_order != 2",
)
