"""DuckDB reference SQL for the queries in `features`."""

from moodmill.plans.shared_sql import (
    DOCUMENTS,
    PHRASES,
    REVIEWS,
    cleaning_ctes,
    feature_ctes,
    published,
    build_query,
)

TERM_FREQ = build_query(
    feature_ctes(REVIEWS),
    """SELECT doc_id AS review_id, term, n AS n_occurrences, n / n_terms AS tf
       FROM features WHERE model = 'tfidf'""",
)

TFIDF_FIT_TRANSFORM = build_query(
    feature_ctes(PHRASES),
    "SELECT doc_id AS phrase_id, term, val FROM features WHERE model = 'tfidf'",
)

NGRAM_FIT_TRANSFORM = build_query(
    feature_ctes(PHRASES),
    "SELECT doc_id AS phrase_id, term AS gram, val FROM features WHERE model = 'ngram'",
)

NGRAM_BINARY = build_query(
    feature_ctes(REVIEWS),
    """SELECT doc_id AS review_id, term AS gram,
              1 / sqrt(count(*) OVER (PARTITION BY doc_id)) AS val
       FROM features WHERE model = 'ngram'""",
)

TFIDF_TRANSFORM = build_query(
    published(REVIEWS),
    "SELECT doc_id AS review_id, term, idx, raw_val, val FROM features WHERE model = 'tfidf'",
)

NGRAM_TRANSFORM = build_query(
    cleaning_ctes(
        """SELECT 'p' || phrase_id AS doc_id, phrase AS text, NULL::BIGINT AS review_id FROM phrases
           UNION ALL SELECT 'r' || review_id, review_text, review_id FROM reviews"""
    ),
    """known AS (
        SELECT term FROM grams WHERE doc_id LIKE 'p%' AND gram_order <= 2
        GROUP BY term HAVING count(*) >= 5)""",
    """SELECT review_id, term AS gram, n AS n_occurrences,
              n / sqrt(sum(n * n) OVER (PARTITION BY doc_id)) AS val
       FROM bags JOIN known USING (term) JOIN texts USING (doc_id) WHERE review_id IS NOT NULL""",
)

BAG_OF_WORDS = build_query(
    cleaning_ctes(DOCUMENTS),
    """numbered AS (
        SELECT term, row_number() OVER (ORDER BY min([doc_id, pos])) - 1 AS idx
        FROM terms GROUP BY term HAVING count(*) >= 3),
    filled AS (
        SELECT doc_id, idx, count(*) AS n FROM terms JOIN numbered USING (term) GROUP BY ALL)""",
    """SELECT doc_id, (SELECT count(*) FROM numbered) AS n_features, count(idx) AS n_nonzero,
              coalesce(string_agg(idx || ':' || n, ' ' ORDER BY idx), '') AS cells
       FROM texts LEFT JOIN filled USING (doc_id) GROUP BY doc_id""",
)

TOP_TFIDF_TERMS = build_query(
    feature_ctes(DOCUMENTS),
    """SELECT doc_id,
              (row_number() OVER (PARTITION BY doc_id ORDER BY round(val, 9) DESC, term))::INT
              AS term_rank, term, val
       FROM features WHERE model = 'tfidf' QUALIFY term_rank <= 15""",
)

L2_NORMALIZE = build_query(
    """summed AS (
        SELECT row_id, idx, sum(val) AS total
        FROM (SELECT row_id, unnest(cells, recursive := true) FROM feature_rows)
        WHERE idx >= 0 AND val IS NOT NULL GROUP BY ALL),
    scaled AS (
        SELECT *, total / nullif(max(abs(total)) OVER (PARTITION BY row_id), 0) AS x
        FROM summed)""",
    """SELECT row_id, idx, coalesce(x / sqrt(sum(x * x) OVER (PARTITION BY row_id)), 0) AS val
       FROM scaled""",
)

FEATURE_DENSITY = build_query(
    feature_ctes(PHRASES),
    """shapes AS (
        SELECT model, (SELECT count(*) FROM texts) AS n_rows,
               (SELECT count(*) FROM vocabulary WHERE model = m.model) AS n_features,
               (SELECT count(*) FROM features WHERE model = m.model AND val != 0) AS n_nonzero
        FROM (SELECT unnest(['tfidf', 'ngram']) AS model) m)""",
    "SELECT *, 100 * n_nonzero / nullif(n_rows * n_features, 0) AS density_pct FROM shapes",
)
