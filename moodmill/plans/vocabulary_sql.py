"""DuckDB reference SQL for the exact (non-approximate) queries in `vocabulary`."""

from moodmill.plans.shared_sql import (
    IS_CURRENT_RELEASE,
    DOCUMENTS,
    PHRASES,
    REVIEWS,
    cleaning_ctes,
    build_query,
)

TERM_COUNTS = build_query(
    cleaning_ctes(PHRASES), "SELECT term, count(*) AS cf FROM terms GROUP BY term"
)

NGRAM_COUNTS = build_query(
    cleaning_ctes(REVIEWS), "SELECT term AS gram, gram_order, cf FROM counts"
)

DOC_FREQ_IDF = build_query(
    cleaning_ctes(PHRASES),
    "SELECT term, df, idf FROM counts WHERE gram_order = 1 AND cf >= 3",
)

DOC_FREQ = build_query(
    cleaning_ctes(DOCUMENTS),
    """SELECT term, count(*) AS cf, count(DISTINCT doc_id) AS df
       FROM terms GROUP BY term HAVING cf >= 3""",
)

IDF = build_query(
    cleaning_ctes(REVIEWS),
    "SELECT term AS gram, df, idf FROM counts WHERE gram_order <= 2 AND cf >= 5",
)

TFIDF_VOCAB = build_query(
    cleaning_ctes(PHRASES),
    """SELECT term, row_number() OVER (ORDER BY min([doc_id, pos])) - 1 AS idx, count(*) AS cf
       FROM terms GROUP BY term HAVING cf >= 3""",
)

NGRAM_VOCAB = build_query(
    cleaning_ctes(PHRASES),
    """SELECT term AS gram, gram_order,
              row_number() OVER (ORDER BY gram_order, min([doc_id, pos])) - 1 AS idx, count(*) AS cf
       FROM grams WHERE gram_order <= 2 GROUP BY term, gram_order HAVING cf >= 5""",
)

MIN_FREQ_SWEEP = build_query(
    cleaning_ctes(PHRASES),
    """grid AS (
        SELECT gram_order, unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_freq
        FROM (SELECT unnest([1, 2]) AS gram_order))""",
    """SELECT gram_order, min_freq, count(term) FILTER (cf >= min_freq) AS n_features,
              sum(if(cf >= min_freq, df, 0))::BIGINT AS n_cells,
              sum(if(cf >= min_freq, cf, 0)) / sum(cf) AS coverage
       FROM grid LEFT JOIN counts USING (gram_order) GROUP BY ALL""",
)

VOCABULARY_DRIFT = build_query(
    cleaning_ctes(PHRASES),
    f"""compared AS (
        SELECT term, coalesce(cf, 0) AS cf, old.idf AS old_idf,
               if(cf >= 3, now.idf, NULL) AS new_idf
        FROM (SELECT * FROM counts WHERE gram_order = 1) now
        FULL JOIN (SELECT * FROM tfidf_terms WHERE {IS_CURRENT_RELEASE}) old USING (term))""",
    """SELECT term,
              CASE WHEN old_idf IS NULL THEN 'added' WHEN new_idf IS NULL THEN 'dropped'
                   ELSE 'kept' END AS status,
              cf, old_idf, new_idf
       FROM compared WHERE old_idf IS NOT NULL OR new_idf IS NOT NULL""",
)
