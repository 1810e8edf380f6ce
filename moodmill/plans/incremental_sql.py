"""DuckDB reference SQL for the results of the `incremental` jobs once all input is processed."""

from moodmill.plans.shared_sql import (
    PHRASES,
    RATED,
    REVIEWS,
    cleaning_ctes,
    fine_tuning_ctes,
    published,
    build_query,
    to_utc,
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject those outside strings.
_REQUESTS = r"""
    WITH calls AS (
        SELECT DISTINCT request_id AS doc_id, sent_at, received_at,
               if(json_valid(body) AND NOT regexp_matches(
                      regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                      '(?i),\s*[\]}]|nan|inf'),
                  body, '{}') AS body
        FROM predict_requests)
    SELECT doc_id, sent_at, received_at, if(last.type = 'VARCHAR', last.value ->> '$', NULL) AS text
    FROM calls LEFT JOIN (
        SELECT doc_id, member.type, member.value FROM calls, json_each(body) member
        WHERE member.key = 'text'
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY member.id DESC) = 1
    ) last USING (doc_id)"""
_CURRENT_REVIEWS = """
    SELECT review_id AS doc_id, edit_id, review_text AS text
    FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM review_edits)
    QUALIFY withdrawn IS NOT TRUE AND row_number() OVER (
        PARTITION BY review_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1"""
_PREDICTION_COLUMNS = "tfidf_pred, tfidf_confidence, ngram_pred, ngram_confidence"
_WEEK = f"date_trunc('week', {to_utc('added_at')})::DATE"

STREAM_SCORE = build_query(
    f"requests AS MATERIALIZED ({_REQUESTS})",
    published("SELECT * FROM requests WHERE text IS NOT NULL"),
    """SELECT doc_id AS request_id, if(text IS NULL, 'invalid', 'ok') AS status,
              explained.* EXCLUDE (doc_id, top_score)
       FROM requests LEFT JOIN explained USING (doc_id)""",
)

STREAM_SCORE_RELEASE_SWAP = build_query(
    f"""requests AS MATERIALIZED (
        SELECT *, (SELECT max(release_id) FROM model_releases WHERE published_at <= received_at)
                  AS release_id
        FROM ({_REQUESTS}))""",
    published("SELECT doc_id, text FROM requests WHERE text IS NOT NULL", "true"),
    f"""SELECT doc_id AS request_id, release_id,
               CASE WHEN text IS NULL THEN 'invalid' WHEN release_id IS NULL THEN 'not_trained'
                    ELSE 'ok' END AS status, {_PREDICTION_COLUMNS}
        FROM requests LEFT JOIN verdicts USING (doc_id, release_id)""",
)

STREAM_SENTIMENT_WINDOWS = build_query(
    f"requests AS MATERIALIZED ({_REQUESTS})",
    published("SELECT doc_id, text FROM requests WHERE text IS NOT NULL"),
    f"""SELECT date_trunc('hour', {to_utc("coalesce(sent_at, received_at)")}) AS hour_start,
               count(*) FILTER (pred IS NULL) AS n_invalid,
               count(*) FILTER (pred = 0) AS n_negative, count(*) FILTER (pred = 1) AS n_neutral,
               count(*) FILTER (pred = 2) AS n_positive, avg(confidence) AS mean_confidence
        FROM requests LEFT JOIN (SELECT * FROM predictions WHERE model = 'tfidf') USING (doc_id)
        GROUP BY ALL""",
)

STREAM_VOCABULARY_IDF = build_query(
    cleaning_ctes(REVIEWS),
    "SELECT term, cf, df, idf FROM counts WHERE gram_order = 1 AND cf >= 3",
)

STREAM_ACCURACY = build_query(
    published(RATED),
    f"""SELECT model, {to_utc("added_at")}::DATE AS added_on, count(*) AS n_rows,
               count(*) FILTER (pred = label) AS n_correct, n_correct / n_rows AS accuracy
        FROM predictions GROUP BY model, added_on""",
)

STREAM_ONLINE_TRAINING = build_query(
    fine_tuning_ctes(
        f"{RATED} AND added_at IS NOT NULL",
        step=f"dense_rank() OVER (ORDER BY {_WEEK})",
    ),
    "SELECT * EXCLUDE (run) FROM trained",
)

MERGE_NGRAM_COUNTS = build_query(
    cleaning_ctes(PHRASES),
    f"""SELECT term AS gram, count(*) AS cf, list({_WEEK} ORDER BY added_at NULLS LAST)[5]
               AS entered_week
        FROM grams JOIN texts USING (doc_id) WHERE gram_order <= 2 GROUP BY term HAVING cf >= 5""",
)

UPSERT_REVIEW_SCORES = build_query(
    published(_CURRENT_REVIEWS),
    f"SELECT doc_id AS review_id, edit_id, {_PREDICTION_COLUMNS} FROM texts JOIN verdicts USING (doc_id)",
)
