"""DuckDB reference SQL for the exact (non-approximate) queries in `scoring`."""

from moodmill.plans.shared_sql import (
    PHRASES,
    REVIEWS,
    WHITE_SPACE,
    published,
    build_query,
    to_utc,
)

_LAST_TWO = (
    "release_id IN (SELECT release_id FROM model_releases ORDER BY 1 DESC LIMIT 2)"
)

SCORE_AND_EXPLAIN = build_query(
    published(REVIEWS), "SELECT doc_id AS review_id, * EXCLUDE (doc_id) FROM explained"
)

# The pipe character never appears in a term, so it is safe to use as the sentence delimiter.
_PIECES = rf"""
    SELECT (review_id, piece_no)::VARCHAR AS doc_id, * FROM (
        SELECT review_id, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS text
        FROM (SELECT review_id, replace(review_text, '|', '#') AS plain,
                     split(regexp_replace(plain, '([.!?])[{WHITE_SPACE}]', '\1|', 'g'), '|') pieces
              FROM reviews))"""

SENTENCE_SENTIMENT = build_query(
    published(_PIECES),
    """sentences AS (
        SELECT *, row_number() OVER (PARTITION BY review_id, model ORDER BY piece_no) AS number
        FROM predictions WHERE n_terms > 0)""",
    """SELECT review_id, model, count(number) AS n_sentences,
              count(*) FILTER (pred = 0) AS n_negative, count(*) FILTER (pred = 1) AS n_neutral,
              count(*) FILTER (pred = 2) AS n_positive,
              first(number ORDER BY round(p0, 9) DESC, number) AS worst_sentence,
              first(p0 ORDER BY round(p0, 9) DESC, number) AS worst_p,
              first(number ORDER BY round(p2, 9) DESC, number) AS best_sentence,
              first(p2 ORDER BY round(p2, 9) DESC, number) AS best_p
       FROM (SELECT review_id, model FROM reviews, biases)
       LEFT JOIN sentences USING (review_id, model) GROUP BY review_id, model""",
)

PREDICT_PROBA = build_query(
    published(PHRASES),
    """SELECT phrase_id, model, pred, p0 AS p_negative, p1 AS p_neutral, p2 AS p_positive
       FROM predictions""",
)

PREDICT = build_query(
    published(REVIEWS),
    """SELECT review_id, model, pred, ['Negative', 'Neutral', 'Positive'][pred + 1] AS pred_name,
              confidence
       FROM predictions""",
)

CLASS_LOGITS = build_query(
    published(REVIEWS),
    """SELECT review_id, model, n_known, z0 AS z_negative, z1 AS z_neutral, z2 AS z_positive
       FROM predictions""",
)

MODEL_AGREEMENT = build_query(
    published(REVIEWS),
    """grid AS (
        SELECT tfidf_pred, unnest([0, 1, 2]) AS ngram_pred
        FROM (SELECT unnest([0, 1, 2]) AS tfidf_pred))""",
    """SELECT tfidf_pred, ngram_pred, count(doc_id) AS n_reviews,
              avg(abs(tfidf_p_negative - ngram_p_negative) + abs(tfidf_p_neutral - ngram_p_neutral)
                  + abs(tfidf_p_positive - ngram_p_positive)) / 2 AS mean_gap
       FROM grid LEFT JOIN verdicts USING (tfidf_pred, ngram_pred) GROUP BY ALL""",
)

FILM_SENTIMENT_TREND = build_query(
    published(f"{REVIEWS} WHERE film_id IS NOT NULL AND posted_at IS NOT NULL"),
    f"""SELECT film_id, date_trunc('week', {to_utc("posted_at")})::DATE AS week_start,
               count(*) FILTER (pred = 0) AS n_negative, count(*) FILTER (pred = 1) AS n_neutral,
               count(*) FILTER (pred = 2) AS n_positive, avg(p2 - p0) AS mean_net,
               sum(sum(p2 - p0)) OVER to_date / sum(count(*)) OVER to_date AS running_net
        FROM predictions WHERE model = 'ngram' GROUP BY film_id, week_start
        WINDOW to_date AS (PARTITION BY film_id ORDER BY week_start)""",
)

RELEASE_SHIFT = build_query(
    published(REVIEWS, _LAST_TWO),
    """SELECT review_id, model, old.pred AS old_pred, new.pred AS new_pred,
              old.confidence AS old_confidence, new.confidence AS new_confidence
       FROM predictions old JOIN predictions new USING (review_id, model)
       WHERE old.release_id < new.release_id AND old.pred != new.pred""",
)

VOCABULARY_COVERAGE = build_query(
    published(REVIEWS, "true"),
    f"""SELECT release_id, {to_utc("posted_at")}::DATE AS posted_on, count(*) AS n_reviews,
               sum(n_terms)::BIGINT AS n_terms, sum(n_terms - n_matched)::BIGINT AS n_unknown,
               n_unknown / nullif(sum(n_terms), 0) AS unknown_share,
               count(*) FILTER (n_known = 0) AS n_bias_only
        FROM predictions WHERE model = 'tfidf' GROUP BY release_id, posted_on""",
)
