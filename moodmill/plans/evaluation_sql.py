"""DuckDB reference SQL for the queries in `evaluation` that do not use the train/test split."""

from moodmill.plans.shared_sql import RATED, published, build_query

_LOSS = "-ln([p0, p1, p2][label + 1] + 1e-15)"

RELEASE_ACCURACY = build_query(
    published(RATED, "true"),
    "commonest AS (SELECT max(n) FROM (SELECT count(*) AS n FROM texts GROUP BY label))",
    """SELECT release_id, model, count(doc_id) AS n_rows,
              count(*) FILTER (pred = label) AS n_correct,
              n_correct / nullif(n_rows, 0) AS accuracy,
              (FROM commonest) / nullif(count(doc_id), 0) AS majority_share
       FROM biases LEFT JOIN predictions USING (release_id, model) GROUP BY release_id, model""",
)

WEIGHTED_LOG_LOSS = build_query(
    published(RATED),
    f"""class_weights AS (
        SELECT label, sum(count(*)) OVER () / (3 * count(*)) AS weight FROM texts GROUP BY label),
    entropies AS (
        SELECT model, count(*) AS n, avg(weight * {_LOSS}) AS cross_entropy
        FROM predictions JOIN class_weights USING (label) GROUP BY model),
    squares AS (SELECT model, sum(w0 * w0 + w1 * w1 + w2 * w2) AS total FROM weights GROUP BY 1)""",
    """SELECT model, coalesce(n, 0) AS n_rows, cross_entropy,
              0.0005 / 2 * coalesce(total, 0) AS l2_term, cross_entropy + l2_term AS loss
       FROM biases LEFT JOIN entropies USING (model) LEFT JOIN squares USING (model)""",
)

CONFUSION_MATRIX = build_query(
    published(RATED),
    """grid AS (
        SELECT *, unnest([0, 1, 2]) AS pred
        FROM (SELECT model, unnest([0, 1, 2]) AS label FROM biases)),
    tally AS (
        SELECT model, label, pred, count(doc_id) AS n_rows
        FROM grid LEFT JOIN predictions USING (model, label, pred) GROUP BY ALL)""",
    """SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY model, label), 0) AS share_of_label,
              n_rows / nullif(sum(n_rows) OVER (PARTITION BY model, pred), 0) AS share_of_pred
       FROM tally""",
)

CALIBRATION_BINS = build_query(
    published(RATED),
    """SELECT model, least(floor(10 * confidence), 9)::INT AS bin_no, count(*) AS n_rows,
              avg(confidence) AS mean_confidence, avg((pred = label)::INT) AS accuracy,
              sum(sum((pred = label)::INT)) OVER upwards / sum(count(*)) OVER upwards
              AS accuracy_from_bin
       FROM predictions GROUP BY model, bin_no
       WINDOW upwards AS (PARTITION BY model ORDER BY bin_no DESC)""",
)

ROC_PR_AREAS = build_query(
    published(RATED),
    """scores AS (
        SELECT model, label AS truth, unnest([0, 1, 2]) AS class, round(unnest([p0, p1, p2]), 9) p
        FROM predictions),
    placed AS (
        SELECT model, class AS label, truth = class AS is_hit,
               count_if(NOT is_hit) OVER (curve ORDER BY p)
                   - count_if(NOT is_hit) OVER (PARTITION BY model, class, p) / 2 AS n_beaten,
               avg(is_hit::INT) OVER (curve ORDER BY p DESC) AS share
        FROM scores WINDOW curve AS (PARTITION BY model, class))""",
    """SELECT model, label,
              count(*) FILTER (is_hit) AS n_label, count(*) FILTER (NOT is_hit) AS n_other,
              sum(n_beaten) FILTER (is_hit) / nullif(n_label * n_other, 0) AS roc_auc,
              avg(share) FILTER (is_hit) AS average_precision
       FROM (SELECT model, unnest([0, 1, 2]) AS label FROM biases)
       LEFT JOIN placed USING (model, label) GROUP BY model, label""",
)

ACCURACY_BY_FILM = build_query(
    published(RATED),
    f"""SELECT film_id, model, count(*) AS n_rows, count(DISTINCT sentence_id) AS n_sentences,
               avg((pred = label)::INT) AS accuracy, avg({_LOSS}) AS mean_loss
        FROM predictions GROUP BY ALL""",
)

NEGATION_ACCURACY = build_query(
    published(RATED),
    """negations AS (
        SELECT doc_id FROM tokens
        WHERE token IN ('not', 'no', 'nor', 'never', 'nothing', 'nobody', 'nowhere', 'neither')),
    outcomes AS (
        SELECT doc_id IN (FROM negations) AS negated,
               list_max([band FOR band IN [0, 1, 3, 10, 30] IF band <= n_terms]) AS min_terms,
               tfidf_pred = label AS by_tfidf, ngram_pred = label AS by_ngram
        FROM verdicts JOIN docs USING (doc_id))""",
    """SELECT negated, min_terms, count(*) FILTER (by_tfidf AND by_ngram) AS n_both,
              count(*) FILTER (by_tfidf AND NOT by_ngram) AS n_tfidf_only,
              count(*) FILTER (by_ngram AND NOT by_tfidf) AS n_ngram_only,
              count(*) FILTER (NOT by_tfidf AND NOT by_ngram) AS n_neither
       FROM outcomes GROUP BY ALL""",
)

COSTLIEST_ERRORS = build_query(
    published(RATED),
    "errors AS (SELECT *, [p0, p1, p2][label + 1] AS p_label FROM predictions WHERE pred != label)",
    """SELECT model, label, (row_number() OVER ranking)::INT AS error_rank, phrase_id, pred, p_label
       FROM errors
       WINDOW ranking AS (PARTITION BY model, label ORDER BY round(p_label, 9), phrase_id)
       QUALIFY error_rank <= 100""",
)
