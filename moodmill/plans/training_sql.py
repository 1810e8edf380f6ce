"""DuckDB reference SQL for the queries in `training` that use a fixed update schedule."""

from moodmill.plans.shared_sql import (
    RATED,
    descent,
    fine_tuning_ctes,
    build_query,
    training_ctes,
)

_BOTH_MODELS = "('tfidf', 'tfidf', 0.3), ('ngram', 'ngram', 0.3)"

GRADIENT_STEP = build_query(
    fine_tuning_ctes(RATED, step="1"), "SELECT * EXCLUDE (run) FROM trained"
)

LOSS_HISTORY = build_query(
    training_ctes(_BOTH_MODELS, epochs=20),
    "SELECT run AS model, epoch, loss, 0.3 * pow(0.98, epoch) AS lr FROM losses",
)

RESUMABLE_TRAINING = build_query(
    training_ctes("(0, 'tfidf', 0.3)", epochs=20), "SELECT * EXCLUDE (run) FROM trained"
)

MINIBATCH_DESCENT = build_query(
    """used AS MATERIALIZED (
        SELECT row_id AS doc_id, class_id AS label, cells AS given, count(*) OVER () AS n,
               n / (3 * count(*) OVER (PARTITION BY class_id)) AS weight
        FROM feature_rows WHERE class_id IN (0, 1, 2)),
    cells AS MATERIALIZED (
        SELECT 0 AS run, doc_id, idx::VARCHAR AS term, val
        FROM (SELECT doc_id, unnest(given, recursive := true) FROM used)
        WHERE idx >= 0 AND val IS NOT NULL
        UNION ALL SELECT 0, doc_id, '<bias>', 1 FROM used),
    start AS (
        SELECT 0 AS run, term, 0::DOUBLE AS w0, 0::DOUBLE AS w1, 0::DOUBLE AS w2
        FROM (SELECT term FROM cells UNION SELECT '<bias>')),
    shuffled AS (
        SELECT epoch, doc_id, label, weight,
               (row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || doc_id))
                - 1) // greatest(256, (n + 7) // 8) AS batch_no
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS epoch FROM used)),
    batches AS MATERIALIZED (
        SELECT epoch, (dense_rank() OVER (ORDER BY epoch, batch_no))::INT AS step, doc_id, label,
               weight / count(*) OVER (PARTITION BY epoch, batch_no) AS share
        FROM shuffled),
    rates AS MATERIALIZED (
        SELECT DISTINCT 0 AS run, step, 0.1 * pow(0.98, epoch - 1) AS rate FROM batches)""",
    descent(0.001),
    "SELECT replace(term, '<bias>', '-1')::INT AS idx, * EXCLUDE (run, term) FROM trained",
)
