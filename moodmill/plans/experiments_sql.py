"""DuckDB reference SQL for the only query in `experiments` with a fixed update schedule."""

from moodmill.plans.shared_sql import build_query, training_ctes

_RUNS = "(10, 'ngram', 0.01), (100, 'ngram', 0.1), (300, 'ngram', 0.3), (1000, 'ngram', 1.0)"

LEARNING_RATE_SWEEP = build_query(
    training_ctes(_RUNS, epochs=20), "SELECT run AS rate_milli, epoch, loss FROM losses"
)
