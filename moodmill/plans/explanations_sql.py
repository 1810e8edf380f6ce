"""DuckDB reference SQL for the queries in `explanations`."""

from moodmill.plans.shared_sql import REVIEWS, published, build_query

_SCORES = "s0 AS s_negative, s1 AS s_neutral, s2 AS s_positive"

WORD_CONTRIBUTIONS = build_query(
    published(REVIEWS), f"SELECT doc_id AS review_id, term, {_SCORES} FROM words"
)

TOP_WORDS = build_query(
    published(REVIEWS),
    f"SELECT doc_id AS review_id, term_rank, term, {_SCORES} FROM words WHERE term_rank <= 15",
)

WORD_INFLUENCE = build_query(
    published(REVIEWS),
    """SELECT doc_id AS review_id, term_rank, term, 100 * s0 / peak AS pct_negative,
              100 * s1 / peak AS pct_neutral, 100 * s2 / peak AS pct_positive
       FROM (SELECT *, greatest(max(strength) OVER (PARTITION BY doc_id), 0.001) AS peak FROM words)
       WHERE term_rank <= 15""",
)

FILM_TOP_WORDS = build_query(
    published(f"{REVIEWS} WHERE film_id IS NOT NULL"),
    """totals AS (
        SELECT film_id, term, sum(s2 - s0) AS net, count(*) AS n_reviews
        FROM words JOIN texts USING (doc_id) GROUP BY ALL)""",
    """SELECT film_id,
              (row_number() OVER (PARTITION BY film_id ORDER BY round(abs(net), 9) DESC, term))::INT
              AS term_rank, term, net, n_reviews
       FROM totals QUALIFY term_rank <= 15""",
)

TOP_CLASS_TERMS = build_query(
    published(REVIEWS),
    """totals AS (
        SELECT model, label, term, sum(push) AS total_push, count(*) AS n_reviews
        FROM (SELECT model, term, unnest([0, 1, 2]) AS label, val * unnest([w0, w1, w2]) AS push
              FROM features)
        GROUP BY ALL)""",
    """SELECT model, label, (row_number() OVER ranking)::INT AS term_rank,
              term, total_push, n_reviews
       FROM totals
       WINDOW ranking AS (PARTITION BY model, label ORDER BY round(total_push, 9) DESC, term)
       QUALIFY term_rank <= 50""",
)
