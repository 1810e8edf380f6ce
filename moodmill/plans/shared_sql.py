"""Shared SQL fragments for the DuckDB reference queries.

Most functions return common table expressions (CTEs). They reimplement the logic from scratch and
share no code with the Spark implementation, so comparing the results is an independent check.
"""

PHRASES = "SELECT phrase_id AS doc_id, phrase AS text, * FROM phrases"
REVIEWS = "SELECT review_id AS doc_id, review_text AS text, * FROM reviews"
DOCUMENTS = "SELECT doc_id, text FROM documents"
LABEL = "CASE WHEN sentiment = 2 THEN 1 WHEN sentiment IN (3, 4) THEN 2 ELSE 0 END"
RATED = f"SELECT *, {LABEL} AS label FROM ({PHRASES}) WHERE sentiment IS NOT NULL"
IS_CURRENT_RELEASE = "release_id = (SELECT max(release_id) FROM model_releases)"

STOP_SET = """stop_set AS (
    SELECT DISTINCT word FROM stop_words
    WHERE word NOT IN ('not', 'no', 'nor', 'never', 'nothing', 'nobody', 'nowhere', 'neither',
                       'very', 'too', 'so', 'more', 'most', 'less', 'least', 'quite', 'rather',
                       'really', 'truly', 'just', 'only'))"""

# Unicode's White_Space characters and the four ASCII separators.
WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Porter stemmer conditions as regexes. A consonant y is marked as Y during stemming.
_M_ABOVE_0 = "[aeiouy][^aeiouy]"
_M_ABOVE_1 = f"{_M_ABOVE_0}.*{_M_ABOVE_0}"
_SHORT_STEM_PATTERN = "^[^aeiouy]+[aeiouy][^aeiouywxY]"
_STEP_2 = """MAP {
    'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
    'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize',
    'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive', 'fulness': 'ful',
    'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'}"""
_STEP_3 = """MAP {
    'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '',
    'ness': ''}"""
_STEP_4 = (
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize"
)


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def normalized(text_col: str) -> str:
    return f"regexp_replace(lower(coalesce({text_col}, '')), '[^a-z{WHITE_SPACE}]', '', 'g')"


def to_utc(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))"


def tokens(texts_sql: str) -> str:
    """Return the ``texts`` and ``tokens`` (doc_id, pos, token) CTEs."""
    return f"""texts AS MATERIALIZED ({texts_sql}),
    tokens AS MATERIALIZED (
        SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS token
        FROM (SELECT doc_id, regexp_extract_all({normalized("text")}, '[a-z]+') AS words
              FROM texts))"""


def _split_suffix(source: str, suffixes: str) -> str:
    """Return a subquery splitting each word in `source` into a base and longest matching suffix."""
    return f"""(SELECT token, w, regexp_extract(w, '(' || {suffixes} || ')$') AS suffix,
                       left(w, length(w) - length(suffix)) AS base FROM {source})"""


def _replace_suffix(source: str, rules: str) -> str:
    return f"""SELECT token, if(suffix != '' AND regexp_matches(base, '{_M_ABOVE_0}'),
                                base || {rules}[suffix], w) AS w
               FROM {_split_suffix(source, f"array_to_string(map_keys({rules}), '|')")}"""


STEMS = rf"""marked AS (
        SELECT token,
               regexp_replace(regexp_replace(token, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w
        FROM (SELECT DISTINCT token FROM tokens)),
    step_1a AS MATERIALIZED (
        SELECT token, regexp_replace(w, '(ss|i)es$|([^s])s$', '\1\2') AS w FROM marked),
    step_1b AS MATERIALIZED (
        SELECT token, CASE
            WHEN suffix = 'eed' THEN if(regexp_matches(base, '{_M_ABOVE_0}'), base || 'ee', w)
            WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy]') THEN w
            WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
            WHEN lower(base[-1]) = lower(base[-2]) AND regexp_matches(base, '[^aeiouylsz]$')
                THEN base[:-2]
            WHEN regexp_matches(base, '{_SHORT_STEM_PATTERN}$') THEN base || 'e'
            ELSE base END AS w
        FROM {_split_suffix("step_1a", "'eed|ed|ing'")}),
    step_1c AS MATERIALIZED (
        SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b),
    step_2 AS MATERIALIZED ({_replace_suffix("step_1c", _STEP_2)}),
    step_3 AS MATERIALIZED ({_replace_suffix("step_2", _STEP_3)}),
    step_4 AS MATERIALIZED (
        SELECT token, if(regexp_matches(base, '{_M_ABOVE_1}')
                         AND (suffix != 'ion' OR base[-1] IN ('s', 't')), base, w) AS w
        FROM {_split_suffix("step_3", f"'{_STEP_4}'")}),
    step_5a AS MATERIALIZED (
        SELECT token, if(regexp_matches(w, '{_M_ABOVE_0}.*e$')
                         AND NOT regexp_matches(w, '{_SHORT_STEM_PATTERN}e$'), w[:-2], w) AS w
        FROM step_4),
    stems AS (
        SELECT token, CASE WHEN length(token) < 3 THEN token
            WHEN w LIKE '%ll' AND regexp_matches(w, '{_M_ABOVE_1}') THEN lower(w[:-2])
            ELSE lower(w) END AS stem
        FROM step_5a)"""


def cleaning_ctes(texts_sql: str) -> str:
    """Extend `tokens` with ``terms``, ``docs``, ``grams``, ``bags`` and ``counts``.

    ``docs`` includes n_terms, and ``grams`` contains n-grams up to order 3.
    """
    return f"""{tokens(texts_sql)}, {STOP_SET}, {STEMS},
    terms AS MATERIALIZED (
        SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1)::INT AS pos,
               stem AS term
        FROM tokens JOIN stems USING (token) WHERE token NOT IN (SELECT word FROM stop_set)),
    docs AS (
        SELECT texts.*, coalesce(n, 0) AS n_terms
        FROM texts LEFT JOIN (SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL) USING (doc_id)),
    grams AS (
        SELECT * FROM (
            SELECT doc_id, unnest([1, 2, 3]) AS gram_order, pos,
                   unnest([a, a || '_' || b, a || '_' || b || '_' || c]) AS term
            FROM (SELECT doc_id, pos, term AS a,
                         lead(term) OVER run AS b, lead(term, 2) OVER run AS c
                  FROM terms WINDOW run AS (PARTITION BY doc_id ORDER BY pos)))
        WHERE term IS NOT NULL),
    bags AS (
        SELECT doc_id, gram_order, term, n_terms, count(*) AS n
        FROM grams JOIN docs USING (doc_id) GROUP BY ALL),
    counts AS (
        SELECT term, gram_order, sum(n)::BIGINT AS cf, count(*) AS df,
               ln((SELECT count(*) FROM texts) / (count(*) + 1)) AS idf
        FROM bags GROUP BY term, gram_order)"""


_L2_NORMALIZED = (
    "coalesce(raw_val / nullif(sqrt(sum(raw_val * raw_val) OVER doc), 0), 0) AS val"
)


def feature_ctes(texts_sql: str) -> str:
    """Extend `cleaning_ctes` with both models' fitted ``vocabulary`` and L2-normalized ``features``."""
    return f"""{cleaning_ctes(texts_sql)},
    vocabulary AS (
        SELECT 'tfidf' AS model, term, idf FROM counts WHERE gram_order = 1 AND cf >= 3
        UNION ALL SELECT 'ngram', term, NULL FROM counts WHERE gram_order <= 2 AND cf >= 5),
    features AS MATERIALIZED (
        SELECT *, {_L2_NORMALIZED}
        FROM (SELECT *, coalesce(idf * n / n_terms, n) AS raw_val
              FROM bags JOIN vocabulary USING (term))
        WINDOW doc AS (PARTITION BY model, doc_id))"""


def softmax(logits: str) -> str:
    """Return a SELECT that adds p0 to p2, pred and confidence to `logits` (columns z0 to z2)."""
    return f"""SELECT *, greatest(p0, p1, p2) AS confidence,
               CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS pred
        FROM (SELECT *, greatest(z0, z1, z2) AS peak,
                     exp(z0 - peak) + exp(z1 - peak) + exp(z2 - peak) AS total,
                     exp(z0 - peak) / total AS p0, exp(z1 - peak) / total AS p1,
                     exp(z2 - peak) / total AS p2
              FROM {logits})"""


def published(texts_sql: str, release_filter: str = IS_CURRENT_RELEASE) -> str:
    """Extend `cleaning_ctes` with the selected releases' ``weights``, ``features`` and ``predictions``."""
    return f"""{cleaning_ctes(texts_sql)},
    biases AS (
        SELECT * FROM (
            SELECT release_id, 'tfidf' AS model,
                   tfidf_b_negative AS b0, tfidf_b_neutral AS b1, tfidf_b_positive AS b2
            FROM model_releases
            UNION ALL
            SELECT release_id, 'ngram', ngram_b_negative, ngram_b_neutral, ngram_b_positive
            FROM model_releases)
        WHERE {release_filter}),
    weights AS (
        SELECT release_id, model, term, idx, idf,
               w_negative AS w0, w_neutral AS w1, w_positive AS w2
        FROM (SELECT *, 'tfidf' AS model FROM tfidf_terms
              UNION ALL BY NAME SELECT *, 'ngram' AS model FROM ngram_terms)
        WHERE {release_filter}),
    features AS MATERIALIZED (
        SELECT *, {_L2_NORMALIZED}
        FROM (SELECT *, coalesce(idf * n / n_terms, n) AS raw_val
              FROM bags JOIN weights USING (term))
        WINDOW doc AS (PARTITION BY release_id, model, doc_id)),
    logits AS (
        SELECT doc_id, release_id, model, count(term) AS n_known, coalesce(sum(n), 0) AS n_matched,
               b0 + coalesce(sum(val * w0), 0) AS z0, b1 + coalesce(sum(val * w1), 0) AS z1,
               b2 + coalesce(sum(val * w2), 0) AS z2
        FROM (SELECT doc_id, biases.* FROM texts, biases)
        LEFT JOIN features USING (doc_id, release_id, model)
        GROUP BY doc_id, release_id, model, b0, b1, b2),
    predictions AS (SELECT * FROM ({softmax("logits")}) JOIN docs USING (doc_id)),
    words AS (
        SELECT *, (row_number() OVER (PARTITION BY doc_id ORDER BY strength DESC, term))::INT
                  AS term_rank
        FROM (SELECT doc_id, term, w0 * raw_val AS s0, w1 * raw_val AS s1, w2 * raw_val AS s2,
                     greatest(abs(s0), abs(s1), abs(s2)) AS strength
              FROM features WHERE model = 'tfidf')),
    verdicts AS (
        SELECT doc_id, release_id,
               t.pred AS tfidf_pred, t.confidence AS tfidf_confidence, t.p0 AS tfidf_p_negative,
               t.p1 AS tfidf_p_neutral, t.p2 AS tfidf_p_positive,
               n.pred AS ngram_pred, n.confidence AS ngram_confidence, n.p0 AS ngram_p_negative,
               n.p1 AS ngram_p_neutral, n.p2 AS ngram_p_positive
        FROM predictions t JOIN predictions n USING (doc_id, release_id)
        WHERE t.model = 'tfidf' AND n.model = 'ngram'),
    explained AS (
        SELECT verdicts.* EXCLUDE (release_id, tfidf_confidence, ngram_confidence),
               coalesce(listed, '') AS top_words, top_score
        FROM verdicts LEFT JOIN (
            SELECT doc_id, string_agg(term, ' ' ORDER BY term_rank) AS listed,
                   max(strength) AS top_score
            FROM words WHERE term_rank <= 15 GROUP BY doc_id) USING (doc_id))"""


def descent(l2_penalty: float) -> str:
    """Return gradient descent CTEs with per-step (``descent``) and final (``trained``) weights.

    Requires ``start`` (run, term, w0, w1, w2), ``cells`` (run, doc_id, term, val) with the bias
    as a term of value 1, ``batches`` (step, doc_id, label, share) and ``rates`` (run, step, rate).
    """
    logits = """(SELECT run, doc_id, label, share,
                        sum(val * w0) AS z0, sum(val * w1) AS z1, sum(val * w2) AS z2
                 FROM descent JOIN cells USING (run, term) JOIN batches USING (doc_id)
                 WHERE batches.step = descent.step + 1 GROUP BY ALL)"""
    decay_factor = f"if(term = '<bias>', 1, 1 - rate * {l2_penalty}::DOUBLE)"
    return f"""descent AS (
        SELECT run, 0 AS step, term, w0, w1, w2, NULL::DOUBLE AS cross_entropy FROM start
        UNION ALL
        SELECT run, rates.step, term, (w0 + rate * coalesce(g0, 0)) * {decay_factor},
               (w1 + rate * coalesce(g1, 0)) * {decay_factor}, (w2 + rate * coalesce(g2, 0)) * {decay_factor},
               if(term = '<bias>', gradient.loss, NULL)
        FROM descent JOIN rates USING (run) LEFT JOIN (
            SELECT run, term, sum(share * ((label = 0)::INT - p0) * val) AS g0,
                   sum(share * ((label = 1)::INT - p1) * val) AS g1,
                   sum(share * ((label = 2)::INT - p2) * val) AS g2,
                   sum(share * -ln([p0, p1, p2][label + 1] + 1e-15)) AS loss
            FROM ({softmax(logits)}) JOIN cells USING (run, doc_id) GROUP BY ALL
        ) gradient USING (run, term)
        WHERE rates.step = descent.step + 1),
    trained AS (
        SELECT run, term, w0 AS w_negative, w1 AS w_neutral, w2 AS w_positive FROM descent
        WHERE step = (SELECT max(step) FROM descent)),
    losses AS (
        SELECT run, step AS epoch, sum(cross_entropy) + {l2_penalty}::DOUBLE / 2
               * sum(if(term = '<bias>', 0, w0 * w0 + w1 * w1 + w2 * w2)) AS loss
        FROM descent WHERE step > 0 GROUP BY ALL)"""


def fine_tuning_ctes(texts_sql: str, step: str) -> str:
    """Return CTEs that fine-tune the current TF-IDF model; `step` is SQL for a row's batch number."""
    return f"""{published(texts_sql)},
    start AS (
        SELECT 0 AS run, term, w0, w1, w2 FROM weights WHERE model = 'tfidf'
        UNION ALL SELECT 0, '<bias>', b0, b1, b2 FROM biases WHERE model = 'tfidf'),
    cells AS MATERIALIZED (
        SELECT 0 AS run, doc_id, term, val FROM features WHERE model = 'tfidf'
        UNION ALL SELECT 0, doc_id, '<bias>', 1 FROM texts),
    batches AS MATERIALIZED (
        SELECT *, 1 / (3 * count(*) OVER (PARTITION BY step, label)) AS share
        FROM (SELECT ({step})::INT AS step, doc_id, label FROM texts)),
    rates AS MATERIALIZED (SELECT DISTINCT 0 AS run, step, 0.3::DOUBLE AS rate FROM batches),
    {descent(0.0005)}"""


def training_ctes(runs_sql: str, epochs: int) -> str:
    """Return CTEs that run full-batch gradient descent on all labeled phrases.

    `runs_sql` is a VALUES list of (run, model, initial learning rate).
    """
    return f"""{feature_ctes(RATED)},
    runs(run, model, first_rate) AS (VALUES {runs_sql}),
    start AS (
        SELECT run, term, 0::DOUBLE AS w0, 0::DOUBLE AS w1, 0::DOUBLE AS w2
        FROM (SELECT run, term FROM runs JOIN vocabulary USING (model)
              UNION ALL SELECT run, '<bias>' FROM runs)),
    cells AS MATERIALIZED (
        SELECT run, doc_id, term, val FROM runs JOIN features USING (model)
        UNION ALL SELECT run, doc_id, '<bias>', 1 FROM runs, texts),
    steps AS (SELECT unnest(generate_series(1, {epochs}))::INT AS step),
    batches AS MATERIALIZED (
        SELECT step, doc_id, label, 1 / (3 * count(*) OVER (PARTITION BY step, label)) AS share
        FROM steps, texts),
    rates AS MATERIALIZED (
        SELECT run, step, first_rate::DOUBLE * pow(0.98, step - 1) AS rate FROM runs, steps),
    {descent(0.0005)}"""
