"""DuckDB reference SQL for the queries in `corpus`."""

from moodmill.plans.shared_sql import LABEL, RATED, build_query

_FIELD = r'(?:"(?:[^"]|"")*"|[^"\t][^\t]*|)'
_NAME = "['Negative', 'Neutral', 'Positive'][label + 1]"
_CLASS_SIZES = f"""sizes AS (
    SELECT label, count(doc_id) AS n_rows
    FROM (SELECT unnest([0, 1, 2]) AS label) LEFT JOIN ({RATED}) USING (label) GROUP BY label)"""

INGEST_PHRASE_FILES = build_query(
    rf"""lines AS (
        SELECT file_id, line_no,
               regexp_replace(raw_line, if(line_no = 1, '^\x{{feff}}|\r$', '\r$'), '', 'g') AS line
        FROM phrase_lines),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(?:\t{_FIELD})*') THEN [
                if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || chr(9), '({_FIELD})\t', 1)] END AS fields
        FROM lines),
    records AS (
        SELECT r.file_id, r.line_no, r.fields[list_position(h.fields, 'Phrase')] AS text,
               r.fields[list_position(h.fields, 'Sentiment')] AS rating,
               CASE WHEN list_has_all(h.fields, ['Phrase', 'Sentiment']) IS NOT TRUE
                        THEN 'bad_header'
                    WHEN len(r.fields) IS DISTINCT FROM len(h.fields) THEN 'malformed'
                    WHEN NOT regexp_full_match(rating, '-?[0-9]{{1,9}}') THEN 'bad_sentiment'
                    ELSE 'ok' END AS status
        FROM split r LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_id)
        WHERE r.line_no != 1 AND r.line != '')""",
    """SELECT file_id, line_no, status, if(status = 'ok', text, NULL) AS phrase,
              if(status = 'ok', rating, NULL)::INT AS sentiment
       FROM records""",
)

PHRASE_TSV_SCAN = (
    "SELECT phrase_id, coalesce(phrase, '') AS phrase, sentiment FROM phrases"
)

LABEL_COLLAPSE = f"""
    SELECT phrase_id, if(sentiment IS NULL, NULL, {LABEL}) AS label, {_NAME} AS label_name
    FROM phrases"""

CLASS_DISTRIBUTION = build_query(
    _CLASS_SIZES,
    f"""SELECT label, {_NAME} AS label_name, n_rows,
               100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS pct
        FROM sizes""",
)

HEAD_SAMPLE = """
    SELECT phrase_id, row_number() OVER (ORDER BY phrase_id) AS row_no, phrase, sentiment
    FROM phrases QUALIFY row_no <= 30000"""

CLASS_WEIGHTS = build_query(
    _CLASS_SIZES,
    """shares AS (
        SELECT *, (n + 4) // 5 AS n_test, n_test * n_rows // greatest(n, 1) AS whole,
               n_test * n_rows % greatest(n, 1) AS remainder
        FROM (SELECT *, sum(n_rows) OVER () AS n FROM sizes)),
    train AS (
        SELECT label, (n_rows - whole - (row_number() OVER (ORDER BY remainder DESC, label)
                                         <= n_test - sum(whole) OVER ())::INT)::BIGINT AS n_train
        FROM shares)""",
    """SELECT label, n_train, coalesce(sum(n_train) OVER () / nullif(3 * n_train, 0), 0) AS weight
       FROM train""",
)

MINIBATCH_ASSIGN = f"""
    SELECT epoch, phrase_id, row_number() OVER shuffled - 1 AS pos, pos // 256 AS batch_no
    FROM (SELECT unnest([1, 2, 3]) AS epoch, phrase_id FROM ({RATED}))
    WINDOW shuffled AS (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || phrase_id))"""
