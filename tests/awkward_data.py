"""Generate a small test dataset covering edge cases.

All data is synthetic: the reviews are random words, and the malformed lines, request bodies and
vectors are intentional.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.tables import SCHEMAS

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
STOP_LIST = [
    "the",
    "a",
    "is",
    "of",
    "it",
    "the",
    "not",
    "very",
    "don't",
    "Film",
    "plot ",
]
WORDS_BY_GRADE = [
    ["awful", "hated", "dreadful"],
    ["boring", "bad", "not good"],
    ["average", "ordinary", "passable"],
    ["good", "enjoyable", "not bad"],
    ["wonderful", "loved", "very good"],
]
FILLERS = "the a is of it film films movie plot story acting scenes never so".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "123 !!!",
    "NA",
    "null",
    "None",
    "the of a",
    "  NOT very well-made! don't  ",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}t is O\N{KELVIN SIGN}",
    "caf\xe9 cafe\N{COMBINING ACUTE ACCENT}",
    "good\xa0plot\N{EM SPACE}bad\x1fstory\x85film\N{IDEOGRAPHIC SPACE}go\N{ZERO WIDTH SPACE}od",
    'say "hi"\tand\\ \\" ""\r\nbye\rnow\n',
    '"',
    "\\",
    "\r",
    "#not a comment",
    "\N{ZERO WIDTH NO-BREAK SPACE}bad \N{SLIGHTLY SMILING FACE} \N{CYRILLIC SMALL LETTER ZHE}",
    "twin alike twin alike",
    "neutralised neutralised",
    "colossal",
    "y" * 400 + "ing",
    "good bad good film " * 2000,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "null",
    '"good"',
    '{"text": "cut off',
    '{"text": "cut off"',
    "{'text': 'good'}",
    '{"text": null}',
    '{"text": 7}',
    '{"text": "7"}',
    '{"text": ["good"]}',
    '{"Text": "good"}',
    '[{"text": "good"}]',
    '{"text": "good"} trailing',
    '{"text": "good"}]',
    '{"text": "good"},{"text": "bad"}',
    '{"text": "good",}',
    '{"text": "good", "x": NaN}',
    '{"text": "good", "x": 01}',
    '{"text": "raw\ttab"}',
    '{"text": "bad \\q escape"}',
    '{"text": "bad", "text": "good"}',
    '{"text": "good", "text": 1}',
    '{"text": 1, "text": "good"}',
    '{"meta": {"text": "bad"}}',
    '{"meta": {"text": "bad", "text": 2}, "text": "good"}',
    ' {\n "text": "" \n}\r\n',
    '{"text": "good \\" NaN ,] \\\\"}',
]
# Valid request bodies with the text "good". Each exceeds one limit of Spark's JSON parser.
OVERSIZED_BODIES = [
    '{"text": "good' + " " * 21_000_000 + '"}',
    '{"deep": ' + "[" * 100_000 + "]" * 100_000 + ', "text": "good"}',
    '{"text": "good", "number": ' + "9" * 5001 + "}",
    '{"text": 1, "' + "n" * 50_001 + '": {"text": "bad"}, "t\\u0065xt": "g\\u006fod"}',
]
EDGE_CASE_FILES = [
    [
        "\N{ZERO WIDTH NO-BREAK SPACE}Sentiment\tPhrase\r",
        "3\tgood\r",
        "\r",
        "",
        "3\ttwo returns\r\r",
        "Sentiment\tPhrase",
        '4\t"tab\tand ""quotes"""',
        '4\t""',
        "2\t",
        '1\t"open',
        '1\t"closed" late',
        '1\t"""',
        '1\tinner "quote" \\',
        "2\tNA",
        "2",
        "2\ta\tb",
        " 2\tspace",
        "2.0\tdecimal",
        "+2\tplus",
        "-007\tnegative",
        "1234567890\ttoo long",
        "\N{ARABIC-INDIC DIGIT THREE}\tother digit",
        '"3"\tquoted rating',
        '2\t"' + 'long ""field"" ' * 5000 + '"',
    ],
    ['"Phrase"\tSentiment\tPhrase', "first\t1\tsecond"],
    ["phrase\tSentiment", "lower case\t1"],
    ['"Phrase\tSentiment', "open header\t1"],
    ["", "Phrase\tSentiment", "late header\t1"],
    ["Phrase\tSentiment"],
]
EDGE_CASE_CELLS = [
    None,
    [],
    [None],
    [(1, None), (None, 1.0), (-1, 2.0)],
    [(40, 0.0), (41, 0.0)],
    [(2, 1.5), (2, -1.5)],
    [(7, 3.0), (3, -4.0), (7, 1.0)],
    [(2**31 - 1, 0.5)],
]
# (run ID, request time in days after MONDAY, duration in days, rows, epochs, learning rate)
TIMED_REQUESTS = [
    (7, 1, 9, 0, 1, None),
    (8, 1, 2, None, 1, None),
    (9, 1, 1, -1, 1, None),
    (2, 3, 4, 1, 1, None),
    (1, 6.5, 1, None, 1, None),
    (4, 9, -1, 90, 1, 0.5),
    (5, 9, 0, 120, 1, None),
]


def make_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "stop_words": [(word,) for word in STOP_LIST],
        "phrases": _make_phrases(rng),
        "phrase_lines": _make_phrase_lines(rng),
        "reviews": [
            (5 * i, rng.choice([1, 1, 2, None]), _make_timestamp(rng), text)
            for i, text in enumerate(_make_long_texts(rng, 40))
        ],
        "review_edits": _make_review_edits(rng),
        "documents": list(enumerate(_make_long_texts(rng, 10))),
        "predict_requests": _make_predict_requests(rng),
        "train_requests": [
            (9, 0, 3, 0.3),
            (3, None, 2, None),
            (4, 1, None, None),
            (5, 90, 3, 0.8),
        ],
        "timed_train_requests": [
            (
                run_id,
                MONDAY + timedelta(days=offset_days),
                int(duration_days * 86_400),
                *parameters,
            )
            for run_id, offset_days, duration_days, *parameters in TIMED_REQUESTS
        ],
        "feature_rows": _make_feature_rows(rng),
        "embeddings": _make_embeddings(rng),
        **_make_releases(rng),
    }


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> None:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", SCHEMAS[name], rows)


def write_rows(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def _make_text(rng: random.Random, grade: int) -> str:
    words = rng.choices(FILLERS, k=rng.randint(0, 6)) + rng.choices(
        WORDS_BY_GRADE[grade], k=2
    )
    words.append(rng.choice(rng.choice(WORDS_BY_GRADE)))
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def _make_rated_text(rng: random.Random) -> tuple[str, int]:
    grade, noisy_grade = rng.choices(range(5), weights=[1, 2, 4, 2, 1], k=2)
    return _make_text(rng, grade), grade if rng.random() < 0.85 else noisy_grade


def _make_long_texts(rng: random.Random, count: int) -> list[str | None]:
    texts = [
        " ".join(_make_rated_text(rng)[0] for _ in range(rng.randint(1, 12)))
        for _ in range(count)
    ]
    return [*texts, texts[0], *EDGE_CASE_TEXTS]


def _make_timestamp(rng: random.Random) -> datetime | None:
    """Return a random timestamp that is often null or at a week boundary."""
    week_boundary = MONDAY + timedelta(weeks=1)
    random_times = [MONDAY + timedelta(days=rng.uniform(0, 21)) for _ in range(7)]
    return rng.choice(
        [None, week_boundary, week_boundary - timedelta(microseconds=1), *random_times]
    )


def _make_phrases(rng: random.Random) -> list[tuple]:
    rated_texts = [_make_rated_text(rng) for _ in range(240)]
    rated_texts += [
        (text, rng.choice([0, 2, 4, None, -1, 7])) for text in EDGE_CASE_TEXTS
    ] + rated_texts[:5]
    rng.shuffle(rated_texts)
    film_ids = [1, 1, 3, None]
    rows = [
        (
            i**3 - 50,
            rng.choice([i // 3, -i, None]),
            rng.choice(film_ids),
            _make_timestamp(rng),
            *row,
        )
        for i, row in enumerate(rated_texts)
    ]
    return rng.sample(rows, len(rows))


def _make_phrase_lines(rng: random.Random) -> list[tuple]:
    valid_file = [
        "Id\tPhrase\tSentiment",
        *("{}\t{}\t{}".format(i, *_make_rated_text(rng)) for i in range(200)),
    ]
    lines = [
        (10 * file_no - 20, line_no, line)
        for file_no, file in enumerate([*EDGE_CASE_FILES, valid_file])
        for line_no, line in enumerate(file, start=1)
    ]
    return [*rng.sample(lines, len(lines)), (999, 2, "no header\t1")]


def _make_review_edits(rng: random.Random) -> list[tuple]:
    edits = []
    for edit_id in rng.sample(range(1000), 60):
        withdrawn = rng.random() < 0.3
        text = None if withdrawn or rng.random() < 0.1 else _make_rated_text(rng)[0]
        review_id = rng.choice([0, 0, 0, 5, 10, 15, 20, 25, 30, 35, 1, 2, 3])
        edited_at = MONDAY + timedelta(days=rng.randint(0, 3))
        edits.append((edit_id, review_id, edited_at, withdrawn, text))
    return edits + edits[:5]


def _make_predict_requests(rng: random.Random) -> list[tuple]:
    valid_bodies = [
        json.dumps({"text": text}, ensure_ascii=rng.random() < 0.5)
        for text in _make_long_texts(rng, 30)
    ]
    requests = [
        (i, _make_timestamp(rng), _make_timestamp(rng) or MONDAY, body)
        for i, body in enumerate([*valid_bodies, *EDGE_CASE_BODIES])
    ]
    return requests + requests[::7]


def _make_feature_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for label in rng.choices(range(3), weights=[6, 3, 1], k=520):
        feature_indices = [label, *rng.choices(range(30), k=rng.randint(1, 5))]
        rows.append(
            (label, [(idx, round(rng.gauss(0.5, 1), 3)) for idx in feature_indices])
        )
    rows += [(rng.randrange(3), cells) for cells in EDGE_CASE_CELLS]
    rows += [
        (None, [(50, 1e200), (51, -1e200)]),
        (3, [(52, 1e-200)]),
        (-1, [(53, 1.0)]),
    ]
    return [(3 * i, *row) for i, row in enumerate(rows)]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    def make_vector(label: int) -> list[float]:
        return [rng.gauss(1.0 if i == label % 64 else 0.2, 0.5) for i in range(64)]

    rows = [
        (make_vector(label), label) for label in rng.choices([-3, 5, 5, 8, 100], k=150)
    ]
    rows += [
        rows[0],
        (make_vector(5), None),
        (None, 5),
        ([], 5),
        (make_vector(5)[1:], 5),
        ([0.0] * 64, 8),
    ]
    rows += [
        ([invalid_value, *make_vector(5)[1:]], 9)
        for invalid_value in (None, float("nan"), float("-inf"))
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_releases(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate three releases with some tied or extreme terms. The highest ID is not the latest."""

    def make_weights() -> list[float]:
        return [round(rng.gauss(0, 2), 3) for _ in range(3)]

    words = "aw hate dread bore bad not good averag ordinari passabl enjoy wonder love veri".split()
    words += "film movi plot stori act scene never so unseen".split()
    bigrams = ["not_good", "not_bad", "veri_good", "good_film", "colossal_unseen"]
    tables = {"model_releases": [], "tfidf_terms": [], "ngram_terms": []}
    for release_id, offset_days in ((2, 3), (9, 7), (4, 14)):
        published_at = MONDAY + timedelta(days=offset_days)
        tables["model_releases"].append(
            (release_id, published_at, 0.1, 0.1, -0.2, *make_weights())
        )
        vocabulary = rng.sample(words, 21)
        tfidf = [
            (word, round(rng.uniform(-0.5, 4), 3), *make_weights())
            for word in vocabulary
        ]
        tfidf += [("twin", 2.0, 1.0, -3.0, 0.0), ("alik", 2.0, 3.0, 1.0, 0.0)]
        tfidf += [
            ("neutralis", 0.0, 1.0, 2.0, 3.0),
            ("coloss", 1.0, 5000.0, -5000.0, 5000.0),
        ]
        ngram = [(term, *make_weights()) for term in rng.sample(words, 18) + bigrams]
        for name, terms in (("tfidf_terms", tfidf), ("ngram_terms", ngram)):
            tables[name] += [
                (release_id, term, i, *rest) for i, (term, *rest) in enumerate(terms)
            ]
    return tables
