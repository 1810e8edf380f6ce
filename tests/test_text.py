import json
import random
import sys

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col

from moodmill import Cleaner
from moodmill.frames import create_small_df
from moodmill.functions import porter
from moodmill.functions.grams import ngram_bag, ngrams
from moodmill.functions.text import normalize, split_words
from moodmill.plans.shared_sql import STEMS, build_query
from tests.awkward_data import EDGE_CASE_TEXTS, STOP_LIST
from tests.brute_force import count_ngrams, extract_terms

# Words from Porter's paper, each with its stem after all five steps.
STEM_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc digitizer:digit conformabli:conform vileli:vile analogousli:analog
    vietnamization:vietnam operator:oper decisiveness:decis hopefulness:hope sensibiliti:sensibl
    triplicate:triplic formative:form electrical:electr goodness:good revival:reviv
    replacement:replac adjustment:adjust dependent:depend adoption:adopt communism:commun
    probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener
    oscillators:oscil
"""


def apply(spark, column, values, data_type="string"):
    df = create_small_df(spark, enumerate(values), f"i int, value {data_type}")
    return [value for _, value in sorted(df.select("i", column).collect())]


def test_stems_match_porter_paper():
    expected = dict(pair.split(":") for pair in STEM_EXAMPLES.split())
    assert {word: porter.stem(word) for word in expected} == expected


def test_stemmer_excludes_later_porter_revisions():
    stems = [porter.stem(word) for word in ("possibly", "analogy", "as")]
    assert stems == ["possibli", "analogi", "as"]


@given(st.text("abeilsty", min_size=1))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(porter.stem(word)) <= len(word)


def test_stems_match_sql_reference_on_random_words():
    rng = random.Random(1)
    suffixes = [*porter.STEP_2, *porter.STEP_3, *porter.STEP_4]
    suffixes += "s ies sses eed ed ing y e ll".split()
    words = [
        "".join(
            rng.choices("aeoyybllstwz", k=rng.randrange(6))
            + rng.choices(suffixes, k=count)
        )
        for count in rng.choices([1, 2], k=30_000)
    ]
    with duckdb.connect() as connection:
        connection.register("tokens", pa.table({"token": words}))
        stems = dict(connection.execute(build_query(STEMS, "FROM stems")).fetchall())
    assert {word: porter.stem(word) for word in words} == stems


def test_normalize_keeps_only_ascii_letters_and_unicode_whitespace(spark):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    expected = "".join(c for c in text.lower() if "a" <= c <= "z" or c.isspace())
    assert apply(spark, normalize("value"), [text, expected, None]) == [
        expected,
        expected,
        "",
    ]


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_normalize_ignores_the_locale(spark, language):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    text = "FILM\xa0\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T "
    text += "\N{LATIN CAPITAL LETTER I WITH GRAVE}"
    locale_class.setDefault(locale_class(language))
    try:
        assert apply(spark, normalize("value"), [text]) == ["film\xa0it "]
    finally:
        locale_class.setDefault(original_locale)


def test_split_words_ignores_trailing_buffer_bytes():
    sliced_texts = (
        pa.array([b"Good\xc2\xa0film ", b"\xff\xff"]).slice(0, 1).view(pa.string())
    )
    assert split_words(sliced_texts).to_pylist() == [["good", "film", ""]]


def test_english_cleaning(spark):
    examples = {
        "love loves loving loved": "love love love love",
        "This is NOT very good!": "not veri good",
        "I cannot, don't; it's": "cannot dont",
        "top-notch caf\xe9 10/10": "topnotch caf",
        "good\xa0plot": "good plot",
        "123 !!!": "",
        None: "",
    }
    cleaned_text = array_join(Cleaner.english().terms("value"), " ")
    assert apply(spark, cleaned_text, examples) == list(examples.values())


@pytest.mark.parametrize("stem", [True, False])
def test_bags_count_ngrams_in_order_of_first_occurrence(spark, stem):
    cleaner = Cleaner(Cleaner.from_stop_list(STOP_LIST).stop_words, stem)
    bags = apply(spark, ngram_bag(cleaner.terms("value"), (1, 3)), EDGE_CASE_TEXTS)
    for text, bag in zip(EDGE_CASE_TEXTS, bags, strict=True):
        terms = extract_terms(text, cleaner)
        assert bag == (
            len(terms),
            *(list(count_ngrams(terms, [order]).items()) for order in (1, 3)),
        )


def test_null_array_produces_empty_bag(spark):
    bags = apply(spark, ngram_bag("value", [2]), [None, ["x", "y"]], "array<string>")
    assert bags == [(0, []), (2, [("x_y", 1)])]


def test_too_few_terms_produce_no_ngrams(spark):
    trigrams = ngrams(col("value"), 3)
    actual = apply(spark, trigrams, [[], ["x"], list("xyzx")], "array<string>")
    assert actual == [[], [], ["x_y_z", "y_z_x"]]
