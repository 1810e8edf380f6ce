from collections import Counter
from random import Random

import pytest

from moodmill.frames import create_small_df
from moodmill.functions.grams import ngram_bag
from moodmill.operators.sieve import drop_rare_grams
from moodmill.operators.vocabulary import fit_vocabulary, compute_gram_statistics
from moodmill.session import MAX_BROADCAST_BYTES
from moodmill.workspace import checkpoint
from tests.support import assert_rows, to_sorted_rows, settings

ORDERS = (1, 2, 3)
_RANDOM = Random(0)
TEXTS = [
    *(
        [f"w{int(3000 ** _RANDOM.random())}" for _ in range(doc_id % 30)]
        for doc_id in range(6000)
    ),
    ["again"] * 700,
    None,
]
COUNTS = Counter(
    "_".join(terms[start : start + order])
    for terms in filter(None, TEXTS)
    for order in ORDERS
    for start in range(len(terms) - order + 1)
)


@pytest.fixture(scope="module")
def docs(spark):
    texts_df = create_small_df(
        spark, enumerate(TEXTS), "doc_id bigint, terms array<string>"
    )
    return checkpoint(
        texts_df.repartition(5).select(
            "doc_id", ngram_bag("terms", ORDERS).alias("bag")
        )
    )


@pytest.mark.parametrize(
    ("min_freq", "n_counters"), [(2, 1 << 22), (5, 1), (300, 1 << 18)]
)
def test_prefilter_preserves_frequent_counts_and_drops_most_rare_ngrams(
    docs, min_freq, n_counters
):
    filtered_df = drop_rare_grams(docs, ORDERS, min_freq, n_counters)
    retained_counts = dict(
        to_sorted_rows(
            compute_gram_statistics(filtered_df, ORDERS).select("term", "cf")
        )
    )
    frequent = {ngram for ngram, count in COUNTS.items() if count >= min_freq}
    assert (
        frequent <= retained_counts.keys() and retained_counts.items() <= COUNTS.items()
    )
    false_positive_rate = (len(retained_counts) - len(frequent)) / (
        len(COUNTS) - len(frequent)
    )
    assert false_positive_rate < (1 / 3 if n_counters == 1 else 1 / 20)


def test_prefilter_preserves_vocabulary_and_indices(docs):
    expected_df = fit_vocabulary(docs, (2, 1, 3), 5, numbered=True)
    assert_rows(
        fit_vocabulary(docs, (2, 1, 3), 5, numbered=True, sieve=True),
        to_sorted_rows(expected_df),
    )


def test_prefilter_preserves_documents_and_lengths(docs):
    filtered_df = drop_rare_grams(docs, ORDERS, 1000).select("doc_id", "bag.n_terms")
    assert_rows(
        filtered_df, [(doc_id, len(terms or [])) for doc_id, terms in enumerate(TEXTS)]
    )
    assert drop_rare_grams(docs.filter("doc_id < 0"), ORDERS, 5).isEmpty()


def test_prefilter_is_skipped_when_ineffective(spark, docs):
    large_df = spark.range(10**12).selectExpr("array(string(id)) AS terms")
    bags_df = large_df.select(ngram_bag("terms", ORDERS).alias("bag"))
    assert drop_rare_grams(bags_df, ORDERS, 5) is bags_df
    assert drop_rare_grams(docs, ORDERS, 1) is docs
    with settings(spark, {MAX_BROADCAST_BYTES.key: 100}):
        assert drop_rare_grams(docs, ORDERS, 5, n_counters=1 << 20) is docs
