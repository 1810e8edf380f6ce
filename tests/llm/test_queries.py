"""Validate corpus queries on a full dataset against reference SQL, held-out labels or round trips."""

from functools import partial
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodmill.llm import queries, queries_sql
from tests.llm.support import side_by_side
from tests.llm.test_bpe import TOKENIZER_PATH, encode_with_library
from tests.llm.test_pii import reference_pii_spans
from tests.support import assert_matches_sql, assert_rows, to_sorted_rows, run_sql

SQL_BY_QUERY = {
    "near_duplicate_groups": queries_sql.NEAR_DUPLICATE_GROUPS,
    "embedding_duplicates": queries_sql.EMBEDDING_DUPLICATES,
    "contamination": queries_sql.CONTAMINATION,
}
FITTED_QUERIES = [
    *("deduplicated_lines", "url_verdicts", "quality_scores", "personal_data_spans"),
    *("piece_ids", "bpe_digests"),
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    jobs = {
        name: partial(getattr(queries, name), spark, sample_dir)
        for name in [*SQL_BY_QUERY, *FITTED_QUERIES]
    }
    return side_by_side(spark, **jobs)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        to_sorted_rows(
            run_sql("SELECT doc_id, coalesce(text, '') FROM documents", sample_dir)
        )
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, sample_dir, name):
    assert_matches_sql(results[name], SQL_BY_QUERY[name], sample_dir)


def test_url_rule_list_takes_precedence_with_mined_rules_as_fallback(
    results, sample_dir
):
    rows = to_sorted_rows(results["url_verdicts"].select(range(5)))
    rule_list_verdicts = [(*row[:4], row[3] and row[4]) for row in rows]
    assert_rows(run_sql(queries_sql.URL_RULE_VERDICTS, sample_dir), rule_list_verdicts)
    assert {row[4] for row in rows} == {"allow", "block"}


def test_quality_predictions_are_accurate_on_held_out_labels(
    results, sample_dir, texts
):
    scores = results["quality_scores"].to_pandas()
    assert sorted(scores.doc_id) == sorted(texts) and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    labels = run_sql("FROM labels WHERE quality IS NOT NULL", sample_dir).to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() >= 0.9


def test_line_deduplication_removes_duplicates_and_keeps_most_distinct_lines(
    results, texts
):
    def extract_content_lines(documents) -> list[str]:
        lines = (line for text in documents for line in (text or "").split("\n"))
        return [line for line in lines if any(map(str.isalnum, line))]

    output_lines = extract_content_lines(
        results["deduplicated_lines"]["text"].to_pylist()
    )
    input_lines = extract_content_lines(texts.values())
    assert (
        len(output_lines)
        == len(set(output_lines) & set(input_lines))
        > 0.95 * len(set(input_lines))
    )


def test_tokenization_round_trips_every_document(results, texts):
    assert_rows(
        results["piece_ids"].select(["doc_id", "round_trips"]),
        [(i, True) for i in texts],
    )


def test_bpe_digests_match_tokenizers_library(results, texts):
    def compute_digests(ids: list[int], text: str) -> list[str]:
        return [
            sha256(data).hexdigest() for data in (np.array(ids, "<u4"), text.encode())
        ]

    encoded = zip(
        texts,
        encode_with_library(Tokenizer.from_file(TOKENIZER_PATH), list(texts.values())),
        strict=True,
    )
    expected = [
        (doc_id, len(ids), *compute_digests(ids, texts[doc_id]))
        for doc_id, ids in encoded
    ]
    assert_rows(results["bpe_digests"], expected)


def test_pii_spans_include_all_pattern_matches(results, texts):
    rows = results["personal_data_spans"].to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        matches = sorted(
            reference_pii_spans(texts[row["doc_id"]]), key=lambda match: match[1]
        )
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected_spans
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
