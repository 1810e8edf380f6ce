import os
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from sentencepiece import SentencePieceProcessor

from moodmill.llm.piece_model import PieceModel, read_piece_model
from moodmill.llm.trie import DoubleArrayTrie
from moodmill.llm.unigram import UnigramTokenizer, decode, encode
from tests.llm.support import make_text, table, add_conflicting_columns
from tests.support import assert_rows

TEXTS = [
    "Hello, world!",
    "  two spaces,\ta tab and an end \n",
    "<s> [INST] </s><0x41>",
    "\N{MAMMOTH} \N{EGYPTIAN HIEROGLYPH A001}\0é",
    make_text(Random(0), 40),
]


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def tokenizer(model):
    return UnigramTokenizer(model)


def make_toy_model(scores: dict[str, float]) -> PieceModel:
    surfaces = [*(bytes([byte]) for byte in range(256)), *map(str.encode, scores)]
    log_scores = np.array([0.0] * 256 + list(scores.values()))
    return PieceModel(
        surfaces, log_scores, list(range(256, len(surfaces))), np.arange(256), False
    )


def encode_as_pieces(model: PieceModel, text: str) -> list[bytes]:
    [ids] = UnigramTokenizer(model).encode(pa.array([text])).to_pylist()
    return [model.surfaces[piece_id] for piece_id in ids]


def test_prefers_highest_scoring_path_over_longest_match():
    model = make_toy_model(
        {"abc": -5, "ab": -1, "cd": -1, "d": -1, "a": -9, "b": -9, "c": -9}
    )
    assert encode_as_pieces(model, "abcdé") == [b"ab", b"cd", b"\xc3", b"\xa9"]


def test_ties_prefer_longer_last_piece_and_pieces_may_span_words():
    assert encode_as_pieces(make_toy_model({"a": -1, "aa": -1}), "aaa") == [b"a", b"aa"]
    assert encode_as_pieces(make_toy_model({"a": -1, " a": -1, "a a": -1}), "a a") == [
        b"a a"
    ]


def test_segmentation_has_maximum_score(model, tokenizer):
    scores = {
        model.surfaces[piece_id]: model.log_scores[piece_id]
        for piece_id in model.text_ids
    }

    @cache
    def compute_best_score(suffix: bytes) -> float:
        prefixes = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        )
        path_scores = (
            scores[prefix] + compute_best_score(suffix[len(prefix) :])
            for prefix in prefixes
        )
        return max(path_scores, default=-np.inf) if suffix else 0.0

    texts = ["Hello,   world!", *(make_text(Random(seed), 8) for seed in range(30))]
    for text, ids in zip(
        texts, tokenizer.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert model.log_scores[ids].sum() == approx(
            compute_best_score(f" {text}".encode())
        )


def test_ids_are_compatible_with_sentencepiece_library(tokenizer):
    path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    assert (
        reference_tokenizer.decode(tokenizer.encode(pa.array(TEXTS)).to_pylist())
        == TEXTS
    )
    assert (
        tokenizer.decode(pa.array(reference_tokenizer.encode(TEXTS))).to_pylist()
        == TEXTS
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \N{LOWER ONE EIGHTH BLOCK}a\n"), min_size=1
    )
)
def test_encode_decode_round_trip(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


@settings(deadline=None, database=None)
@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4), min_size=1), st.text("ab\0ÿc"))
def test_trie_finds_all_matches_at_every_offset(words, text):
    keys = [word.encode() for word in words]
    data = text.encode()
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    matches = trie.matches(np.frombuffer(data, np.uint8), np.arange(len(data), 0, -1))
    actual = [
        (offset, keys[key_id])
        for starts, key_ids in matches
        for offset, key_id in zip(starts, key_ids)
    ]
    expected = [
        (offset, key)
        for offset in range(len(data))
        for key in keys
        if data.startswith(key, offset)
    ]
    assert sorted(actual) == sorted(expected)


def test_column_functions_handle_null_empty_duplicate_and_long_texts(spark, tokenizer):
    texts = [None, "", *TEXTS, *TEXTS, make_text(Random(1), 400_000), "x" * 20_000]
    docs_df = add_conflicting_columns(table(spark, enumerate(texts)), "ids")
    encoded_df = docs_df.withColumn("ids", encode("text", tokenizer))
    assert_rows(encoded_df.select("doc_id", decode("ids", tokenizer)), enumerate(texts))
    assert_rows(
        encoded_df.filter("doc_id < 2").select("doc_id", "ids"), [(0, None), (1, [])]
    )
    assert encoded_df.filter("doc_id < 0").isEmpty()


def test_decode_skips_special_and_invalid_ids_and_replaces_malformed_utf8(
    tokenizer, model
):
    lead_byte_id = int(model.byte_ids[0xC3])
    ids = pa.array([[1, None, -5, 10**6, 2], [lead_byte_id]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == ["", "\N{REPLACEMENT CHARACTER}"]
