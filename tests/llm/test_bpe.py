"""Tests for byte-level BPE. All texts and merge lists defined here are synthetic."""

import json
import os
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from moodmill import MoodmillError
from moodmill.llm.bpe import BREAK_ID, Decoder, Encoder, decode, encode, read_bpe_model
from moodmill.llm.byte_pieces import BREAK
from moodmill.llm.merges import MergeList, required_lookahead
from moodmill.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import make_text, table, add_conflicting_columns
from tests.support import assert_rows

TOKENIZER_PATH = str(resolve_tokenizer_path(None, "byte_bpe_50k.json"))
FUZZ_FRAGMENTS = [
    *"' s t re ve m ll d S r l 7 ½ ! _ é ß 中 \N{OWL} ́ <|endoftext|> <|end".split(),
    *[" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "​", "\0", "the"],
]
FUZZ_TEXTS = [
    "".join(Random(seed).choices(FUZZ_FRAGMENTS, k=seed % 40)) for seed in range(4000)
]
LONG_RUN_TEXTS = [
    "".join(Random(0).choices(alphabet, k=6000)) + "'s"
    for alphabet in (
        "a",
        "acgt",
        " ",
        " \n",
        "-=",
        "!'",
        "0123456789",
        "中文字",
        "\N{OWL}",
    )
]


@pytest.fixture(scope="module")
def model():
    return read_bpe_model()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def reference_bpe_encode(merges, piece: bytes) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    for left, right in merges:
        merged = []
        for token in tokens:
            if merged[-1:] == [left] and token == right:
                merged[-1] += token
            else:
                merged.append(token)
        tokens = merged
    return tokens


def make_merges(rng: Random) -> list[tuple[bytes, bytes]]:
    tokens, merges = [b"a", b"b"], []
    for _ in range(12):
        left, right = rng.choices(tokens[:5], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def test_token_ids_match_tokenizers_library(model, library):
    texts = [*FUZZ_TEXTS, *LONG_RUN_TEXTS, make_text(Random(0), 200_000)]
    assert Encoder(model).encode_all(
        pa.array(texts)
    ).to_pylist() == encode_with_library(library, texts)


def test_pretokenization_matches_library_across_unicode(model, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    assert Encoder(model).encode_all(
        pa.array(texts)
    ).to_pylist() == encode_with_library(library, texts)


@pytest.mark.parametrize("size", [1, 7, 300])
def test_streaming_encode_matches_library_with_bounded_buffer(model, library, size):
    texts = [
        "".join(FUZZ_TEXTS[: 60 * size]),
        *(run[-150 * size :] for run in LONG_RUN_TEXTS),
    ]
    stream = b"".join(text.encode() + BREAK for text in texts)
    encoder, emitted = Encoder(model), []
    for start in range(0, len(stream), size):
        emitted += encoder.feed(stream[start : start + size]).tolist()
        assert encoder.n_held < 500
    assert emitted == [
        token_id
        for ids in encode_with_library(library, texts)
        for token_id in (*ids, BREAK_ID)
    ]


def test_required_lookahead_accounts_for_chained_merges():
    merges = [(b"e", b"f"), (b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert required_lookahead(merges) == 5
    assert reference_bpe_encode(merges, b"abcde")[0] == b"a"
    assert reference_bpe_encode(merges, b"abcdef")[0] == b"ab"
    assert required_lookahead(merges[::-1]) == 1


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = Random(seed)
    merges = make_merges(rng)
    prefix = bytes(rng.choices(b"ab", k=60))
    tokens = reference_bpe_encode(merges, prefix)
    n_stable = sum(
        np.cumsum(list(map(len, tokens))) <= len(prefix) - required_lookahead(merges)
    )
    for suffix in map(bytes, product(b"ab", repeat=6)):
        extended_tokens = reference_bpe_encode(merges, prefix + suffix)
        assert extended_tokens[:n_stable] == tokens[:n_stable]

    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)]
    merge_list = MergeList(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    piece = bytes(rng.choices(b"ab", k=3000))
    actual = [vocabulary[token_id] for token_id in merge_list.tokens(piece)]
    assert actual == reference_bpe_encode(merges, piece)


def test_batch_and_streaming_decode_match_library(model, library):
    rng, decoder = Random(0), Decoder(model)
    candidate_ids = [*range(256), 447, 8582, 50256, 60000]
    id_sequences = [
        rng.choices(candidate_ids, k=length)
        for length in (*range(40), 70_000, 0, 65_000)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert (
        decoder.decode_all(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )
    for ids, text in zip(id_sequences[:40], expected, strict=False):
        emitted = [decoder.feed(np.array([token_id])) for token_id in ids]
        assert "".join(emitted) + decoder.feed(np.array([], int), final=True) == text


def test_round_trip_handles_nulls_duplicates_long_texts_and_column_conflicts(
    spark, model, library
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a<|endoftext|>",
        "\N{OWL} long" * 150_000,
        *FUZZ_TEXTS[:99],
    ]
    docs_df = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "ids"
    )
    encoded_df = docs_df.withColumn("ids", encode("text", model))
    decoded_df = encoded_df.select(decode("ids", model), "ids")
    assert_rows(
        decoded_df,
        [
            (None, None),
            *zip(texts[1:], encode_with_library(library, texts[1:]), strict=True),
        ],
    )
    assert docs_df.limit(0).select(encode("text", model)).isEmpty()

    invalid_utf8_ids = encode(expr("string(x'61ff62')"), model)
    malformed_df = spark.range(1).select(
        decode(invalid_utf8_ids, model), decode(expr("array(64, NULL, -1)"), model)
    )
    assert tuple(malformed_df.first()) == ("a�b", "a")


def test_rejects_incompatible_tokenizer_files(tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="not a byte-level"):
        read_bpe_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    config = json.loads(resolve_tokenizer_path(TOKENIZER_PATH, "").read_bytes())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="too early"):
        read_bpe_model(str(tmp_path / "reversed.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MoodmillError, match="TOKENIZER_DIR"):
        read_bpe_model()
