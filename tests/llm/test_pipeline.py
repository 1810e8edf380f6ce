"""End-to-end pipeline tests on a synthetic corpus with targeted cases for each stage."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moodmill.llm.piece_model import read_piece_model
from moodmill.llm.unigram import UnigramTokenizer
from tests.awkward_data import write_rows
from tests.llm.support import make_text, side_by_side, table, add_conflicting_columns
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_RANDOM = Random(0)
CLEAN_TEXTS = {
    i: f"{make_text(_RANDOM, _RANDOM.randint(20, 80))}\n{make_text(_RANDOM, 30)}"
    for i in range(300)
}
LOW_QUALITY_TEXTS = {
    i: "!! ".join(make_text(_RANDOM, 50).upper().split()) for i in range(300, 400)
}
QUESTION = make_text(_RANDOM, 20)
OWN_LINE = make_text(_RANDOM, 40)
BOOK = make_text(_RANDOM, 150_000)
INVOICES = "\n".join(f"Invoice {number}" for number in range(20_000))
BLANK, COPY, BORROWER, REFLOWED, LEAK = range(1000, 1005)
INJECTED_TEXTS = {
    BLANK: None,
    COPY: CLEAN_TEXTS[0],
    BORROWER: CLEAN_TEXTS[1].partition("\n")[0] + "\n" + OWN_LINE,
    REFLOWED: CLEAN_TEXTS[2].replace("\n", " ").replace(" ", "\n", 12),
    LEAK: f"{make_text(_RANDOM, 50)} {QUESTION}",
}


def write_input_folder(folder, texts: dict) -> str:
    documents = [
        (i, text, None, "hot", text and len(text)) for i, text in texts.items()
    ]
    labels = [(i, int(i in CLEAN_TEXTS)) for i in texts.keys() - INJECTED_TEXTS.keys()]
    write_rows(folder / "documents.parquet", DOCS_SCHEMA, documents + documents[:3])
    write_rows(folder / "labels.parquet", "doc_id bigint, quality int", labels)
    write_rows(
        folder / "benchmark.parquet", "item_id bigint, text string", [(1, QUESTION)]
    )
    return str(folder)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, output):
    corpus_dir = write_input_folder(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS,
    )
    empty_dir = write_input_folder(tmp_path_factory.mktemp("empty"), {})
    rows = [
        (None, text, None, None, None)
        for text in (None, "", CLEAN_TEXTS[5], BOOK, INVOICES)
    ]
    edge_case_df = add_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "score", "row", "kept", "n_words", "ids"
    )
    stages = {
        name: partial(stage, spark, edge_case_df, corpus_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    return side_by_side(
        spark,
        full=lambda: corpus_pipeline.run(spark, corpus_dir, str(output)),
        empty=lambda: corpus_pipeline.run(spark, empty_dir),
        **stages,
    )


def test_each_stage_removes_only_its_target_documents(results, output):
    expected_ids = set(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS)
    removed_ids_by_stage = [{*LOW_QUALITY_TEXTS, BLANK}, {COPY}, {REFLOWED}, {LEAK}]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=False
    ):
        stage_output = pq.read_table(output / name)
        expected_ids -= removed_ids
        assert set(stage_output["doc_id"].to_pylist()) == expected_ids, name
        assert stage_output.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]


def test_tokens_decode_to_retained_texts(results):
    tokens = results["full"].combine_chunks()
    texts = UnigramTokenizer(read_piece_model()).decode(tokens["ids"].chunk(0))
    expected = [
        (i, len(text), text) for i, text in (CLEAN_TEXTS | {BORROWER: OWN_LINE}).items()
    ]
    assert_rows(
        tokens.select(["doc_id", "n_chars"]).append_column("text", texts), expected
    )


def test_every_stage_handles_nulls_long_texts_and_extra_columns(results):
    quality_filtered, *unchanged, tokens = (
        results[name] for name, _ in corpus_pipeline.STAGES
    )
    assert (
        set(quality_filtered["text"].to_pylist()) - {BOOK, INVOICES} == {CLEAN_TEXTS[5]}
        and len(tokens) == 5
    )
    for docs in unchanged:
        assert_rows(
            docs.select(["text"]), zip([None, "", CLEAN_TEXTS[5], BOOK, INVOICES])
        )
    for name, _ in corpus_pipeline.STAGES:
        assert all(
            set(results[name][c].to_pylist()) == {c} for c in ("score", "row", "kept")
        )


def test_empty_corpus_produces_no_tokens(results):
    assert results["empty"].num_rows == 0
