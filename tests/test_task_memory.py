"""Peak Python memory usage within a Spark task."""

import tracemalloc
from collections.abc import Callable
from itertools import product
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from moodmill import Descent, Recipe
from moodmill.functions import grams, text
from moodmill.functions.term_table import TermTable
from moodmill.operators import sieve
from moodmill.operators.features import NGRAM, TFIDF, Featurizer
from moodmill.training import kernels
from moodmill.training.fitting import TrainingTask, fit_model
from moodmill.training.shards import ShardLayout, Shard
from tests.support import settings


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shard_does_not_copy_input_vectors():
    layout = ShardLayout(n_shards=1, n_classes=3)
    buffer = layout.records(np.arange(20_000), np.ones((20_000, 3))).tobytes()
    keys = pa.array(map(str, range(20)))
    buffers = pa.array([buffer] * 20)
    assert Shard(layout, keys, buffers).vector("7").sum() == 60_000
    assert measure_peak_bytes(lambda: Shard(layout, keys, buffers)) < len(buffer)


def test_training_pass_reads_blocks_in_bounded_batches(spark, monkeypatch):
    original_kernel = kernels.answer_from_broadcast

    def run_with_size_check(batches, **kwargs):
        batches = list(batches)
        if any(batch.nbytes > 4 << 20 for batch in batches):
            raise MemoryError("The batch is too large.")
        return original_kernel(batches, **kwargs)

    monkeypatch.setattr(kernels, "answer_from_broadcast", run_with_size_check)
    cells_expr = "transform(sequence(1, 100), i -> (i AS idx, 1D AS val)) AS cells"
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "int(id % 3) AS label", cells_expr
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        [epoch] = fit_model(TrainingTask(df, Recipe(Descent(epochs=1)))).history
    assert np.isclose(epoch.loss, np.log(3))


@pytest.fixture
def outside_spark(monkeypatch):
    """Patch the column functions to accept and return Arrow batches, as they do inside a task."""
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    monkeypatch.setattr(text, "_letters_and_spaces", iter)


def test_batch_of_long_texts_is_processed_in_chunks(outside_spark):
    def concat_chunks(chunks) -> pa.Array:
        chunks = list(chunks)
        assert max(map(len, chunks)) < 200
        return pa.concat_arrays(chunks)

    repeats = [0, 200_000, *range(500, 1000)]
    texts = pa.array(["good films " * n for n in repeats])
    terms = concat_chunks(text.stemmed_terms([texts], frozenset()))
    bags = concat_chunks(grams.ngram_bag([terms], [1, 2]))
    known_terms = pa.table(
        {"term": ["film", "film_good"], "idx": [0, 1], "idf": [1.0, 1.0]}
    )
    vocabulary = SimpleNamespace(value=TermTable.of(known_terms))
    counts = concat_chunks(
        grams.lookup_ngrams([bags], [1, 2], vocabulary, "count", {"n": "n"})
    )
    assert counts.to_pylist() == [
        {"n_terms": 2 * n, "grams": [{"n": n}, {"n": n - 1}] if n else []}
        for n in repeats
    ]


def test_hashed_ngram_counters_are_flushed_to_bound_memory():
    single_doc = pa.array([[{"term": f"w{i}", "n": 1} for i in range(1000)]])
    batch = pa.record_batch({"order_1": single_doc.take(np.zeros(3000, int))})
    assert (
        measure_peak_bytes(lambda: list(sieve._count_hashed_grams([batch], 1 << 20)))
        < 60 << 20
    )


def test_stemming_memory_is_bounded_for_high_cardinality_input(
    outside_spark, monkeypatch
):
    monkeypatch.setattr(text, "stem", str.upper)
    words = pa.array(map("".join, product(ascii_lowercase, repeat=4)))
    batches = [words[start : start + 10_000] for start in range(0, len(words), 10_000)]
    assert (
        measure_peak_bytes(lambda: list(text.stemmed_terms(batches, frozenset())))
        < 45 << 20
    )


@pytest.mark.parametrize(
    ("spec", "needed"), [(NGRAM, ["term"]), (TFIDF, ["term", "idf"])]
)
def test_only_required_columns_are_broadcast(spark, tables, monkeypatch, spec, needed):
    docs = tables.docs("phrases", spec.orders)
    broadcast_columns = []
    broadcast = spark.sparkContext.broadcast

    def record_broadcast(terms):
        broadcast_columns.append(terms.rows.column_names)
        return broadcast(terms)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    featurizer = Featurizer.fit(docs, spec)
    cells = featurizer.transform(docs).select("doc_id", "idx", "val").collect()
    vector_cells = featurizer.vectors(docs).select("doc_id", inline("cells")).collect()
    assert cells and sorted(cells) == sorted(vector_cells)
    assert broadcast_columns == [needed, [*needed, "idx"]]
