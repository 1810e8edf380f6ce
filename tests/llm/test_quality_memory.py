import numpy as np

from moodmill.llm import quality
from tests.llm.support import table
from tests.test_task_memory import measure_peak_bytes


def test_fitting_word_vectors_does_not_copy_aggregated_matrix(spark, monkeypatch):
    docs_df = table(spark, [(1, "some words")])
    monkeypatch.setattr(quality, "summed", lambda rows, add, shape: np.ones(shape))
    assert (
        measure_peak_bytes(lambda: quality.WordVectors.fit(docs_df))
        < 2 * 8 * 2**15 * 65
    )
