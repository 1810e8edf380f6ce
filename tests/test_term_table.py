import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.functions import term_table
from moodmill.functions.term_table import TermTable


def numbered(terms: list[str]) -> TermTable:
    columns = {"term": pa.array(terms, pa.string()), "idx": np.arange(len(terms))}
    return TermTable.of(pa.table(columns))


def lookup_indices(table: TermTable, terms: list[str]) -> list[int | None]:
    positions = table.find(pa.array(terms, pa.string()))
    return [table.rows["idx"][pos].as_py() if pos >= 0 else None for pos in positions]


def test_lookup_memory_does_not_scale_with_table_size():
    table = pickle.loads(pickle.dumps(numbered([f"w{i}" for i in range(200_000)])))
    tracemalloc.start()
    indices = lookup_indices(table, ["w199999", "unknown", "w7"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert indices == [199_999, None, 7] and peak_bytes < 200_000


def test_lookup_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        term_table, "_hashes", lambda terms: pc.binary_length(terms).to_numpy()
    )
    table = numbered(["bad", "a", "fun", "sad", "ok"])
    assert lookup_indices(table, ["sad", "mad", "bad", "good", "", "a"]) == [
        3,
        None,
        0,
        None,
        None,
        1,
    ]


def test_lookup_handles_empty_table_or_query():
    assert (
        lookup_indices(numbered([]), ["a"]) == [None]
        and lookup_indices(numbered(["a"]), []) == []
    )
