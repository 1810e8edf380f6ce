"""SHA-256 digests for comparing two runs without comparing their full outputs."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from moodmill.frames import columns_except
from moodmill.llm.arrays import sizes_to_offsets
from moodmill.llm.batches import map_texts

_BATCH_ROWS = 10_000


def ids_sha256(ids: Column | str) -> Column:
    """Return the hex digest of an array of token ids, packed as little-endian uint32 values."""

    def hash_id_lists(id_lists: pa.ListArray) -> pa.Array:
        packed = id_lists.flatten().to_numpy().astype("<u4")
        spans = pairwise(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array(
            [hashlib.sha256(packed[start:end]).hexdigest() for start, end in spans],
            pa.string(),
        )

    return map_texts(ids, hash_id_lists, "string")


def sha256_of_parts(
    parts: DataFrame, key_col: str, order_col: str, separator: str = ""
) -> DataFrame:
    """Return one row per `key_col` with the hex digest of each value column's concatenated parts.

    SHA-256 cannot be split across tasks, so a key's parts stream through a single task, sorted by
    `order_col`. The concatenated value is never materialized.
    """
    value_cols = columns_except(parts, key_col, order_col)
    schema = parts.select(key_col, *value_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_group(rows: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in value_cols}
        for index, row in enumerate(rows):
            for name, hasher in hashers.items():
                hasher.update(f"{separator if index else ''}{row[name]}".encode())
        return {name: hasher.hexdigest() for name, hasher in hashers.items()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {key_col: key, **hash_group(group)}
            for key, group in groupby(rows, itemgetter(key_col))
        )
        while chunk := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = parts.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return sorted_parts.mapInArrow(hash_partition, schema)
