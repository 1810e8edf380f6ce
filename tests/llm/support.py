"""Synthetic test documents and pure Python reference implementations of the operators."""

from collections.abc import Callable, Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from moodmill.frames import run_concurrently, create_small_df

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi nu pe ra si to vu ze ña ßé".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]


def make_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(VOCABULARY)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with `rows` distributed across multiple partitions."""
    return create_small_df(spark, rows, schema).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each set to its own name."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def side_by_side(spark: SparkSession, **runs: Callable[[], DataFrame]) -> dict:
    """Collect `runs` as Arrow tables concurrently, which is faster than serially for small jobs."""
    return run_concurrently(spark, lambda run: run().toArrow(), runs)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
