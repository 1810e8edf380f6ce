"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write results use a new directory under ``spark.checkpoint.dir``. Each <name>_sql
module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans import (
    corpus,
    evaluation,
    explanations,
    features,
    incremental,
    scoring,
    text,
    training,
    vocabulary,
)

_MODULES = (
    corpus,
    text,
    vocabulary,
    features,
    training,
    scoring,
    explanations,
    evaluation,
    incremental,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
