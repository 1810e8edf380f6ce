"""Single-pass sketches with a fixed shuffle size per task, regardless of the number of n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from moodmill.functions.grams import gram_order
from moodmill.operators.vocabulary import explode_bag
from moodmill.workspace import checkpoint

# 2 ** 14 registers keep the HyperLogLog standard error below 1%.
_REGISTER_BITS = 14
_SUMMARY_SCHEMA = pa.schema({"term": pa.string(), "n": pa.int64()})


def approx_distinct_grams(
    docs: DataFrame, orders: Sequence[int], by: str, overall: str
) -> DataFrame:
    """Return exact ``n_occurrences`` and ``approx_distinct`` n-grams per `by` value and order.

    The sketches of all groups are also merged into a rollup group labeled `overall`.
    """
    sketches = (
        explode_bag(docs, orders)
        .filter("n IS NOT NULL")
        .groupBy(by, gram_order("term").alias("gram_order"))
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_agg("term", _REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn(by, explode(array(by, lit(overall))))
        .groupBy(by, "gram_order")
        .agg(
            F.sum("n").alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def find_frequent_grams(
    docs: DataFrame, orders: Sequence[int], one_in: int
) -> DataFrame:
    """Return the heavy hitters of each n-gram order as (term, gram_order, n_total, approx_count).

    Every n-gram with at least 1 / `one_in` of its order's ``n_total`` occurrences is reported, and
    none below half that threshold. Counts are underestimated by at most a quarter of the threshold.

    Each task keeps a Misra-Gries summary per order. Their combined error is no more than that of
    a single summary (Agarwal et al., "Mergeable Summaries", 2012), so they are simply summed.
    """
    gram_cols = [col(f"bag.order_{order}").alias(str(order)) for order in orders]
    summaries = docs.select(*gram_cols).mapInArrow(
        partial(_summarize, capacity=4 * one_in),
        "term string, n bigint, gram_order int",
    )
    counts = checkpoint(
        summaries.groupBy("gram_order", "term").agg(F.sum("n").alias("n"))
    )
    totals = counts.filter("term IS NULL").selectExpr("gram_order", "n AS n_total")
    return (
        counts.join(broadcast(totals), "gram_order")
        .filter(f"term IS NOT NULL AND n >= n_total / {2 * one_in}")
        .selectExpr("term", "gram_order", "n_total", "n AS approx_count")
    )


def _summarize(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a summary per column of (term, n) lists, plus a null-term row with its exact total."""
    summaries = defaultdict(_SUMMARY_SCHEMA.empty_table)
    totals = Counter()
    for batch in batches:
        for order in batch.column_names:
            counts = pa.table(batch[order].flatten().flatten(), schema=_SUMMARY_SCHEMA)
            summaries[order] = _merge_summaries(summaries[order], counts, capacity)
            totals[order] += pc.sum(counts["n"], min_count=0).as_py()
    for order, summary in summaries.items():
        table = pa.concat_tables(
            [summary, pa.table([[None], [totals[order]]], schema=_SUMMARY_SCHEMA)]
        )
        orders = pa.repeat(pa.scalar(int(order), pa.int32()), len(table))
        yield from table.append_column(
            "gram_order", orders
        ).combine_chunks().to_batches()


def _merge_summaries(summary: pa.Table, counts: pa.Table, capacity: int) -> pa.Table:
    """Sum the counts by term, then decrement them all until at most `capacity` remain positive."""
    merged = pa.concat_tables([summary, counts]).group_by("term", use_threads=False)
    merged = merged.aggregate([("n", "sum")])
    n = merged["n_sum"].to_numpy()
    if len(n) > capacity:
        n = n - np.partition(n, -capacity - 1)[-capacity - 1]
    return pa.table([merged["term"], n], schema=_SUMMARY_SCHEMA).filter(
        pc.greater(n, 0)
    )


def confidence_quantiles(
    predictions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_docs`` and approximate ``confidence`` at each ``pct`` per model and ``pred``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = predictions.groupBy("model", "pred").agg(
        count("*").alias("n_docs"),
        percentile_approx("confidence", quantiles).alias("confidence"),
    )
    points = arrays_zip(lit(list(percentiles)).alias("pct"), "confidence")
    return summary.select("model", "pred", "n_docs", inline(points))
