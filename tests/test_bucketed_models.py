"""Releases too large to broadcast are bucketed and joined without shuffling their weights."""

import pytest
from pyspark.sql.functions import spark_partition_id

from moodmill import ReleaseStore, verdicts
from moodmill.operators.explain import compute_contributions
from moodmill.operators.joins import lookup_join
from moodmill.session import MAX_ROWS_PER_KEY
from moodmill.sources.buckets import BucketSpec
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    to_sorted_rows,
    settings,
    find_shuffled_paths,
)


@pytest.fixture(scope="module")
def stored(spark, release, tmp_path_factory):
    store = ReleaseStore(spark, str(tmp_path_factory.mktemp("releases")))
    with settings(spark, NO_BROADCASTS):
        store.publish(release.cleaner, release.models)
    return store.load()


def explained(release, texts):
    return compute_contributions(release.docs(texts), release.models["ngram"])


def find_shuffled_models(df) -> set[str]:
    return {
        path
        for path in find_shuffled_paths(df, until_joined=True)
        if path.endswith("_terms")
    }


@pytest.mark.parametrize("job", [verdicts, explained])
def test_bucketed_weights_avoid_shuffle_and_produce_same_results(
    spark, tables, release, stored, job
):
    texts_df = tables.texts("reviews")
    expected = to_sorted_rows(job(release, texts_df))
    assert_rows(job(stored, texts_df), expected)
    with settings(spark, NO_BROADCASTS):
        result_df = job(stored, texts_df)
        assert not find_shuffled_models(result_df)
        assert_rows(result_df, expected)


def test_low_bucket_count_does_not_limit_parallelism_on_large_cluster(
    spark, tables, stored
):
    with settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": 64}):
        assert len(find_shuffled_models(verdicts(stored, tables.texts("reviews")))) == 2


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_hot_key_does_not_skew_bucketed_join(spark, tmp_path, hot_key):
    key_expr = f"string(if(id % 3 = 0, {hot_key}, id)) AS key"
    skewed_df = spark.range(90_000).selectExpr("id AS doc_id", key_expr)
    lookup_df = spark.range(80_000).selectExpr("string(id) AS key", "2 * id AS twice")
    bucket_spec = BucketSpec("key", 8, "key")
    path = str(tmp_path / "table")
    bucket_spec.write(lookup_df, path)
    lookup_df = bucket_spec.read(spark, path, lookup_df.schema)
    has_match = "bigint(key) BETWEEN 0 AND 79999"
    no_coalesce_conf = {
        "spark.sql.adaptive.enabled": "false",
        MAX_ROWS_PER_KEY.key: 500,
    }
    with settings(spark, NO_BROADCASTS | no_coalesce_conf):
        left_join_df, inner_join_df = (
            lookup_join(skewed_df, lookup_df, ["key"], how, n_buckets=8)
            for how in ("left", "inner")
        )
        partition_sizes = [
            size
            for _, size in left_join_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            left_join_df.filter(
                f"twice <=> if({has_match}, 2 * bigint(key), NULL)"
            ).count()
            == 90_000
        )
        assert inner_join_df.count() == skewed_df.filter(
            has_match
        ).count() and not find_shuffled_paths(inner_join_df)
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 7
