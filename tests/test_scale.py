"""Tests for query plan properties that matter on a cluster and fallbacks above size limits."""

import pytest
from pyspark.sql.functions import array, spark_partition_id

from moodmill import MoodmillError, verdicts, workspace
from moodmill.errors import TooLargeError
from moodmill.frames import collect_bounded, repartition_if_small
from moodmill.functions.grams import ngram_bag
from moodmill.operators.joins import lookup_join
from moodmill.operators.scoring import score
from moodmill.operators.sketches import find_frequent_grams
from moodmill.plans import (
    corpus_sql,
    features_sql,
    named_queries,
    scoring_sql,
    training_sql,
)
from moodmill.session import MAX_ROWS_PER_KEY
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    to_sorted_rows,
    settings,
)


@pytest.mark.parametrize(
    ("name", "statements"),
    [
        ("ingest_phrase_files", corpus_sql),
        ("ngram_fit_transform", features_sql),
        ("bag_of_words", features_sql),
        ("score_and_explain", scoring_sql),
        ("sentence_sentiment", scoring_sql),
        ("gradient_step", training_sql),
    ],
)
def test_results_match_sql_with_broadcasts_disabled(
    spark, awkward_dir, name, statements
):
    with settings(spark, NO_BROADCASTS):
        result_df = named_queries()[name](spark, awkward_dir)
        assert_matches_sql(result_df, getattr(statements, name.upper()), awkward_dir)


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_lookup_join_spreads_skewed_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(90_000).selectExpr(
        "id AS doc_id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "2 * id AS twice")
    skew_conf = {"spark.sql.adaptive.enabled": "false", MAX_ROWS_PER_KEY.key: 500}
    with settings(spark, NO_BROADCASTS | skew_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            joined_df.filter("twice <=> if(key >= 0, 2 * key, NULL)").count() == 90_000
        )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 5


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "ngram_expand",
        "doc_freq_idf",
        "tfidf_transform",
        "release_accuracy",
        "release_shift",
        "film_top_words",
        "costliest_errors",
    ],
)
def test_plan_cleans_text_once_and_has_no_cross_joins(spark, awkward_dir, name):
    plan = get_physical_plan(named_queries()[name](spark, awkward_dir))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scoring_and_explaining_large_input_avoids_shuffle(spark, release):
    texts_df = spark.range(10**12).selectExpr("id AS doc_id", "string(id) AS text")
    assert repartition_if_small(texts_df, "doc_id") is texts_df
    plan = get_physical_plan(
        verdicts(release, texts_df).filter("tfidf_pred != ngram_pred")
    )
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_map_side_scoring_matches_join_based_scoring(spark, tables, release):
    def score_reviews():
        fields = ("n_known", "n_matched", "logits", "proba", "pred")
        docs_df = release.docs(tables.texts("reviews"))
        scores_df = score(docs_df, release.models, fields, explain="ngram", top_words=4)
        word_cols = ("words.term", "words.strength", "words.scores")
        return scores_df.select("doc_id", "n_terms", "tfidf.*", "ngram.*", *word_cols)

    map_side_rows = to_sorted_rows(score_reviews())
    with settings(spark, NO_BROADCASTS):
        assert_rows(score_reviews(), map_side_rows)


@pytest.mark.parametrize("form", ["transform", "vectors"])
def test_featurising_large_input_avoids_shuffle(spark, release, form):
    docs_df = release.docs(
        spark.range(10**12).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = get_physical_plan(getattr(release.models["ngram"], form)(docs_df))
    assert "Exchange hashpartitioning" not in plan and plan.count("EvalPython") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, release):
    plan = get_physical_plan(named_queries()["confusion_matrix"](spark, awkward_dir))
    assert "struct<phrase_id:bigint,phrase:string,sentiment:int>" in plan
    assert "IsNotNull(sentiment)" in plan
    assert "EqualTo(release_id,9)" in get_physical_plan(
        release.models["tfidf"].vocabulary
    )


def test_frequent_ngram_error_bounds_hold_when_sketches_exceed_capacity(spark):
    word_expr = "string(bigint(exp(10 * pmod(hash(id), 10000) / 10000)))"
    words_df = spark.range(0, 60_000, 1, 3).selectExpr(f"{word_expr} AS word")
    exact = dict(words_df.groupBy("word").count().collect())
    docs_df = words_df.select(ngram_bag(array("word"), [1]).alias("bag"))
    estimates = {
        row.term: row.approx_count
        for row in find_frequent_grams(docs_df, [1], one_in=100).collect()
    }
    assert {word for word in exact if exact[word] >= 600} <= estimates.keys()
    assert all(
        exact[word] >= 300 and 0 < exact[word] - estimates[word] <= 150
        for word in estimates
    )


def test_collect_bounded_raises_above_max_rows(spark):
    with pytest.raises(TooLargeError, match="at most 10 stop words"):
        collect_bounded(spark.range(11), "stop words", max_rows=10)


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder_path(
        spark, "any"
    )


def test_workspace_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(MoodmillError, match="spark.checkpoint.dir"):
        workspace._create_temp_root("yarn")


@pytest.mark.parametrize("form", ["vectors", "score"])
def test_ngrams_are_hash_joined_and_aggregated_only_after_shuffle(
    spark, tables, release, form
):
    docs_df = release.docs(tables.texts("reviews"))
    with settings(spark, NO_BROADCASTS):
        models = release.models
        result_df = (
            models["ngram"].vectors(docs_df)
            if form == "vectors"
            else score(docs_df, models)
        )
        plan_above_join, join_node, _ = get_physical_plan(result_df).partition(
            "ShuffledHashJoin"
        )
    assert join_node and plan_above_join.rindex("Aggregate") < plan_above_join.index(
        "Exchange"
    )


def test_lookup_join_uses_sort_merge_when_table_is_too_large_to_hash(spark):
    df = spark.range(100).selectExpr("id AS doc_id", "id % 10 AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "2 * id AS twice")
    with settings(spark, NO_BROADCASTS):
        joined_df = lookup_join(df, lookup_df, ["key"], "left", table_bytes=1 << 40)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_rows(
            lookup_join(df, lookup_df, ["key"], "left"), to_sorted_rows(joined_df)
        )
