"""Tests for batch job idempotency, crash recovery and invalid input handling."""

import time

import pytest
from pyspark.sql.functions import expr, posexplode
from pytest import approx

from moodmill import (
    TFIDF,
    Descent,
    NoReleaseError,
    Recipe,
    TrainingError,
)
from moodmill.functions import utc
from moodmill.jobs.gated_training import GatedTraining
from moodmill.jobs.gram_counts import NgramCounts
from moodmill.jobs.resumable import ResumableTraining
from moodmill.jobs.review_scores import ReviewScores
from moodmill.jobs.score import score_table
from moodmill.jobs.training_queue import TrainingQueue, TrainRequest
from moodmill.plans import explanations_sql, incremental_sql
from moodmill.sources.ledger import Ledger
from moodmill.training.text import list_term_weights
from tests.brute_force import Features, Loss
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    paths_read,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    settings,
    find_shuffled_paths,
    stopped_at,
)


def assert_matches_gradient_descent(model, texts_df, tables, epochs):
    docs = texts_df.toArrow().to_pandas()
    feature_rows = Features(docs.text, tables.cleaner, TFIDF).rows(docs.text)
    expected = Loss(feature_rows, docs.label).descend(epochs, 0.3)
    expected_weights = zip(
        [*expected.columns, "<bias>"], *expected.weights.T.tolist(), strict=True
    )
    assert_rows(list_term_weights(model), expected_weights)


def test_queue_continues_after_failures_and_resumes_without_reprocessing(
    spark, tables, tmp_path
):
    requests = [
        TrainRequest(1, epochs=0),
        TrainRequest(2, n_samples=1),
        TrainRequest(3, epochs=2),
    ]
    corpus_df = tables.texts("phrases", "sentiment")
    with stopped_at("runs", 3), pytest.raises(SimulatedCrash):
        TrainingQueue(spark, str(tmp_path)).work_through(
            requests, corpus_df, tables.cleaner
        )

    queue = TrainingQueue(spark, str(tmp_path))
    queue.work_through(requests, corpus_df.limit(0), tables.cleaner)
    rejected, failed, done = queue.runs().orderBy("run_id").collect()
    assert (rejected.status, rejected.error) == ("rejected", "Not positive: epochs.")
    assert (
        failed.status == "error"
        and "too few" in failed.error
        and failed.release_id is None
    )
    assert (done.status, done.release_id, done.error) == ("done", 1, None)
    assert list(queue.releases.published()) == [1]
    losses_df = (
        queue.releases.reports()["losses"].where("model = 'ngram'").orderBy("epoch")
    )
    assert (
        done.ngram_losses == [row.loss for row in losses_df.collect()]
        and losses_df.count() == 2
    )


def test_models_are_promoted_only_if_neither_regresses(spark, tables, tmp_path):
    rated_df = tables.texts("phrases", "sentiment", "added_at")
    with pytest.raises(NoReleaseError):
        GatedTraining(spark, str(tmp_path)).retrain(rated_df, tables.cleaner)
    training = GatedTraining(spark, str(tmp_path), tables.releases)
    training.retrain(rated_df, tables.cleaner)
    is_recent = "added_at >= TIMESTAMP '2025-01-19 00:00:00Z'"
    mislabeled_df = rated_df.withColumn(
        "sentiment", expr(f"if({is_recent}, sentiment, 4 - sentiment)")
    )
    training.retrain(mislabeled_df, tables.cleaner)
    decisions_df = training.decisions().select(
        "promoted", "old_release_id", "new_release_id"
    )
    assert_rows(decisions_df, [(True, 9, 10), (False, 10, None)] * 2)
    assert training.in_service().release_id == 10


def test_training_resumes_from_last_saved_epoch(spark, tables, tmp_path):
    training = ResumableTraining(spark, str(tmp_path))
    with pytest.raises(TrainingError, match="No training has been prepared"):
        training.run()
    training.prepare(
        tables.rated_texts(), tables.cleaner, recipe=Recipe(Descent(epochs=4))
    )
    with stopped_at("epochs", 3), pytest.raises(SimulatedCrash):
        training.run()
    assert [epoch.lr for epoch in training.history()] == approx([0.294, 0.28812])
    with stopped_at("releases", 1), pytest.raises(SimulatedCrash):
        ResumableTraining(spark, str(tmp_path)).run()

    for _ in range(2):
        ResumableTraining(spark, str(tmp_path)).run()
    assert training.result().release_id == 1
    assert_matches_gradient_descent(
        training.result().models["tfidf"], tables.rated_texts(), tables, 4
    )


def test_score_table_stores_class_scores_for_top_words(tables, release, tmp_path):
    scores_df = score_table(release, tables.texts("reviews"), str(tmp_path / "scores"))
    words_df = scores_df.select("doc_id", posexplode("words")).selectExpr(
        "doc_id", "pos + 1", "col.term", *(f"col.scores[{label}]" for label in range(3))
    )
    assert_rows(
        words_df, to_sorted_rows(run_sql(explanations_sql.TOP_WORDS, tables.folder))
    )


def test_merge_edits_handles_out_of_order_and_duplicate_edits(
    spark, tables, release, tmp_path
):
    scores = ReviewScores(spark, str(tmp_path), release)
    edits_df = tables.read("review_edits")
    is_recent = expr("edited_at >= TIMESTAMP '2025-01-08 00:00:00Z'")
    scores.load_reviews(tables.read("reviews"))
    scores.merge_edits(1, edits_df.where(is_recent))

    scores = ReviewScores(spark, str(tmp_path), release)
    scores.load_reviews(tables.read("reviews"))
    for batch_no, batch_df in (
        (1, edits_df.where(is_recent)),
        (2, edits_df.where(~is_recent)),
        (3, edits_df),
    ):
        scores.merge_edits(batch_no, batch_df)
    assert_matches_sql(
        scores.read(), incremental_sql.UPSERT_REVIEW_SCORES, tables.folder
    )
    assert Ledger(spark, f"{tmp_path}/edits").get(3).table("rows").isEmpty()

    with paths_read() as paths:
        scores.merge_edits(4, edits_df.where("review_id = 5"))
    assert paths and not any("originals" in path for path in paths)
    plan_above_scan = get_physical_plan(scores.read()).partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_compacted_edits_and_originals_are_read_without_shuffle(
    spark, tables, release, tmp_path
):
    folder = str(tmp_path / "it's here")
    edits_df = tables.read("review_edits")
    scores = ReviewScores(spark, folder, release, fold_every=2)
    scores.load_reviews(tables.read("reviews"))
    batches = [
        *(edits_df.where(f"pmod(hash(edit_id), 4) = {bucket}") for bucket in range(3)),
        edits_df,
    ]
    batches.insert(2, edits_df.limit(0))
    scores.merge_edits(1, batches[0])
    with stopped_at("folds", 2), pytest.raises(SimulatedCrash):
        scores.merge_edits(2, batches[1])
    for batch_no, batch_df in enumerate(batches[1:], start=2):
        scores.merge_edits(batch_no, batch_df)
    assert [entry.number for entry in Ledger(spark, f"{folder}/folds").entries()] == [
        2,
        4,
    ]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            scores.read(), incremental_sql.UPSERT_REVIEW_SCORES, tables.folder
        )
        assert all("/edits/" in path for path in find_shuffled_paths(scores.read()))
        assert find_shuffled_paths(scores.read())
    assert "GreaterThanOrEqual(edited_at" in get_physical_plan(
        scores.rivals_of(edits_df)
    )
    assert not spark.catalog.listTables()


def test_weekly_counts_resume_after_crash(spark, tables, tmp_path):
    texts_df = tables.texts("phrases", "added_at").withColumn(
        "week", utc.week_start("added_at")
    )
    counts = NgramCounts(spark, str(tmp_path), tables.cleaner, snapshot_every=2)
    with stopped_at(tmp_path.name, 3), pytest.raises(SimulatedCrash):
        counts.add_delivery("all", texts_df)
    for _ in range(2):
        counts.add_delivery("all", texts_df)
    vocabulary_df = counts.vocabulary().withColumnRenamed("term", "gram")
    assert_matches_sql(vocabulary_df, incremental_sql.MERGE_NGRAM_COUNTS, tables.folder)


def test_counts_include_late_rows_and_ignore_replays(spark, tables, tmp_path):
    texts_df = tables.texts("phrases", "added_at").withColumn(
        "week", utc.week_start("added_at")
    )
    counts = NgramCounts(spark, str(tmp_path), tables.cleaner)
    for predicate in ("doc_id % 3 != 0", "doc_id % 3 = 0") * 2:
        counts.add_delivery(predicate, texts_df.where(predicate))
    expected = run_sql(incremental_sql.MERGE_NGRAM_COUNTS, tables.folder).select(
        ["gram", "cf"]
    )
    assert_rows(counts.vocabulary().select("term", "cf"), to_sorted_rows(expected))
