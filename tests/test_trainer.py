"""Progress reporting and admission control in the training service."""

import json
from datetime import timedelta

import pytest

from moodmill import Cleaner
from moodmill.cli import main
from moodmill.frames import create_small_df
from moodmill.jobs.admission import SingleRunTrainer
from moodmill.jobs.progress import Status
from moodmill.jobs.training_queue import TrainingQueue, TrainRequest
from moodmill.plans.training import admit_train_requests, training_progress
from tests.awkward_data import MONDAY
from tests.support import (
    SimulatedCrash,
    assert_rows,
    to_sorted_rows,
    run_sql,
    stopped_at,
)

PREPARATION_STAGES = [
    ("started", 0),
    ("labels", 5),
    ("tfidf_features", 15),
    ("ngram_features", 25),
]


def group_stages_by_run(reports_df) -> dict[int, list[tuple]]:
    stages = {}
    for row in sorted(reports_df.collect()):
        stages.setdefault(row.run_id, []).append((row.stage, row.progress))
        assert row.report_no == len(stages[row.run_id])
    return stages


def test_every_stage_and_epoch_is_reported_in_order(spark, tables):
    reports_df = training_progress(spark, tables.folder)
    stages = group_stages_by_run(reports_df)
    assert stages.keys() == {3, 4, 5} and stages[4][-1][0] == "error"
    assert stages[5] == [
        *PREPARATION_STAGES,
        *(("tfidf_training", progress) for progress in (36, 48, 60)),
        *(("ngram_training", progress) for progress in (71, 83, 95)),
        ("done", 100),
    ]
    metrics_df = reports_df.filter("run_id = 5").selectExpr("epoch", "lr", "loss > 0")
    expected_epochs = [(epoch, 0.8 * 0.98**epoch, True) for epoch in (1, 2, 3)]
    assert_rows(metrics_df, 2 * expected_epochs + 5 * [(None, None, None)])


def test_failed_run_reports_progress_and_error(spark, tmp_path):
    # Synthetic ratings. Each additional row lets a run reach one more stage before failing.
    rows = [
        (1, "unrated", None),
        (2, "fine", 4),
        (3, "fine fine", 4),
        (4, "fine fine", 0),
    ]
    corpus = create_small_df(spark, rows, "doc_id bigint, text string, sentiment int")
    queue = TrainingQueue(spark, str(tmp_path), watched=True)
    queue.work_through(
        [TrainRequest(n, n) for n in range(5)], corpus, Cleaner(), at_once=4
    )
    assert group_stages_by_run(queue.progress.reports()) == {
        n: [*PREPARATION_STAGES[:n], ("error", PREPARATION_STAGES[n - 1][1])]
        for n in range(1, 5)
    }
    reasons = [
        "corpus is empty",
        "tfidf vocabulary",
        "ngram vocabulary",
        "too few to split",
    ]
    for run_id, reason in enumerate(reasons, start=1):
        status = queue.progress.status(run_id)
        assert (
            status.status == "error"
            and reason in status.error
            and reason in status.log[-1]
        )
    assert queue.progress.status(0) == Status("idle")


def test_overlapping_requests_are_rejected_and_successful_runs_serve_on_completion(
    spark, tables
):
    def get_day_timestamp(offset: int):
        return (MONDAY + timedelta(days=offset)).replace(tzinfo=None)

    requests_sql = "SELECT DISTINCT request_id, received_at FROM predict_requests"
    timestamps = [ts for _, ts in to_sorted_rows(run_sql(requests_sql, tables.folder))]
    n_first_release = sum(
        get_day_timestamp(3) <= ts < get_day_timestamp(9) for ts in timestamps
    )
    n_last_release = sum(get_day_timestamp(9) <= ts for ts in timestamps)
    assert n_first_release and n_last_release
    runs_df = admit_train_requests(spark, tables.folder)
    assert_rows(
        runs_df.selectExpr(
            "run_id", "status", "blocked_by", "ended_at", "n_train > 0", "n_served"
        ),
        [
            (7, "rejected", None, None, None, 0),
            (8, "done", None, get_day_timestamp(3), True, n_first_release),
            (9, "busy", 8, None, None, 0),
            (2, "error", None, get_day_timestamp(7), None, 0),
            (1, "busy", 2, None, None, 0),
            (4, "done", None, get_day_timestamp(9), True, 0),
            (5, "done", None, get_day_timestamp(9), True, n_last_release),
        ],
    )


def test_only_successful_runs_publish_and_restart_is_idempotent(
    spark, tables, tmp_path
):
    command = ["admit", "--data", tables.folder, "--output", str(tmp_path)]
    with stopped_at("runs", 4), pytest.raises(SimulatedCrash):
        main(command, spark)
    assert main(command, spark) == 0
    trainer = SingleRunTrainer(spark, str(tmp_path))
    origins = trainer.releases.origins()
    assert {release_id: origin["run_id"] for release_id, origin in origins.items()} == {
        1: 8,
        2: 4,
        3: 5,
    }
    errors = dict(trainer.runs().select("run_id", "error").collect())
    assert (errors[1], errors[7]) == (
        "Run 2 is in progress.",
        "Not positive: n_samples.",
    )
