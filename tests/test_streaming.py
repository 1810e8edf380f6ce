"""Streaming jobs fed in multiple micro-batches, with crashes injected at commit boundaries."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodmill import TrainingError
from moodmill.errors import TooLargeError
from moodmill.jobs.training_queue import TrainRequest
from moodmill.plans import incremental_sql
from moodmill.session import MAX_BROADCAST_BYTES
from moodmill.sources.ledger import Ledger
from moodmill.sources.tables import SCHEMAS, select_texts
from moodmill.streaming.monitors import AccuracyStream, VocabularyStream
from moodmill.streaming.online import OnlineTraining
from moodmill.streaming.requests import (
    HourlySentiment,
    ScoringStream,
    SwappingScoringStream,
    summarize_responses,
)
from moodmill.streaming.service import Service
from moodmill.training.text import list_term_weights
from tests.awkward_data import MONDAY, OVERSIZED_BODIES, write_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    paths_read,
    to_sorted_rows,
    run_sql,
    settings,
    stopped_at,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class FileStreamSource:
    """A Parquet streaming source that receives a table's rows one file at a time."""

    def __init__(self, spark, tmp_path, table):
        self.table, self.folder = table, tmp_path / "feed"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, rows):
        filename = f"{time.time_ns()}.parquet"
        write_rows(self.folder / f".{filename}", SCHEMAS[self.table], rows)
        (self.folder / f".{filename}").rename(self.folder / filename)


def get_shuffled_rows(tables, table_name):
    table = pq.read_table(f"{tables.folder}/{table_name}.parquet")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return random.Random(0).sample(rows, len(rows))


def run_with_crash(
    job_factory, source, stream, rows, ledger="batches", commit_number=1
):
    """Crash the job after it writes a result but before Spark commits the batch, then restart."""
    chunk_size = len(rows) // 3
    source.deliver(rows[:chunk_size])
    job_factory().catch_up(stream)
    source.deliver(rows[chunk_size : 2 * chunk_size])
    with stopped_at(ledger, commit_number, after=True), pytest.raises(
        StreamingQueryException
    ):
        job_factory().catch_up(stream)
    source.deliver(rows[2 * chunk_size :])
    return job_factory().catch_up(stream)


def run_on_requests(spark, tables, tmp_path, job_class, models):
    source = FileStreamSource(spark, tmp_path, "predict_requests")
    return run_with_crash(
        lambda: job_class(spark, f"{tmp_path}/job", models),
        source,
        source.stream,
        get_shuffled_rows(tables, "predict_requests"),
    )


def assert_answered_once(job, tables):
    assert_matches_sql(
        job.answers().drop("words"), incremental_sql.STREAM_SCORE, tables.folder
    )
    requests_df = tables.read("predict_requests").drop("sent_at").distinct()
    invalid_df = requests_df.join(
        job.answers().filter("status = 'invalid'"), "request_id", "semi"
    )
    assert_rows(job.quarantine(), to_sorted_rows(invalid_df))
    assert list(Path(job.folder).glob("progress/state/**/*.changelog"))


def test_requests_are_scored_exactly_once_into_one_table(
    spark, tables, release, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "predict_requests")
    rows = get_shuffled_rows(tables, "predict_requests")
    reader = spark.readStream.schema(SCHEMAS[source.table]).option(
        "maxFilesPerTrigger", 1
    )
    stream = reader.parquet(str(source.folder))
    job_dir = tmp_path / "job"
    assert ScoringStream(spark, str(job_dir), release).answers().isEmpty()
    for start in range(3):
        source.deliver(rows[start::4])
    ScoringStream(spark, str(job_dir), release).catch_up(stream)

    # Simulate a crash just before Spark commits the last batch, plus a failed task's orphan file.
    for commit_file in ("2", ".2.crc"):
        (job_dir / "progress/commits" / commit_file).unlink()
    part_file = next(job_dir.glob("answers/status=ok/part-*"))
    part_file.with_name("part-failed.parquet").write_bytes(part_file.read_bytes())
    source.deliver(rows)
    job = ScoringStream(spark, str(job_dir), release).catch_up(stream)

    assert_answered_once(job, tables)
    with paths_read() as paths:
        job.answers()
    subdirs = {
        path.name for path in job_dir.glob("answers/**/") if path.name != "answers"
    }
    assert len(paths) == 1 and subdirs == {
        "status=ok",
        "status=invalid",
        "_spark_metadata",
    }
    with settings(spark, {MAX_BROADCAST_BYTES.key: 0}), pytest.raises(TooLargeError):
        job.start(stream)


def test_requests_are_scored_exactly_once_above_broadcast_limit(
    spark, tables, release, tmp_path
):
    with settings(spark, {MAX_BROADCAST_BYTES.key: 0}):
        job = run_on_requests(spark, tables, tmp_path, ScoringStream, release)
    assert_answered_once(job, tables)
    assert {path.name for path in tmp_path.glob("job/answers/*")} == {
        "status=ok",
        "status=invalid",
    }


def test_scoring_uses_release_active_at_request_time(spark, tables, tmp_path):
    job = run_on_requests(
        spark, tables, tmp_path, SwappingScoringStream, tables.releases
    )
    responses_df = job.answers()
    assert_matches_sql(
        summarize_responses(responses_df),
        incremental_sql.STREAM_SCORE_RELEASE_SWAP,
        tables.folder,
    )
    latest_release_rows = to_sorted_rows(
        responses_df.filter("release_id = 9").drop("words", "release_id")
    )
    request_ids = ", ".join(str(row[0]) for row in latest_release_rows)
    reference_sql = (
        f"FROM ({incremental_sql.STREAM_SCORE}) WHERE request_id IN ({request_ids})"
    )
    assert_rows(run_sql(reference_sql, tables.folder), latest_release_rows)


def test_oversized_valid_requests_are_scored(spark, tables, release, tmp_path):
    source = FileStreamSource(spark, tmp_path, "predict_requests")
    timestamp = MONDAY + timedelta(weeks=3)
    bodies = ['{"text": "good"}', *OVERSIZED_BODIES]
    source.deliver([(i, timestamp, timestamp, body) for i, body in enumerate(bodies)])
    jobs = {
        "frozen": ScoringStream(spark, f"{tmp_path}/frozen", release),
        "following": SwappingScoringStream(
            spark, f"{tmp_path}/following", tables.releases
        ),
        "hourly": HourlySentiment(spark, f"{tmp_path}/hourly", release),
    }
    for query in [job.start(source.stream) for job in jobs.values()]:
        query.awaitTermination()
    for name in ("frozen", "following"):
        responses = jobs[name].answers().drop("request_id").collect()
        assert responses == responses[:1] * len(bodies) and responses[0].status == "ok"
    assert_rows(jobs["hourly"].read().select("n_invalid"), [(0,)])


def test_late_requests_count_in_their_event_time_window(
    spark, tables, release, tmp_path
):
    job = run_on_requests(spark, tables, tmp_path, HourlySentiment, release)
    assert_matches_sql(
        job.read(), incremental_sql.STREAM_SENTIMENT_WINDOWS, tables.folder
    )


def test_streaming_vocabulary_matches_batch_fit(spark, tables, tmp_path):
    source = FileStreamSource(spark, tmp_path, "reviews")
    job = run_with_crash(
        lambda: VocabularyStream(spark, f"{tmp_path}/job", tables.cleaner),
        source,
        select_texts(source.stream, "reviews"),
        get_shuffled_rows(tables, "reviews"),
    )
    assert_matches_sql(
        job.vocabulary(), incremental_sql.STREAM_VOCABULARY_IDF, tables.folder
    )


def test_daily_accuracy_counts_each_phrase_once(spark, tables, release, tmp_path):
    source = FileStreamSource(spark, tmp_path, "phrases")
    job = run_with_crash(
        lambda: AccuracyStream(spark, f"{tmp_path}/job", release),
        source,
        select_texts(source.stream, "phrases", "sentiment", "added_at"),
        get_shuffled_rows(tables, "phrases"),
    )
    assert_matches_sql(job.read(), incremental_sql.STREAM_ACCURACY, tables.folder)


@pytest.mark.parametrize("ledger", ["batches", "models"])
def test_online_training_applies_each_week_once(
    spark, tables, release, tmp_path, ledger
):
    source = FileStreamSource(spark, tmp_path, "phrases")
    job = run_with_crash(
        lambda: OnlineTraining(spark, f"{tmp_path}/job", release),
        source,
        select_texts(source.stream, "phrases", "sentiment", "added_at"),
        sorted(get_shuffled_rows(tables, "phrases"), key=lambda row: row[3] or MONDAY),
        ledger,
    )
    for _ in range(2):
        job.close_week()
    weights = list_term_weights(job.model())
    assert_matches_sql(weights, incremental_sql.STREAM_ONLINE_TRAINING, tables.folder)


def test_backfill_runs_week_by_week_and_resumes_after_crash(
    spark, tables, release, tmp_path
):
    backlog_df = tables.texts("phrases", "sentiment", "added_at")
    with stopped_at("models", 1, after=True), pytest.raises(StreamingQueryException):
        OnlineTraining(spark, str(tmp_path), release).work_off(backlog_df)
    job = OnlineTraining(spark, str(tmp_path), release).work_off(backlog_df)
    job.close_week()
    assert [entry.note["n_late"] for entry in job.ledger.entries()] == [0, 0, 0]
    weights = list_term_weights(job.model())
    assert_matches_sql(weights, incremental_sql.STREAM_ONLINE_TRAINING, tables.folder)


def test_late_rating_is_assigned_to_open_week(spark, release, tmp_path):
    source = FileStreamSource(spark, tmp_path, "phrases")
    job = OnlineTraining(spark, f"{tmp_path}/job", release)
    for phrase_id, week_offset in enumerate([2, 0]):
        source.deliver(
            [(phrase_id, None, None, MONDAY + timedelta(weeks=week_offset), "good", 4)]
        )
        job.catch_up(select_texts(source.stream, "phrases", "sentiment", "added_at"))
    weeks_df = job.ledger.read("inbox", "week int").selectExpr(
        "date_from_unix_date(week)"
    )
    assert_rows(weeks_df, [(MONDAY.date() + timedelta(weeks=2),)] * 2)
    assert [entry.note["n_late"] for entry in job.ledger.entries()] == [0, 1]


def test_old_models_serve_until_the_new_ones_are_published(
    spark, tables, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "predict_requests")
    corpus = tables.texts("phrases", "sentiment")
    training_done = Event()
    publish_allowed = Event()
    original_commit = Ledger.commit

    def block_second_release(ledger, number, *args, **kwargs):
        if ledger.root.endswith("releases") and number == 2:
            training_done.set()
            assert publish_allowed.wait(120)
        return original_commit(ledger, number, *args, **kwargs)

    def send_request(request_id):
        source.deliver([(request_id, None, datetime.now(UTC), '{"text": "very good"}')])
        service.wait_until_answered()

    monkeypatch.setattr(Ledger, "commit", block_second_release)
    service = Service(spark, f"{tmp_path}/job", source.stream, every="100 milliseconds")
    with service, ThreadPoolExecutor() as pool:
        send_request(1)
        service.train([TrainRequest(70, epochs=1)], corpus, tables.cleaner)
        second_run = pool.submit(
            service.train, [TrainRequest(80, epochs=2)], corpus, tables.cleaner
        )
        assert training_done.wait(120)
        with pytest.raises(TrainingError, match="already in progress"):
            service.train([TrainRequest(90)], corpus, tables.cleaner)
        send_request(2)
        publish_allowed.set()
        second_run.result()
        send_request(3)
    assert_rows(
        service.answers().select(
            "request_id", "status", "release_id", "run_id", "tfidf_pred"
        ),
        [
            (1, "not_trained", None, None, None),
            (2, "ok", 1, 70, 2),
            (3, "ok", 2, 80, 2),
        ],
    )
