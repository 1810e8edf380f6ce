import json

import pytest

from moodmill.cli import main
from moodmill.streaming.requests import SwappingScoringStream


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_train_and_predict_end_to_end(run, tmp_path, caplog):
    # Synthetic ratings. The last record is excluded by --limit.
    records = ["a lovely film\t4", "a dreadful film\t0", "an ordinary film\t2"] * 10 + [
        "unused\t2"
    ]
    path = tmp_path / "train.tsv"
    releases_dir = tmp_path / "out" / "releases"
    path.write_text("\n".join(["Phrase\tSentiment", "no rating", *records]))
    assert "No model has been trained yet" in run(
        "predict", "--releases", releases_dir, "x", status=1
    )

    run(
        "train",
        path,
        "--output",
        tmp_path / "out",
        "--limit",
        30,
        "--epochs",
        2,
        "--lr",
        1,
    )
    assert "Class Neutral: 10 rows (33.3%)" in caplog.text
    assert "tfidf matrix: 30 x 4, 60 cells filled (50.00%)" in caplog.text
    assert all(
        name in run("status", "--releases", releases_dir)
        for name in ("losses", "accuracies")
    )

    stdout = run("predict", "--releases", releases_dir, "Lovely!", "So dreadful.")
    positive, negative = map(json.loads, stdout.splitlines())
    assert (positive["tfidf"]["class"], negative["ngram"]["class"]) == (
        "Positive",
        "Negative",
    )
    assert list(positive["words"]) == ["love"]


def test_train_handles_multiline_records(run, tmp_path, caplog):
    # Synthetic ratings, in files with different columns and line endings.
    lf_tsv = "Phrase\tSentiment\n" + '"a ""lovely""\nfilm"\t4\n' * 10 + "unrated\t\n"
    crlf_tsv = "Sentiment\tId\tPhrase\r\n" + '0\t1\t"a dreadful\r\n\tfilm"\r\n' * 10
    (tmp_path / "in").mkdir()
    for name, content in {"a [1] 100%.tsv": lf_tsv, "b.tsv": crlf_tsv}.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    run(
        "train",
        tmp_path / "in",
        "--multiline",
        "--output",
        tmp_path / "out",
        "--epochs",
        2,
    )
    assert "tfidf matrix: 20 x 3, 40 cells filled" in caplog.text


def test_ingest_is_idempotent(run, tmp_path):
    (tmp_path / "a.tsv").write_text("Phrase\tSentiment\ngood\t4\ngood\tfour\n")
    first, second = (
        run("ingest", tmp_path / "*.tsv", "--output", tmp_path / "c") for _ in "12"
    )
    assert first == second and "|bad_sentiment|    1|" in first


def test_score_refuses_to_overwrite(run, spark, tables, tmp_path):
    args = [
        "score",
        f"{tables.folder}/reviews.parquet",
        "--data",
        tables.folder,
        "--release",
        2,
    ]
    run(*args, "--output", tmp_path / "scores")
    assert "already exists" in run(*args, "--output", tmp_path / "scores", status=1)
    assert (
        spark.read.parquet(str(tmp_path / "scores")).count()
        == tables.read("reviews").count()
    )


def test_serve(run, spark, tables, tmp_path):
    tables.read("predict_requests").write.parquet(str(tmp_path / "calls"))
    args = [
        "--releases",
        tmp_path / "none",
        "--follow",
        "--output",
        tmp_path / "answers",
    ]
    assert "not_trained" in run("serve", tmp_path / "calls", *args)

    args = ["--data", tables.folder, "--follow", "--output", tmp_path / "b"]
    run("serve", tmp_path / "calls", *args)
    responses_df = SwappingScoringStream(
        spark, f"{tmp_path}/b", tables.releases
    ).answers()
    explained_df = responses_df.filter("top_words != '' AND ngram_p_neutral > 0")
    assert {row.release_id for row in explained_df.collect()} == {2, 9}


def test_query(run, tables):
    assert "Neutral" in run("query", "class_distribution", "--data", tables.folder)


def test_train_rejects_zero_epochs(run):
    with pytest.raises(SystemExit):
        run("train", "any.tsv", "--output", "any", "--epochs", 0)
