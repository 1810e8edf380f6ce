import csv
import random
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from moodmill import MoodmillError, NoReleaseError, ReleaseStore, verdicts
from moodmill.frames import create_small_df
from moodmill.sources import files
from moodmill.sources.ledger import Ledger, MergedTable
from moodmill.sources.tsv import read_lines, read_records, read_tsv, write_tsv
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import assert_rows, to_sorted_rows, settings

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_table(spark):
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('made to fail'), id) AS id"
    )


def test_ledger_commit_is_atomic_and_idempotent(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "odd [name] {x}*"))
    with pytest.raises(SPARK_ERRORS):
        ledger.commit(1, {"good": spark.range(9), "bad": make_failing_table(spark)})
    assert ledger.entries() == [] and ledger.read("good", "id bigint").isEmpty()

    for entry_no, size in ((1, 2), (1, 5), (-3, 1), (10**12, 1)):
        ledger.commit(entry_no, {"good": spark.range(size)}, {"size": size})
    assert [(e.number, e.note["size"]) for e in ledger.entries()] == [
        (-3, 1),
        (1, 2),
        (10**12, 1),
    ]
    assert_rows(ledger.read("good", "id bigint"), [(0,), (0,), (0,), (1,)])


def test_ledger_latest_skips_old_pages_and_uses_commit_marker_mtime(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for entry_no in (1, 300, 5000):
        ledger.commit(entry_no, {})
    with patch.object(files, "names_in", wraps=files.names_in) as listing_spy:
        assert ledger.latest() == ledger.get(5000)
    assert {Path(call.args[1]).name for call in listing_spy.mock_calls} == {
        tmp_path.name,
        "page_19",
    }
    marker = Path(f"{ledger.latest().path}.committed")
    assert (
        abs(ledger.latest().committed_at.timestamp() - marker.stat().st_mtime) <= 0.001
    )


def test_merged_table_ignores_replays_and_compacts_old_batches(spark, tmp_path):
    sums = MergedTable.of_sums(
        Ledger(spark, str(tmp_path)), "key int, n bigint", ["key"], 2
    )
    for batch_no in (0, 1, 1, 2, 0, 5):
        sums.merge(
            batch_no,
            create_small_df(spark, [(None, 1), (batch_no % 2, 10)], sums.schema),
        )
    assert_rows(sums.read(), [(None, 4), (0, 20), (1, 20)])
    assert sums.stored_rows().count() == 3 + 2
    with pytest.raises(ValueError, match="too late"):
        sums.merge(3, create_small_df(spark, [], sums.schema))


def test_release_round_trip_preserves_scores(spark, tables, release, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(NoReleaseError, match="No model has been trained"):
        store.load()
    assert store.publish(release.cleaner, release.models) == 1
    assert store.publish(release.cleaner, tables.releases.load(2).models) == 2
    with pytest.raises(SPARK_ERRORS):
        store.publish(
            release.cleaner, release.models, {"report": make_failing_table(spark)}
        )
    assert store.load().release_id == 2
    with pytest.raises(NoReleaseError, match="no release 3"):
        store.load(3)
    texts_df = tables.texts("reviews")
    assert to_sorted_rows(verdicts(store.load(1), texts_df)) == to_sorted_rows(
        verdicts(release, texts_df)
    )


def test_written_files_are_standard_tsv(spark, tmp_path):
    texts_df = create_small_df(spark, enumerate(EDGE_CASE_TEXTS), "Id int, Text string")
    write_tsv(texts_df, str(tmp_path / "out"))
    actual = {}
    for path in (tmp_path / "out").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            actual |= {
                int(row["Id"]): row["Text"]
                for row in csv.DictReader(file, delimiter="\t")
            }
    assert actual == {i: text or "" for i, text in enumerate(EDGE_CASE_TEXTS)}


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate synthetic texts from characters that commonly break parsers.
    rng, alphabet = random.Random(2), 'a""\t\n\r\\ #,\'\x00\x1a\x85\N{LINE SEPARATOR}'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(30_000)]
    rows = [(i, text, i % 5 or None) for i, text in enumerate(texts)]
    schema = "Id int, Text string, Rating int"
    folder = str(tmp_path / "out")
    write_tsv(create_small_df(spark, rows, schema), folder)
    assert_rows(read_tsv(spark, folder, schema), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_handles_records_spanning_file_splits(spark, tmp_path, line_end):
    # Synthetic texts. One spans many splits and contains lines that resemble separate records.
    rng = random.Random(3)
    path = tmp_path / "large.tsv"
    texts = [
        "".join(rng.choices('é""\t\n\n\r ', k=rng.randrange(14))) for _ in range(3000)
    ]
    texts[1500] = '7\t"inner"\tx\n' * 400 + "8\tplain\tx\n" * 600
    escaped_texts = (text.replace('"', '""') for text in texts)
    records = [f'{i}\t"{text}"\t5" disk' for i, text in enumerate(escaped_texts)]
    path.write_bytes(line_end.join(["\ufeffId\tText\tNote", "", *records]).encode())
    size_limits = {
        "files.maxPartitionBytes": 2500,
        "execution.arrow.maxRecordsPerBatch": 70,
    }
    with settings(
        spark, {f"spark.sql.{key}": value for key, value in size_limits.items()}
    ):
        records_df = read_records(
            spark, [str(path)], "Id int, Text string, Note string"
        )
        rows = records_df.withColumn("task", spark_partition_id()).collect()
    sorted_rows = [row[:3] for row in sorted(rows, key=lambda row: row.position)]
    assert sorted_rows == [(i, text, '5" disk') for i, text in enumerate(texts)]
    assert len({row.task for row in rows}) > 25


@pytest.mark.parametrize(
    "record", ['"open\t1\nfine\t2', "one field", "a\t1\tmore", "text\tfour"]
)
def test_malformed_record_raises_with_file_and_line_number(spark, tmp_path, record):
    # Deliberately corrupted.
    (tmp_path / "a.tsv").write_text(f"Phrase\tSentiment\nfine\t1\n{record}")
    with pytest.raises(SPARK_ERRORS, match="Line 3 of .*a.tsv"):
        read_tsv(spark, str(tmp_path), "Phrase string, Sentiment int").collect()


def test_read_tsv_selects_columns_by_name(spark, tmp_path):
    path = tmp_path / "train.tsv"
    path.write_bytes(b'Sentiment\tOther\tPhrase\r\n3\tx\t"say ""hi"" ok"\r\n\t\tNA\r\n')
    df = read_tsv(spark, str(path), "Phrase string, Sentiment int")
    assert_rows(df, [('say "hi" ok', 3), ("NA", None)])
    with pytest.raises(MoodmillError, match="lacks Rating"):
        read_tsv(spark, str(path), "Other string, Rating int")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {i}\r" if i % 7 else "" for i in range(900)] for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = read_lines(spark, [str(tmp_path)])
    expected = [
        (name, *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], start=1)
    ]
    assert_rows(lines.selectExpr("right(file_id, 1)", "line_no", "raw_line"), expected)
