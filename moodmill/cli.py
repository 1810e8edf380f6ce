"""The command line: ``python -m moodmill <command>``, or spark-submit with ``__main__.py``."""

import argparse
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodmill.errors import MoodmillError
from moodmill.frames import collect_bounded, create_small_df
from moodmill.functions.labels import CLASS_NAMES
from moodmill.jobs.admission import SingleRunTrainer
from moodmill.jobs.gated_training import GatedTraining
from moodmill.jobs.ingest import Corpus
from moodmill.jobs.score import EXPLAINED_MODEL, score_table
from moodmill.jobs.sentences import score_sentences, summarize_sentence_scores
from moodmill.jobs.train import TrainingOptions, train_from_files, train_from_records
from moodmill.jobs.training_queue import TrainingQueue, iter_requests
from moodmill.operators.cleaning import Cleaner
from moodmill.plans import named_queries
from moodmill.session import build_session
from moodmill.sources.releases import ReleaseCatalog, ReleaseStore
from moodmill.sources.tables import SCHEMAS, Tables
from moodmill.sources.tsv import read_lines
from moodmill.streaming.requests import ScoringStream, SwappingScoringStream
from moodmill.training.descent import ParallelDescent
from moodmill.training.fitting import Recipe

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (MoodmillError, AnalysisException) as error:
        print(f"moodmill: {error}", file=sys.stderr)
        return 1
    return 0


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Add tab-separated files to a corpus, and their bad records to its quarantine."""
    corpus = Corpus(spark, args.output)
    corpus.ingest(read_lines(spark, args.files))
    _show(corpus.records().groupBy("status").count().orderBy("status"))


def train(spark: SparkSession, args: Namespace) -> None:
    """Train both models on tab-separated files and publish them to <output>/releases."""
    schedule = {"epochs": args.epochs, "rate": args.lr, "batch_size": args.batch_size}
    given = {name: value for name, value in schedule.items() if value is not None}
    recipe = Recipe(ParallelDescent(**given)) if given else Recipe()
    options = TrainingOptions(
        recipe, limit=args.limit, strict_holdout=args.strict_holdout
    )
    cleaner = _load_cleaner(spark, args)
    if args.multiline or args.id_column:
        train_from_records(
            spark, args.files, args.output, cleaner, options, args.id_column
        )
    else:
        train_from_files(spark, args.files, args.output, cleaner, options)
    _show(ReleaseStore(spark, f"{args.output}/releases").reports()["accuracies"])


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train on a data folder's phrases, and publish only if no worse on the newest of them."""
    tables = Tables(spark, args.data)
    gate = GatedTraining(spark, args.output, tables.releases)
    _show(
        gate.retrain(tables.texts("phrases", "sentiment", "added_at"), tables.cleaner)
    )


def queue(spark: SparkSession, args: Namespace) -> None:
    """Run a data folder's training requests that have no outcome yet, on its phrases."""
    tables = Tables(spark, args.data)
    runs = TrainingQueue(spark, args.output, watched=True)
    requests = iter_requests(tables.read("train_requests"))
    runs.work_through(requests, tables.texts("phrases", "sentiment"), tables.cleaner)
    _show(runs.runs().drop("tfidf_losses", "ngram_losses").orderBy("run_id"))


def admit(spark: SparkSession, args: Namespace) -> None:
    """Serve a data folder's timed training calls, refusing those that come during a run."""
    tables = Tables(spark, args.data)
    trainer = SingleRunTrainer(spark, args.output, watched=True)
    calls = tables.read("timed_train_requests")
    corpus = tables.texts("phrases", "sentiment")
    trainer.serve(calls, corpus, tables.cleaner)
    runs = trainer.runs_with_traffic(tables.read("predict_requests")).orderBy(
        "submitted_at"
    )
    _show(
        runs.select("run_id", "status", "ended_at", "release_id", "n_served", "error")
    )


def progress(spark: SparkSession, args: Namespace) -> None:
    """Show as JSON how far a run of 'queue' or 'admit' has come, even while it trains."""
    board = TrainingQueue(spark, args.output).progress
    print(json.dumps(board.status(args.run_id)._asdict(), indent=1))


def status(spark: SparkSession, args: Namespace) -> None:
    """Show a release's class counts, matrix shapes, loss curves and accuracies."""
    for name, report in (
        ReleaseStore(spark, args.releases).reports(args.release).items()
    ):
        print(name)
        _show(report)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score and explain a Parquet table of texts into a new Parquet folder."""
    columns = spark.read.parquet(args.texts).select(args.id_column, args.text_column)
    texts = columns.toDF("doc_id", "text")
    release = _load_catalog(spark, args).load(args.release)
    if args.by_sentence:
        _show(
            summarize_sentence_scores(
                score_sentences(release, texts, args.output), texts, release.models
            )
        )
    else:
        _show(score_table(release, texts, args.output).drop("words"))


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score and explain texts given on the command line, as one line of JSON each."""
    release = _load_catalog(spark, args).load(args.release)
    texts = create_small_df(spark, enumerate(args.texts), "doc_id bigint, text string")
    for row in (
        release.score(texts, explain=EXPLAINED_MODEL).orderBy("doc_id").collect()
    ):
        answer = {
            name: {"class": CLASS_NAMES[row[name].pred], "proba": row[name].proba}
            for name in release.models
        }
        print(
            json.dumps(
                answer | {"words": {word.term: word.scores for word in row.words}}
            )
        )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Answer the scoring calls that arrive as Parquet files in a folder, each exactly once."""
    catalog = _load_catalog(spark, args)
    if args.follow:
        job = SwappingScoringStream(spark, args.output, catalog)
    else:
        job = ScoringStream(spark, args.output, catalog.load(args.release))
    calls = spark.readStream.schema(SCHEMAS["predict_requests"]).parquet(args.calls)
    job.start(calls, args.every).awaitTermination()
    _show(job.answers().groupBy("status").count().orderBy("status"))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "moodmill", description="Sentiment classification on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        return options

    options = command(ingest)
    options.add_argument("files", nargs="+", help="files, folders or patterns")
    options.add_argument("--output", required=True, help="the corpus folder")

    options = command(train)
    options.add_argument(
        "files", nargs="+", help="files with the columns Phrase and Sentiment"
    )
    options.add_argument("--output", required=True)
    options.add_argument(
        "--limit",
        type=_positive_number_type(int),
        help="use only this many leading records",
    )
    options.add_argument(
        "--stop-words", help="a file with one word per line (default: English)"
    )
    options.add_argument(
        "--strict-holdout",
        action="store_true",
        help="fit vocabularies on the train rows only",
    )
    options.add_argument(
        "--multiline",
        action="store_true",
        help="quoted phrases may span lines; a broken record then fails the run",
    )
    options.add_argument(
        "--id-column", help="unique ids for order and split; implies --multiline"
    )
    descent = options.add_argument_group(
        "mini-batch descent", "Any of these replaces the default solver, L-BFGS."
    )
    for flag, default in (
        ("--epochs", ParallelDescent.epochs),
        ("--lr", ParallelDescent.rate),
        ("--batch-size", ParallelDescent.batch_size),
    ):
        descent.add_argument(
            flag, type=_positive_number_type(type(default)), help=f"default: {default}"
        )

    for options in map(command, (retrain, queue, admit)):
        options.add_argument("--data", required=True)
        options.add_argument("--output", required=True)

    options = command(progress)
    options.add_argument(
        "--output", required=True, help="the folder that the runs write to"
    )
    options.add_argument(
        "--run-id", type=int, help="default: the run that started last"
    )

    options = command(status)
    options.add_argument(
        "--releases", required=True, help="a folder of published releases"
    )
    options.add_argument("--release", type=int, help="default: the current one")

    options = _add_release_argument(command(score))
    options.add_argument("texts", help="a Parquet table")
    options.add_argument("--id-column", default="review_id", help="must be unique")
    options.add_argument("--text-column", default="review_text")
    options.add_argument(
        "--by-sentence", action="store_true", help="score each sentence alone"
    )
    options.add_argument("--output", required=True)

    options = _add_release_argument(command(predict))
    options.add_argument("texts", nargs="+")

    options = _add_release_argument(command(serve))
    options.add_argument(
        "calls", help="a folder of (request_id, sent_at, received_at, body)"
    )
    options.add_argument(
        "--output", required=True, help="answers and progress; reuse to resume"
    )
    options.add_argument(
        "--every", help="keep running at this interval, like '10 seconds'"
    )
    options.add_argument(
        "--follow",
        action="store_true",
        help="use the release in service at each call's time",
    )

    options = command(query)
    options.add_argument(
        "name", choices=list(named_queries()), metavar="name", help="%(choices)s"
    )
    options.add_argument("--data", required=True)
    options.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )
    return parser


def _add_release_argument(options: ArgumentParser) -> ArgumentParser:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--releases", help="a folder of published releases")
    source.add_argument("--data", help="a data folder whose tables hold the releases")
    options.add_argument("--release", type=int, help="default: the current one")
    return options


def _positive_number_type(kind: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not 0 < kind(text) < float("inf"):
            raise argparse.ArgumentTypeError(f"{text} is not a positive number")
        return kind(text)

    return positive_number


def _load_catalog(spark: SparkSession, args: Namespace) -> ReleaseCatalog:
    if args.releases:
        return ReleaseStore(spark, args.releases)
    return Tables(spark, args.data).releases


def _load_cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    if args.stop_words is None:
        return Cleaner.english()
    lines = collect_bounded(spark.read.text(args.stop_words), "stop words")
    return Cleaner.from_stop_list(line["value"] for line in lines)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)
