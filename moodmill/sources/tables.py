"""Read tables from a data directory with one <table>.parquet file or subdirectory per table."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.frames import collect_bounded, repartition_if_small
from moodmill.functions.labels import class_column_names, rating_to_label
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import MODEL_SPECS
from moodmill.operators.scoring import TextModel
from moodmill.sources.releases import Release, ReleaseCatalog
from moodmill.sources.tsv import write_tsv

_WEIGHTS = "w_negative double, w_neutral double, w_positive double"
SCHEMAS = {
    "phrases": (
        "phrase_id bigint, sentence_id bigint, film_id bigint, added_at timestamp,"
        " phrase string, sentiment int"
    ),
    "phrase_lines": "file_id bigint, line_no bigint, raw_line string",
    "reviews": "review_id bigint, film_id bigint, posted_at timestamp, review_text string",
    "review_edits": (
        "edit_id bigint, review_id bigint, edited_at timestamp, withdrawn boolean,"
        " review_text string"
    ),
    "predict_requests": "request_id bigint, sent_at timestamp, received_at timestamp, body string",
    "feature_rows": "row_id bigint, class_id int, cells array<struct<idx:int,val:double>>",
    "train_requests": "run_id bigint, n_samples bigint, epochs int, lr double",
    "timed_train_requests": (
        "run_id bigint, submitted_at timestamp, run_seconds int,"
        " n_samples bigint, epochs int, lr double"
    ),
    "stop_words": "word string",
    "model_releases": (
        "release_id bigint, published_at timestamp,"
        " tfidf_b_negative double, tfidf_b_neutral double, tfidf_b_positive double,"
        " ngram_b_negative double, ngram_b_neutral double, ngram_b_positive double"
    ),
    "tfidf_terms": f"release_id bigint, term string, idx int, idf double, {_WEIGHTS}",
    "ngram_terms": f"release_id bigint, term string, idx int, {_WEIGHTS}",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# The (ID column, text column) of each text table.
_TEXT_COLUMNS = {
    "phrases": ("phrase_id", "phrase"),
    "reviews": ("review_id", "review_text"),
    "documents": ("doc_id", "text"),
}
_BATCH_BYTES_PER_CORE = 256 << 20


def select_texts(df: DataFrame, table_name: str, *extra_cols: str) -> DataFrame:
    """Select (doc_id, text) from a text table, plus `extra_cols` (names or SQL expressions)."""
    id_column, text_column = _TEXT_COLUMNS[table_name]
    return df.selectExpr(
        f"{id_column} AS doc_id", f"{text_column} AS text", *extra_cols
    )


def to_labelled_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``sentiment`` and replace that column with a three-class ``label``."""
    label = rating_to_label(col("sentiment"))
    return (
        df.filter("sentiment IS NOT NULL").withColumn("label", label).drop("sentiment")
    )


def read_rate_limited_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files at `path`, limiting the bytes per micro-batch."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


class Tables:
    """Reads the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream using `read_rate_limited_stream`."""
        # Using a glob lets the path refer to either a single file or a directory.
        return read_rate_limited_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", SCHEMAS[name]
        )

    def export_phrases(self, folder: str) -> None:
        """Export the phrases to a new directory of TSV training files."""
        column_mapping = {
            "phrase_id": "PhraseId",
            "film_id": "FilmId",
            "phrase": "Phrase",
            "sentiment": "Sentiment",
        }
        phrases = repartition_if_small(
            self.read("phrases").select(*column_mapping), "phrase_id"
        )
        write_tsv(phrases.toDF(*column_mapping.values()), folder)

    def texts(self, name: str, *extra_cols: str) -> DataFrame:
        """Read a text table as (doc_id, text) plus `extra_cols`."""
        return select_texts(self.read(name), name, *extra_cols)

    def docs(self, name: str, orders: Sequence[int], *extra_cols: str) -> DataFrame:
        """Clean a text table and count its n-grams, returning (doc_id, bag) plus `extra_cols`."""
        return self.cleaner.count(self.texts(name, *extra_cols), orders)

    def rated_texts(self, *extra_cols: str) -> DataFrame:
        """Return the rated phrases as (doc_id, text, label) plus `extra_cols`."""
        return to_labelled_rows(self.texts("phrases", "sentiment", *extra_cols))

    @cached_property
    def stop_list(self) -> list[str]:
        return [
            row["word"]
            for row in collect_bounded(self.read("stop_words"), "stop words")
        ]

    @property
    def cleaner(self) -> Cleaner:
        return Cleaner.from_stop_list(self.stop_list)

    @property
    def releases(self) -> "ReleaseTables":
        return ReleaseTables(self)


class ReleaseTables(ReleaseCatalog):
    """A catalog backed by the ``model_releases``, ``tfidf_terms`` and ``ngram_terms`` tables."""

    def __init__(self, tables: Tables):
        self.tables = tables

    def published(self) -> dict[int, datetime]:
        return {
            release_id: row["published_at"] for release_id, row in self._rows().items()
        }

    def load(self, release_id: int | None = None) -> Release:
        return self._release(self._choose(self._rows(), release_id, self.tables.folder))

    def load_all(self) -> list[Release]:
        """Load all releases in ascending ID order."""
        return [self._release(row) for _, row in sorted(self._rows().items())]

    def _rows(self) -> dict[int, dict]:
        rows = collect_bounded(self.tables.read("model_releases"), "releases")
        return {row["release_id"]: row for row in rows}

    def _release(self, row: dict) -> Release:
        models = {}
        for name, spec in MODEL_SPECS.items():
            terms = self.tables.read(f"{name}_terms").filter(
                f"release_id = {row['release_id']}"
            )
            vocabulary = terms.selectExpr(
                "term",
                "idx",
                "idf" if spec.weighting == "tfidf" else "1D AS idf",
                f"array({', '.join(class_column_names('w'))}) AS weights",
            )
            bias = tuple(row[column] for column in class_column_names(f"{name}_b"))
            models[name] = TextModel(spec, vocabulary, bias)
        return Release(row["release_id"], self.tables.cleaner, models)
