"""Convert raw documents to token ids for language model training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains documents.parquet (doc_id, text, lang, source, n_chars), labels.parquet (doc_id,
quality) and benchmark.parquet (item_id, text). Each stage reads the previous stage's output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from moodmill import build_session
from moodmill.llm.batches import limit_arrow_batch_size
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.jaccard import drop_near_duplicates
from moodmill.llm.lines import drop_repeated_lines
from moodmill.llm.piece_model import read_piece_model
from moodmill.llm.quality import filter_by_quality
from moodmill.llm.queries import quality_classifier, read_table
from moodmill.llm.unigram import UnigramTokenizer, encode
from moodmill.workspace import new_folder_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored at least 0.7 by a classifier trained on the labels in `sf_dir`.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together, and columns
    are unchanged. Texts are never truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    return filter_by_quality(docs, quality_classifier(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping the first, and recompute ``n_chars``.

    Documents that lose all their words are dropped; those that had none are kept. Duplicate rows
    are collapsed. Texts are never truncated, and empty input produces empty output.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts without words never match as near duplicates. Duplicate rows are collapsed, and columns
    are unchanged. Texts are never truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Texts without words are kept. Duplicate rows are kept or dropped together, and columns
    are unchanged. Texts are never truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and the token count ``n_tokens``.

    Existing columns with those names are overwritten. All rows are kept; a null text has null ids
    and zero tokens. Texts are never truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(spark)
    encoded = docs.withColumn(
        "ids", encode("text", UnigramTokenizer(read_piece_model()))
    )
    return encoded.withColumn(
        "n_tokens", expr("bigint(ifnull(array_size(ids), 0))")
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, under `output_dir` (default: under
    ``spark.checkpoint.dir``), and the next stage reads from there.
    """
    base_dir = output_dir or new_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets one new Parquet folder for each stage")
    args = parser.parse_args()
    tokens_df = run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)
    tokens_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
