"""Read and write trusted TSV tables, or read raw lines for `jobs.ingest` to validate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    format_string,
    get,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from moodmill.errors import MoodmillError
from moodmill.frames import create_small_df
from moodmill.functions.parsing import tsv_fields, unquote
from moodmill.operators.joins import lookup_join
from moodmill.sources.splits import read_raw_records
from moodmill.workspace import checkpoint

# Per-file layout from the header: CRLF flag, field count and indices of the requested columns.
_LAYOUT_SCHEMA = "file string, has_returns boolean, width int, places array<int>"
# Quotes inside a quoted field are doubled, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write TSV files with headers to a new directory. Nulls become empty fields."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", emptyValue="").csv(folder)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from TSV files, matching them by header name.

    Quoted fields may span lines, and large files are still read in parallel splits. Columns and
    line endings may differ between files. Empty lines are skipped; empty fields become '' in string
    columns and null otherwise. A record that does not match its header or the schema fails the read.
    """
    records, columns = _split_records(spark, [path], schema)
    return records.select(columns)


def read_records(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read like `read_tsv`, adding each record's ``file`` and ``position`` (starting line)."""
    records, columns = _split_records(spark, paths, schema)
    return records.select(*columns, "file", col("line_no").alias("position"))


def _split_records(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> tuple[DataFrame, list[Column]]:
    """Return the records split into ``fields``, and an expression to parse each schema column."""
    target_schema, (headers, records) = StructType.fromDDL(schema), read_raw_records(
        spark, paths
    )
    layouts = [
        _layout(file, header, target_schema.names) for file, header in headers.items()
    ]
    layouts_df = create_small_df(spark, layouts, _LAYOUT_SCHEMA)
    strip_cr = r"IF(has_returns AND endswith(record, '\r'), left(record, length(record) - 1), record)"
    parsed_df = (
        lookup_join(records, layouts_df, ["file"], salt_by="line_no")
        .withColumn("record", expr(strip_cr))
        .filter("record != ''")
        .withColumn("fields", tsv_fields(col("record")))
    )
    return parsed_df, [
        _value(index, field) for index, field in enumerate(target_schema)
    ]


def _layout(file: str, header: str, required_cols: Sequence[str]) -> tuple:
    names = [name.strip('"') for name in header.removesuffix("\r").split("\t")]
    if missing_cols := [name for name in required_cols if name not in names]:
        raise MoodmillError(f"The header of {file} lacks {', '.join(missing_cols)}.")
    return (
        file,
        header.endswith("\r"),
        len(names),
        list(map(names.index, required_cols)),
    )


def _value(index: int, field: StructField) -> Column:
    text = unquote(get("fields", col("places")[index]))
    value = text if field.dataType == StringType() else text.try_cast(field.dataType)
    is_valid = (array_size("fields") == col("width")) & (
        value.isNotNull() | (text == "")
    )
    message = format_string(
        "Line %d of %s does not fit the header or schema.", "line_no", "file"
    )
    return when(is_valid, value).otherwise(raise_error(message)).alias(field.name)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as (file_id, line_no, raw_line), where ``file_id`` is the file path.

    Large files are read in parallel splits. The 1-based line number is the line's position within
    its split plus the line counts of the file's preceding splits.
    """
    lines = checkpoint(
        spark.read.text(list(paths), lineSep="\n").selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS raw_line",
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_id", "split")
        .agg(count("*").alias("size"), F.max("id").alias("last_id"))
        .select("file_id", "split", (cumulative_lines - col("last_id")).alias("shift"))
    )
    lines_with_offsets = lookup_join(
        lines, checkpoint(offsets), ["file_id", "split"], salt_by="id"
    )
    return lines_with_offsets.selectExpr("file_id", "id + shift AS line_no", "raw_line")
