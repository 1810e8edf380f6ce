"""Read and write Parquet directories bucketed by a join key, so joins avoid shuffling them.

Spark only tracks bucketing in its catalog. Each directory is registered as an external table just
long enough to write or open it, so no persistent metastore is needed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmill.sources import files


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows by `key` into `count` files, each sorted by `order`."""

    key: str
    count: int
    order: str

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` as bucketed Parquet. The directory must not already exist."""
        spark = df.sparkSession
        repartitioned_df = df.repartition(self.count, self.key)
        writer = repartitioned_df.write.bucketBy(self.count, self.key).sortBy(
            self.order
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        location = files.escape_glob(files.qualify_path(spark, folder))
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.order}) INTO {self.count} BUCKETS"
                f" LOCATION '{escaped_location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"moodmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
