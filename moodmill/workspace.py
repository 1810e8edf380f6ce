"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import count

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from moodmill.errors import MoodmillError
from moodmill.sources import files

_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of threads inside `_shuffle_cleanup_enabled`, per session.
_SHUFFLE_CLEANUP_REFCOUNTS: Counter[SparkSession] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    with _SETUP_LOCK:
        return _ensure_checkpoint_dir(
            spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
        )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write compressed Parquet that lasts as long as the shared folder."""
    return write_table(df, new_folder_path(df.sparkSession, "table"))


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Write `df` as Parquet and read it back. `folder` must not already exist."""
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Scratch:
    """Context manager that stores intermediate tables in a new folder and deletes it on exit.

    Unlike a checkpoint, a table supports column pruning and gives the optimiser its true size. Its
    shuffle files are deleted immediately, so a job only needs disk space for its largest step.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_folder_path(spark, prefix)
        self._numbers = count()
        self._folder_of: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping | None = None,
    ) -> DataFrame:
        """Materialize `df` as a temporary table that is readable until the context exits."""
        folder = f"{self._folder}/{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            table = write_table(df, folder, partition_by, options)
        self._folder_of[table] = folder
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete a temporary table before the context exits."""
        self._remove(self._folder_of.pop(table))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a checkpoint that remains readable after the context exits."""
        with _shuffle_cleanup_enabled(self._spark):
            # A DataFrame captures the shuffle cleanup setting at creation, so create a new one.
            return checkpoint(df.select("*"))

    def _remove(self, folder: str) -> None:
        file_system, path = files.get_fs_and_path(self._spark, folder)
        recursive = True
        file_system.delete(path, recursive)


def enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Delete each query's shuffle files when it finishes. Intended for library-owned sessions."""
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files on query completion instead of at a later GC."""
    with _SETUP_LOCK:
        is_overridden = (
            _SHUFFLE_CLEANUP_REFCOUNTS[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        )
        _SHUFFLE_CLEANUP_REFCOUNTS[spark] += is_overridden
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SETUP_LOCK:
            _SHUFFLE_CLEANUP_REFCOUNTS[spark] -= is_overridden
            if not _SHUFFLE_CLEANUP_REFCOUNTS[spark]:
                del _SHUFFLE_CLEANUP_REFCOUNTS[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, str(not is_overridden).lower())


@lru_cache(maxsize=1)
def _ensure_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    if configured or context.getCheckpointDir() is None:
        context.setCheckpointDir(configured or _create_temp_root(context.master))
    return context.getCheckpointDir()


def _create_temp_root(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise MoodmillError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    root = tempfile.mkdtemp(prefix="moodmill-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
