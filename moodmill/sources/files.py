"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

import fnmatch
import re
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted basenames in `folder` that match a glob, or [] if `folder` is missing."""
    fs, glob_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(glob_path))
    # Fetch the listing as one "{path,path}" string, so it takes one JVM call regardless of length.
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(fnmatch.filter(re.findall(r"/([\w.=-]+)[,}]", listing), pattern))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    overwrite = False
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def written_at(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = get_fs_and_path(spark, path)
    mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(mtime_ms / 1000, UTC)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within one file system. Fails if `new_path` already exists."""
    (fs, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}.")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
