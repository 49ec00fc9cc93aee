"""File utilities for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfword.errors import JobError, MissingInputError


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"No {what} found at {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_replaceable(spark: SparkSession, table_path: str) -> None:
    """Raise if the path exists and is neither an empty directory nor a table written by Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, table_path)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(_get_filesystem_and_path(spark, f"{table_path}/{pattern}")[1])
            or ()
        )

    if fs.isFile(hadoop_path) or count_matches("[^_.]*") > count_matches("part-[0-9]*"):
        raise JobError(
            f"Not overwriting {table_path}: it holds something other than a table"
        )


def is_finished(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match, if any, without fetching the others from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has already published {path}")


def add_suffix(spark: SparkSession, pattern: str, suffix: str) -> None:
    """Append a suffix to the name of each file matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path):
        if not fs.rename(status.getPath(), status.getPath().suffix(suffix)):
            raise JobError(f"Couldn't rename {status.getPath().toString()}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/shelfword-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory that is deleted when the ``with`` block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
