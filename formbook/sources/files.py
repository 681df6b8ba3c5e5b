"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support every URI scheme that Spark can write to.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

_DONE = "_DONE"


def join(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, root: str, *segments: str) -> str:
    """Join segments into a fully qualified path: absolute, with a scheme and with ``..`` resolved."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(root, *segments))
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_status(spark, directory)
    )


def list_child_folders(spark: SparkSession, directory: str) -> list[str]:
    """Like ``list_child_names``, but return only subdirectories."""
    return sorted(
        status.getPath().getName()
        for status in _list_status(spark, directory)
        if status.isDirectory()
    )


def _list_status(spark: SparkSession, directory: str) -> list:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def next_sequence_number(spark: SparkSession, directory: str) -> str:
    """Return the highest sequence prefix in a directory plus one, zero-padded to ten digits."""
    numbers = [
        int(name[:10])
        for name in list_child_names(spark, directory)
        if re.match(r"\d{10}-", name)
    ]
    return f"{max(numbers, default=0) + 1:010d}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising ``OSError`` if the destination exists or the rename fails."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of a file or directory in UTC."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    epoch_millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_done(spark: SparkSession, directory: str) -> None:
    """Write a completion marker to indicate that a directory is fully written."""
    write_text(spark, join(directory, _DONE), "")


def is_done(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a completion marker."""
    return exists(spark, join(directory, _DONE))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
