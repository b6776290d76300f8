"""Hadoop FileSystem helpers for file and directory operations that the DataFrame API does not provide."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_local_path(location: str) -> str:
    """Convert a location to a local path. Raises ValueError for URI schemes other than `file:`."""
    if re.match(r"(?!file:)[A-Za-z][\w+.-]*:/", location):
        raise ValueError(f"{location} is not on a mounted file system")
    return re.sub("^file:/+", "/", location)


def list_entries(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    """Return the Hadoop FileStatus of each entry in a folder, or an empty list if the folder does not exist."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.listStatus(path) if fs.exists(path) else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    return sorted(status.getPath().getName() for status in list_entries(spark, folder))


def read_hidden_files(
    spark: SparkSession, pattern: str, suffix: str
) -> list[tuple[str, bytes]]:
    """Return (path, content) for small files that Spark's readers skip because their names start with `_` or `.`.

    Includes files ending in `suffix` that match the glob or are directly inside a matching folder.
    """
    hidden_files = []
    for glob in (pattern, f"{pattern}/[_.]*"):
        fs, path = get_fs_and_path(spark, glob)
        for status in (
            fs.globStatus(path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*"))
            or []
        ):
            if status.isFile() and status.getPath().getName().endswith(suffix):
                stream = fs.open(status.getPath())
                try:
                    hidden_files.append(
                        (status.getPath().toString(), bytes(stream.readAllBytes()))
                    )
                finally:
                    stream.close()
    return hidden_files


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic because there is no content to write."""
    fs, path = get_fs_and_path(spark, location)
    fs.create(path, False).close()
