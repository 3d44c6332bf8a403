"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if there is none."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[-1].getPath().toString() if statuses else None


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, each prefixed with ``folder``."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (status.getPath().toString() for status in fs.globStatus(path))
    return [
        "/".join([folder, *location.split("/")[-depth:]]) for location in matched_paths
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if the path already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    location = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def delete_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder from :func:`create_temporary_folder` early. Other paths are ignored."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def move_folder(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a folder to an unused path. Returns False on failure, such as across file systems."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    dest_fs, dest_path = _get_filesystem_and_path(spark, destination)
    if not source_fs.getUri().equals(dest_fs.getUri()):
        return False
    try:
        return source_fs.mkdirs(dest_path.getParent()) and source_fs.rename(
            source_path, dest_path
        )
    except Py4JJavaError:
        # Renames across mount points or encryption zones are rejected.
        return False


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
