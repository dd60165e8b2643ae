"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so that equivalent paths compare equal."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly under `folder`."""
    file_system, path = hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in `location` so that Spark readers treat it as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def move_data_files(spark: SparkSession, origin: str, folder: str) -> None:
    """Move Spark's part files from `origin` into `folder`. Rerunning completes an interrupted move."""
    file_system, destination = hadoop_path(spark, folder)
    file_system.mkdirs(destination)
    for status in (
        file_system.globStatus(hadoop_path(spark, f"{origin}/part-*")[1]) or ()
    ):
        path = status.getPath()
        if not file_system.rename(path, destination.suffix(f"/{path.getName()}")):
            raise OSError(f"Could not move {path.toString()} to {folder}")


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. `location` must not already exist."""
    temp_location = f"{location}.draft"
    write_text_file(spark, temp_location, text)
    file_system, path = hadoop_path(spark, location)
    if not file_system.rename(hadoop_path(spark, temp_location)[1], path):
        raise OSError(f"Could not create {location}")
