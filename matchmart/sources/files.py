"""Hadoop FileSystem helpers for small marker files on any storage that Spark reads tables from."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to its Hadoop ``FileSystem`` and ``Path``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the directory entries matching a glob pattern. Return 0 if the directory is missing."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.isDirectory(path):
        return 0
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(file_system.listStatus(path, glob_filter))


def move_like(
    spark: SparkSession, folder: str, pattern: str, target_folder: str
) -> None:
    """Move files matching a glob pattern to another directory on the same file system."""
    file_system, path = hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    for entry in file_system.listStatus(path, glob_filter):
        source = entry.getPath()
        _, target = hadoop_path(spark, f"{target_folder}/{source.getName()}")
        if not file_system.rename(source, target):
            raise OSError(f"Could not move {source} to {target_folder}")


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())
