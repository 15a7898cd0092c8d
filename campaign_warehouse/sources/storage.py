"""File operations on any storage that Spark reads, through its own Hadoop file systems."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds a path, and the path as that system's object."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Name and modification time (epoch milliseconds) of each file right in a folder,
    with names that Spark's own sources pass over."""
    system, target = _open(spark, folder)
    return sorted((s.getPath().getName(), s.getModificationTime()) for s in system.listStatus(target) if s.isFile())


def folder_exists(spark: SparkSession, folder: str) -> bool:
    system, target = _open(spark, folder)
    return system.exists(target)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders right in a folder; none if it doesn't exist."""
    system, target = _open(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(target) if s.isDirectory()) if system.exists(target) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file, whole."""
    system, target = _open(spark, path)
    stream = system.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file at once: readers see all of it or nothing. An error if it exists.

    The text is written beside its place, under a name that Spark and listings by suffix pass
    over, and then moved there."""
    system, target = _open(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}.draft")
    stream = system.create(draft)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if system.exists(target) or not system.rename(draft, target):
        system.delete(draft, False)
        raise FileExistsError(path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line as it stands, a byte-order mark included; None for an empty file."""
    system, target = _open(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(system.open(target), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file as a stream."""
    (from_system, from_path), (to_system, to_path) = _open(spark, source), _open(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        from_system, from_path, to_system, to_path, False, spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a working folder. Only for folders that the calling job has made itself."""
    system, target = _open(spark, folder)
    system.delete(target, True)
