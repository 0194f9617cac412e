"""Folders and small files, through the file system that holds them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    fs, found = located(spark, path)
    return fs.exists(found)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    fs, found = located(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(found)) if fs.exists(found) else []


def size(spark: SparkSession, folder: str) -> int:
    """Bytes held by a folder and all below it."""
    fs, found = located(spark, folder)
    return fs.getContentSummary(found).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; it must not exist yet."""
    fs, found = located(spark, path)
    out = fs.create(found, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, found = located(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, found = located(spark, folder)
    fs.delete(found, True)
