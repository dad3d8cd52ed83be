"""File helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read and write."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from chartledger.errors import UnmanagedFolderError


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically. If the file already exists, leave it unchanged and return False."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        return False
    _, temp_path = resolve(
        spark, f"{hadoop_path.getParent().toString()}/_pending-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


def claim_output_folder(
    spark: SparkSession, folder: str, marker: str, text: str = ""
) -> None:
    """Mark a missing or empty folder as a job's output. Raise if the folder is non-empty and has no marker file."""
    if not exists(spark, f"{folder}/{marker}"):
        if list_names(spark, folder):
            raise UnmanagedFolderError(f"{folder} is not empty and has no {marker}")
        create_text_atomically(spark, f"{folder}/{marker}", text)
