"""Helpers for distributing code and broadcasting small tables to executors."""

from __future__ import annotations

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.runtime import files
from chartledger.runtime.scratch import new_scratch_path

MAX_BROADCAST_ROWS = 1_000_000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    # If the library was loaded from an archive, it was passed via --py-files and Spark has already distributed it.
    if package.is_dir():
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}.zip"
        fs, hadoop_path = files.resolve(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        fs.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(spark.sparkContext)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame (a few numeric columns) to avoid shuffling the texts joined to it.

    Triggers a count. Above ``MAX_BROADCAST_ROWS`` rows, the DataFrame is returned unchanged for a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
