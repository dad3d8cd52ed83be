"""Intermediate tables materialized in a scratch folder shared by the whole cluster."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chartledger.errors import ChartLedgerError
from chartledger.runtime import files

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ChartLedgerError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/chartledger-{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, *partition_columns: str, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to a shared Parquet scratch table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Later steps read only the columns they need, and
    Spark plans their joins from the table's actual size. The table is deleted when the enclosing :func:`scratch_scope`
    exits, or at application exit if there is none. Filters on ``partition_columns`` benefit from partition pruning.
    ``compact`` enables stronger (zstd) compression, which is worthwhile for a load's largest tables.
    """
    spark = df.sparkSession
    scope_path = _scope_folder.get()
    path = (
        f"{scope_path}/{uuid4().hex}"
        if scope_path
        else new_scratch_path(spark, "scratch")
    )
    # Scratch tables are read only once or twice, so dictionary encoding is not worth the write cost.
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.parquet(
        path,
        partitionBy=list(partition_columns) or None,
        compression="zstd" if compact else None,
    )
    if not scope_path:
        fs, hadoop_path = files.resolve(spark, path)
        fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize a loop's next state, then delete the table that :func:`materialize` wrote for ``previous_df``."""
    materialized_df = materialize(next_df)
    fs, hadoop_path = files.resolve(
        next_df.sparkSession, _materialized_paths.pop(previous_df)
    )
    fs.delete(hadoop_path, True)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the tables materialized within this context to a new folder, and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)
