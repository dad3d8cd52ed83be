"""Read and write many small CSV files under ``<folder>/file_date=.../tag=...`` on a disk mounted by all executors.

Without its native library, Hadoop spawns a process for every file and directory it creates on such a disk, and Spark
then moves and lists each one from a single machine. To avoid that overhead, tasks access the files directly and the
driver handles only the date partition directories.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator
from glob import escape, iglob
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartledger.errors import ConcurrentWriteError
from chartledger.runtime import files
from chartledger.runtime.session import shuffle_partitions
from chartledger.sources.tables import list_partition_dates

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 10_000


def resolve_mount_path(spark: SparkSession, folder: str) -> str | None:
    """Return a folder's absolute path if it is on a mounted disk, otherwise None."""
    fs, hadoop_path = files.resolve(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_date_partitions(lines_df: DataFrame, path: str, header: str) -> None:
    """Write each ``line`` partitioned by ``file_date`` and ``tag``, ordered by ``row_index``. The dates must be new.

    Each date is committed atomically. Files are named by their first row index, so task retries are idempotent.
    """
    spark = lines_df.sparkSession
    temp_dir = f"{path}/_pending-{uuid4().hex}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for folder, partition_rows in groupby(rows, itemgetter(0)):
            _, start_index, first_line = next(partition_rows)
            os.makedirs(f"{temp_dir}/{folder}", exist_ok=True)
            with open(
                f"{temp_dir}/{folder}/_{uuid4().hex}", "w", encoding="utf-8", newline=""
            ) as file:
                file.write(f"{header}\n{first_line}\n")
                file.writelines(f"{line}\n" for _, _, line in partition_rows)
            os.replace(file.name, f"{temp_dir}/{folder}/part-{start_index:010d}.csv")
        yield from ()

    tag = F.coalesce(
        F.nullif(F.replace("tag", F.lit("*"), F.lit("%2A")), F.lit("")),
        F.lit(_HIVE_DEFAULT_PARTITION),
    )
    folder = F.concat(
        F.lit("file_date="), F.col("file_date").cast("string"), F.lit("/tag="), tag
    ).alias("folder")
    sorted_df = lines_df.orderBy("file_date", "tag", "row_index").select(
        folder, "row_index", "line"
    )
    sorted_df.mapInArrow(write_files, "folder STRING").collect()

    fs, temp_hadoop_path = files.resolve(spark, f"file:{temp_dir}")
    for name in files.list_names(spark, f"file:{temp_dir}"):
        source, target = (
            files.resolve(spark, f"file:{parent}/{name}")[1]
            for parent in (temp_dir, path)
        )
        if fs.exists(target) or not fs.rename(source, target):
            raise ConcurrentWriteError(
                f"{path}/{name} was written by another job; run this one again"
            )
    fs.delete(temp_hadoop_path, False)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV data rows. ``schema`` lists their fields, then ``file_date`` and ``tag``; a mismatch fails the read."""
    days = list_partition_dates(spark, f"file:{path}")
    arrow_schema = to_arrow_schema(schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (
            f"{path}/file_date={days[index]}"
            for batch in batches
            for index in batch["id"].to_pylist()
        )
        file_paths = (
            file_path
            for folder in folders
            for file_path in iglob(f"{escape(folder)}/tag=*/[!_]*")
        )
        while chunk := list(islice(file_paths, _ROWS_PER_BATCH)):
            yield pa.record_batch({"file": chunk})

    def parse_file(file_path: str) -> Iterator[list]:
        day, tag = (
            unquote(segment.partition("=")[2])
            for segment in file_path.split("/")[-3:-1]
        )
        with open(file_path, encoding="utf-8", newline="") as file:
            for record in islice(filter(None, csv.reader(file, strict=True)), 1, None):
                if len(record) != len(arrow_schema) - 2:
                    raise ValueError(
                        f"{file_path} holds a record of {len(record)} fields"
                    )
                yield [field or None for field in record] + [
                    day,
                    None if tag == _HIVE_DEFAULT_PARTITION else tag,
                ]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        rows = (
            row
            for batch in batches
            for file_path in batch["file"].to_pylist()
            for row in parse_file(file_path)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*chunk)],
                arrow_schema.names,
            ).cast(arrow_schema)

    files_df = spark.range(len(days), numPartitions=max(len(days), 1)).mapInArrow(
        list_files, "file STRING"
    )
    return files_df.repartition(shuffle_partitions(spark), "file").mapInArrow(
        read_files, schema
    )
