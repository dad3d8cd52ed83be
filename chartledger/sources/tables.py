"""Parquet tables partitioned by run date."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartledger.errors import SchemaMismatchError
from chartledger.runtime import files
from chartledger.runtime.parallelism import small_splits

_SCHEMA_FILE = "_schema.json"
# Caps the files per micro-batch, limiting the work lost if a stream stops while processing a backlog.
_FILES_PER_BATCH = 10_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def filter_by_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given run dates. The predicate is pushed down to the scan for partition pruning."""
    return df.filter(F.col("stats_date").isin(list(days)))


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """List the dates of the ``<column>=<date>`` partitions under a path in ascending order."""
    return [
        date.fromisoformat(name.partition("=")[2])
        for name in files.list_names(spark, path)
        if "=" in name
    ]


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Reorder columns to match the schema. Raise ``SchemaMismatchError`` if names or types differ."""
    expected_dtypes = sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    )
    if sorted(df.dtypes) != expected_dtypes:
        raise SchemaMismatchError(
            f"{table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
        )
    return df.select(*schema.names)


def build_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Build a Zstandard writer. Dictionary encoding is off for high-cardinality ids and counters, where it is slow."""
    bigint_columns = [name for name, dtype in df.dtypes if dtype == "bigint"]
    return df.write.options(
        compression="zstd",
        **{f"parquet.enable.dictionary#{name}": False for name in bigint_columns},
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    parent, _, name = path.rpartition("/")
    # The streaming file source accepts a single file only as a glob pattern.
    source = path if files.is_folder(spark, path) else f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    return reader.parquet(source).select(*schema.names)


def repartition_by_date(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Rebalance by date to avoid one small file per task and date. Large dates are still split across tasks."""
    return df.hint("rebalance", "stats_date") if len(days) > 1 else df


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``stats_date``. Reloading a date overwrites only that partition.

    If no schema is declared, it is taken from the first write. A ``bulky`` table is written without repartitioning:
    each task already has enough rows to produce well-sized files, so shuffling by date is not worth the cost.
    """

    spark: SparkSession
    path: str
    declared_schema: StructType | None = None
    bulky: bool = False

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_file)

    def schema(self) -> StructType:
        return self.declared_schema or StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file))
        )

    def days(self) -> list[date]:
        """List the partition dates without scanning any data."""
        return list_partition_dates(self.spark, self.path)

    def read(
        self, days: Sequence[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read all rows, or only ``days`` without listing other partitions' files. A missing table reads as empty."""
        schema = self.schema()
        partition_paths = [
            self._folder(day) for day in self.days() if days is None or day in days
        ]
        if not partition_paths:
            return create_empty_df(self.spark, schema)
        read_schema = (
            schema
            if before_batch is None
            else StructType([*schema, StructField("batch", LongType())])
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return (
            df if before_batch is None else df.filter(F.col("batch") < before_batch)
        ).select(*schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if needed."""
        build_parquet_writer(self._admit(df)).parquet(
            self.path, mode="append", partitionBy="stats_date"
        )

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch under ``stats_date=.../batch=...``. A replayed batch overwrites its own partitions."""
        df = (
            self._admit(df)
            .withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "stats_date")
        )
        writer = build_parquet_writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=["stats_date", "batch"])

    def replace(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the given date partitions with the matching rows of ``df``, creating the table if needed."""
        df = filter_by_dates(self._admit(df), days)
        previous_files = {
            day: files.list_names(self.spark, self._folder(day))
            for day in set(days) & set(self.days())
        }
        writer = build_parquet_writer(
            df if self.bulky else repartition_by_date(df, days)
        )
        with small_splits(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", partitionBy="stats_date"
            )
        for day, file_names in previous_files.items():
            # Dynamic partition overwrite skips dates with no incoming rows, so truncate those explicitly.
            if files.list_names(self.spark, self._folder(day)) == file_names:
                df.drop("stats_date").limit(0).write.parquet(
                    self._folder(day), mode="overwrite"
                )

    def _admit(self, df: DataFrame) -> DataFrame:
        if ("stats_date", "date") not in df.dtypes:
            raise SchemaMismatchError(
                f"rows for {self.path} need a stats_date column of type date"
            )
        files.claim_output_folder(
            self.spark,
            self.path,
            _SCHEMA_FILE,
            (self.declared_schema or df.schema).json(),
        )
        return conform_to_schema(df, self.schema(), self.path)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/{_SCHEMA_FILE}"

    def _folder(self, day: date) -> str:
        return f"{self.path}/stats_date={day}"
