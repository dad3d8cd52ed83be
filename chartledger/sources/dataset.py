"""Readers for a folder of input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import union_by_name
from chartledger.model import FEEDS, RESPONSE_SCHEMA, SNAPSHOT_FILE_SCHEMA, Feed
from chartledger.sources.tables import read_parquet_stream


@dataclass(frozen=True)
class Dataset:
    """Reads raw API responses, staging history, prior warehouse tables and CSV archives with explicit schemas."""

    spark: SparkSession
    folder: str

    def responses(self) -> DataFrame:
        return self._read("api_responses", RESPONSE_SCHEMA)

    def staging(self, feed: Feed) -> DataFrame:
        return self._read(feed.staging_table, feed.staging_schema)

    def dimension(self, feed: Feed) -> DataFrame:
        return self._read(f"prior_{feed.dimension_table}", feed.dimension_schema)

    def facts(self, feed: Feed) -> DataFrame:
        return self._read(f"prior_{feed.fact_table}", feed.fact_schema)

    def corrections(self, feed: Feed) -> DataFrame:
        """Read the corrected staging rows for dates that were redelivered in full."""
        return self._read(f"corrected_{feed.kind}s_daily", feed.staging_schema)

    def snapshot_files(self) -> DataFrame:
        return self._read("snapshot_files", SNAPSHOT_FILE_SCHEMA)

    def all_staging(self) -> dict[Feed, DataFrame]:
        return {feed: self.staging(feed) for feed in FEEDS}

    def all_dimensions(self) -> dict[Feed, DataFrame]:
        return {feed: self.dimension(feed) for feed in FEEDS}

    def calendar(self, *feeds: Feed) -> RunCalendar:
        """Return a calendar of the dates on which any of the given feeds has staging rows."""
        return RunCalendar.of(
            union_by_name(self.staging(feed).select("stats_date") for feed in feeds)
        )

    def response_stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._path("api_responses"), RESPONSE_SCHEMA
        )

    def staging_stream(self, feed: Feed) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._path(feed.staging_table), feed.staging_schema
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
