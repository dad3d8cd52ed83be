"""Warehouse storage layout and atomic snapshot commits.

Parquet cannot be updated in place, and readers must never see a closed version without its successor. A job therefore
writes its dimensions and facts to new directories, then commits a small *snapshot* manifest under ``editions/`` that
lists the directories of each table. A job that fails before committing leaves the latest snapshot unchanged::

    chart/stats_date=...              staging_*_daily/stats_date=...     quarantine/<name>/stats_date=...
    dim_*/load=.../part=live          dim_*/load=.../part=settled        fact_*/load=.../stats_date=...
    editions/00000001.json

A dimension's *live* partition contains the versions that a later load may close or reuse an id from, about one per
key. Only that partition is read and rewritten each day; *settled* versions are written once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartledger.errors import ConcurrentWriteError
from chartledger.model import CHART_SCHEMA, FEEDS, Feed
from chartledger.operators.keys import get_max_ids
from chartledger.runtime import files
from chartledger.sources.tables import (
    DatePartitionedTable,
    conform_to_schema,
    create_empty_df,
    filter_by_dates,
    build_parquet_writer,
)

_LIVE_PARTITION = "part=live"


@dataclass(frozen=True)
class LoadProgress:
    """A dimension's id high-water marks and processed dates."""

    last_id: int = 0
    last_entity_id: int = -1
    last_inherited_id: int = 0
    """Versions with a higher id were written by this warehouse's own loads."""
    days: tuple[date, ...] = ()
    """Run dates loaded for this feed."""
    empty_days: tuple[date, ...] = ()
    """Dates requested in a load for which this feed had no rows. They can still be loaded later."""


@dataclass(frozen=True)
class Warehouse:
    """A star schema under one root directory. Supports a single writer and any number of concurrent readers.

    ``inherited`` maps feeds to dimensions previously maintained elsewhere. Each is a read-only source until the first
    load of its feed migrates it. With ``in_sql``, the session's SQL views are refreshed on every published snapshot.
    """

    spark: SparkSession
    root: str
    inherited: Mapping[Feed, DataFrame] = field(default_factory=dict)
    in_sql: bool = False

    def open_to_sql(self) -> Warehouse:
        """Register the dimensions and facts as temp views and return a warehouse that refreshes them on publish."""
        self.latest().register_views()
        return replace(self, in_sql=True)

    def chart(self) -> DatePartitionedTable:
        return self.dated_table("chart", CHART_SCHEMA)

    def staging(self, feed: Feed) -> DatePartitionedTable:
        return self.dated_table(feed.staging_table, feed.staging_schema, bulky=True)

    def quarantine(self, name: str) -> DatePartitionedTable:
        return self.dated_table(f"quarantine/{name}")

    def held(self, feed: Feed) -> DatePartitionedTable:
        """Return the table of keys that a load skipped because their requests failed."""
        key_fields = [feed.dimension_schema[name] for name in feed.version_key]
        return self.dated_table(
            f"held_{feed.kind}s",
            StructType([feed.staging_schema["stats_date"], *key_fields]),
        )

    def dated_table(
        self, name: str, schema: StructType | None = None, bulky: bool = False
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.root}/{name}", schema, bulky)

    def latest(self) -> WarehouseSnapshot:
        """Return the latest published snapshot. Its readers are isolated from later loads."""
        manifest_names = files.list_names(self.spark, f"{self.root}/editions")
        if not manifest_names:
            return WarehouseSnapshot(self, 0, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, f"{self.root}/editions/{manifest_names[-1]}")
        )
        progress = {
            kind: LoadProgress(
                **{
                    name: _parse_dates(value) if "days" in name else value
                    for name, value in values.items()
                }
            )
            for kind, values in manifest["progress"].items()
        }
        return WarehouseSnapshot(
            self, manifest["number"], manifest["folders"], progress
        )

    def draft(self) -> PendingSnapshot:
        return PendingSnapshot(self.latest())


@dataclass(frozen=True)
class WarehouseSnapshot:
    """A consistent, point-in-time view of the dimensions and facts."""

    warehouse: Warehouse
    number: int
    folders: Mapping[str, Sequence[str]]
    recorded_progress: Mapping[str, LoadProgress]

    def dimension(self, feed: Feed) -> DataFrame:
        """Return all versions in a dimension, or an empty DataFrame if it does not exist yet."""
        return self._versions(feed, part="")

    def live_versions(self, feed: Feed) -> DataFrame:
        """Return at least the open versions and, for each key, one version with that key's smallest durable id."""
        return self._versions(feed, part=_LIVE_PARTITION)

    def facts(self, feed: Feed) -> DataFrame:
        return self._read(
            feed.fact_table, self.folders.get(feed.fact_table, ()), feed.fact_schema
        )

    def fact_days(self, feed: Feed) -> list[date]:
        return sorted(
            date.fromisoformat(name.rpartition("=")[2])
            for name in self.folders.get(feed.fact_table, ())
        )

    def table(self, name: str) -> DataFrame:
        """Read a table that was written as a full refresh."""
        (folder,) = self.folders[name]
        return self.warehouse.spark.read.parquet(
            f"{self.warehouse.root}/{name}/{folder}"
        )

    def reserved_ids(self, feed: Feed) -> DataFrame:
        """Return durable ids whose versions were rolled back. A reappearing artist, track or album reuses its id."""
        schema = StructType(
            [feed.dimension_schema[name] for name in (*feed.entity_key, feed.entity_id)]
        )
        return self._read(
            get_reserved_ids_table_name(feed),
            self.folders.get(get_reserved_ids_table_name(feed), ()),
            schema,
        )

    def register_views(self) -> None:
        """Register this snapshot's dimensions and facts as temp views under their table names."""
        for feed in FEEDS:
            self.dimension(feed).createOrReplaceTempView(feed.dimension_table)
            self.facts(feed).createOrReplaceTempView(feed.fact_table)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL that references dimensions and facts through placeholders such as ``{dim_tracks}``."""
        readers = {
            feed.dimension_table: partial(self.dimension, feed) for feed in FEEDS
        }
        readers |= {feed.fact_table: partial(self.facts, feed) for feed in FEEDS}
        tables = {
            name: read() for name, read in readers.items() if f"{{{name}}}" in statement
        }
        return self.warehouse.spark.sql(statement, **tables)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories in this snapshot's tables, left by older snapshots or interrupted jobs.

        The library never deletes them. They are safe to delete once no job is running and no older snapshot is in use.
        """
        unused_paths = []
        for table, referenced in self.folders.items():
            spark, base_path = self.warehouse.spark, f"{self.warehouse.root}/{table}"
            referenced_loads = {folder.partition("/")[0] for folder in referenced}
            for load_dir in set(files.list_names(spark, base_path)) - set(referenced):
                partitions = (
                    files.list_names(spark, f"{base_path}/{load_dir}")
                    if load_dir in referenced_loads
                    else None
                )
                folders = (
                    {load_dir}
                    if partitions is None
                    else {f"{load_dir}/{part}" for part in partitions} - set(referenced)
                )
                unused_paths += (f"{base_path}/{folder}" for folder in folders)
        return sorted(unused_paths)

    def holds(self, feed: Feed) -> bool:
        return feed.dimension_table in self.folders

    def loaded_days(self, feed: Feed) -> tuple[date, ...]:
        return self.recorded_progress.get(feed.kind, LoadProgress()).days

    def has_seen(self, day: date) -> bool:
        """Return whether this date has been processed for every feed, with or without rows."""
        feed_progress = (
            self.recorded_progress.get(feed.kind, LoadProgress()) for feed in FEEDS
        )
        return all(
            day in (*progress.days, *progress.empty_days) for progress in feed_progress
        )

    def loaded_through(self, feed: Feed) -> date:
        return max(self.loaded_days(feed), default=date.min)

    def progress(self, feed: Feed) -> LoadProgress:
        """Return the feed's load progress. Only an inherited dimension needs a one-time scan for its maximum ids."""
        if feed.kind in self.recorded_progress or feed not in self.warehouse.inherited:
            return self.recorded_progress.get(feed.kind, LoadProgress())
        last_id, last_entity_id = get_max_ids(feed, self.dimension(feed)).first()
        return LoadProgress(last_id, last_entity_id, last_inherited_id=last_id)

    def _versions(self, feed: Feed, part: str) -> DataFrame:
        if not self.holds(feed) and feed in self.warehouse.inherited:
            return self.warehouse.inherited[feed]
        folders = [
            folder
            for folder in self.folders.get(feed.dimension_table, ())
            if folder.endswith(part)
        ]
        return self._read(feed.dimension_table, folders, feed.dimension_schema)

    def _read(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        spark = self.warehouse.spark
        base_path = f"{self.warehouse.root}/{table}"
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )


class PendingSnapshot:
    """An uncommitted snapshot. Different tables may be written concurrently."""

    def __init__(self, base: WarehouseSnapshot):
        self.base = base
        self.warehouse = base.warehouse
        self._lock = Lock()
        self._folders = dict(base.folders)
        self._progress = dict(base.recorded_progress)

    def take_live_versions(self, feed: Feed) -> DataFrame:
        """Detach and return a dimension's live partition. All rows must be written back with :meth:`add_versions`."""
        folders = self._folders.get(feed.dimension_table, ())
        self._folders[feed.dimension_table] = [
            folder for folder in folders if not folder.endswith(_LIVE_PARTITION)
        ]
        return self.base.live_versions(feed)

    def add_versions(self, feed: Feed, versions_df: DataFrame) -> None:
        """Append versions to a dimension's live or settled partition according to ``is_live``."""
        part = F.when(F.col("is_live"), "live").otherwise("settled").alias("part")
        table = feed.dimension_table
        new_folders = self._write_partitions(
            table, versions_df.select(*feed.dimension_schema.names, part), "part"
        )
        with self._lock:
            self._folders[table] = [*self._folders.get(table, ()), *new_folders]

    def replace_dimension(self, feed: Feed, versions_df: DataFrame) -> None:
        """Overwrite the whole dimension with ``versions_df``. The next load splits it into live and settled.

        Load progress is preserved, so an id is never reissued even if its versions have been removed.
        """
        self._folders[feed.dimension_table] = []
        self.add_versions(feed, versions_df.withColumn("is_live", F.lit(True)))
        self.record(feed, self.base.progress(feed))

    def replace_facts(
        self, feed: Feed, facts_df: DataFrame, days: Sequence[date]
    ) -> None:
        """Overwrite the fact table's partitions for the given dates with ``facts_df``.

        Each task writes one file per date, so the input should already be partitioned by date.
        """
        table = feed.fact_table
        facts_df = filter_by_dates(
            conform_to_schema(facts_df, feed.fact_schema, table), days
        )
        new_folders = self._write_partitions(table, facts_df, "stats_date")
        replaced = tuple(f"stats_date={day}" for day in days)
        self._folders[table] = [
            name for name in self._folders.get(table, ()) if not name.endswith(replaced)
        ] + new_folders

    def replace_table(self, name: str, df: DataFrame) -> None:
        load_dir = self._new_folder()
        build_parquet_writer(df).parquet(f"{self.warehouse.root}/{name}/{load_dir}")
        self._folders[name] = [load_dir]

    def record(self, feed: Feed, progress: LoadProgress) -> None:
        self._progress[feed.kind] = progress

    def preview(self) -> WarehouseSnapshot:
        """Return a snapshot that lets the job read its own uncommitted writes."""
        return WarehouseSnapshot(
            self.warehouse,
            self.base.number + 1,
            dict(self._folders),
            dict(self._progress),
        )

    def publish(self) -> WarehouseSnapshot:
        snapshot = self.preview()
        progress = {kind: asdict(values) for kind, values in self._progress.items()}
        manifest = json.dumps(
            {"number": snapshot.number, "folders": self._folders, "progress": progress},
            default=str,
        )
        path = f"{self.warehouse.root}/editions/{snapshot.number:08d}.json"
        if not files.create_text_atomically(self.warehouse.spark, path, manifest):
            raise ConcurrentWriteError(
                f"{path} was published by another job; run this one again"
            )
        if self.warehouse.in_sql:
            snapshot.register_views()
        return snapshot

    def _write_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> list[str]:
        load_dir = self._new_folder()
        path = f"{self.warehouse.root}/{table}/{load_dir}"
        build_parquet_writer(df).parquet(path, partitionBy=partition_column)
        return [
            f"{load_dir}/{name}"
            for name in files.list_names(self.warehouse.spark, path)
        ]

    def _new_folder(self) -> str:
        return f"load={self.base.number + 1:08d}-{uuid4().hex[:12]}"


def get_reserved_ids_table_name(feed: Feed) -> str:
    return f"reserved_{feed.kind}_ids"


def _parse_dates(iso_dates: Sequence[str]) -> tuple[date, ...]:
    return tuple(map(date.fromisoformat, iso_dates))
