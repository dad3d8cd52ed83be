"""Queries that write a single warehouse table and read it back.

Single-run queries take the run date as ``day``, which defaults to the latest staged date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.audits.staging import daily_profile
from chartledger.functions.dates import format_validity_dates
from chartledger.model import ALBUMS, ARTISTS, TRACKS, Feed
from chartledger.plans.copies import load_custom_table
from chartledger.plans.facts import load_facts
from chartledger.plans.loading import catch_up, load_staging
from chartledger.queries.inputs import Inputs
from chartledger.runtime.scratch import new_scratch_path
from chartledger.sources import csv_snapshots
from chartledger.sources.tables import DatePartitionedTable

# Pre-aggregating by track avoids skew from large artists and leaves one row per artist for the join.
_CATALOGUE_SIZES = """
WITH tracks AS (SELECT artist_id, count(*) AS versions FROM {dim_tracks} GROUP BY artist_id, track_id),
     catalogues AS (SELECT artist_id, count(*) AS tracks, sum(versions) AS versions FROM tracks GROUP BY artist_id)
SELECT * FROM catalogues SEMI JOIN (SELECT DISTINCT artist_id FROM {dim_artists}) USING (artist_id)
"""


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write artist staging partitioned by date, then overwrite the latest partition."""
    data = Inputs(spark, data_dir)
    table = _write_partitioned_copy(data, ARTISTS)
    table.replace(data.staging(ARTISTS), table.days()[-1:])
    return table.read()


def parquet_scan(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read one date of a partitioned album staging table, scanning only that partition."""
    table = _write_partitioned_copy(Inputs(spark, data_dir), ALBUMS)
    return table.read([day] if day else table.days()[-1:])


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append clean album snapshots to the staging table, matching columns by name because their order differs."""
    data = Inputs(spark, data_dir)
    table = data.empty_warehouse().staging(ALBUMS)
    table.append(data.snapshots(ALBUMS))
    return table.read()


def warehouse_scan(
    spark: SparkSession, data_dir: str, statement: str = _CATALOGUE_SIZES
) -> DataFrame:
    """Run a SQL statement against the stored warehouse. The default returns each artist's catalogue size."""
    return Inputs(spark, data_dir).stored_warehouse().latest().sql(statement)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing album dimension table and populate it with the existing, externally stored versions."""
    draft = Inputs(spark, data_dir).stored_warehouse().draft()
    draft.replace_dimension(ALBUMS, draft.base.dimension(ALBUMS))
    return format_validity_dates(draft.publish().dimension(ALBUMS))


def csv_sink(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Write one run's rankings as CSV and return the lines written, excluding headers."""
    data = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "snapshots")
    csv_snapshots.write_snapshots(
        data.snapshots(ARTISTS), output_dir, _resolve_run_dates(data, ARTISTS, day)
    )
    return (
        csv_snapshots.read_lines(spark, output_dir)
        .filter("line_number > 1")
        .select("tag", "file_date", "line")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the archived CSV snapshots, keeping malformed lines with any parseable fields."""
    return csv_snapshots.parse_lines(
        csv_snapshots.split_lines(Inputs(spark, data_dir).snapshot_files())
    )


def table_transform(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Load one run of a custom table containing that day's track staging row counts."""
    data = Inputs(spark, data_dir)
    run_dates = _resolve_run_dates(data, TRACKS, day)
    return load_custom_table(
        data.empty_warehouse(),
        "track_profile",
        data.staging(TRACKS),
        run_dates,
        daily_profile,
    ).read()


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension after the initial load of an empty warehouse."""
    data = Inputs(spark, data_dir)
    warehouse_version = load_staging(
        data.empty_warehouse(),
        {ARTISTS: data.staging(ARTISTS)},
        data.calendar(ARTISTS).days[:1],
    )
    return format_validity_dates(warehouse_version.dimension(ARTISTS))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored artist dimension after loading all pending staged dates."""
    data = Inputs(spark, data_dir)
    return format_validity_dates(
        catch_up(data.stored_warehouse(), {ARTISTS: data.staging(ARTISTS)}).dimension(
            ARTISTS
        )
    )


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track dimension after the next run, including tracks of artists added in that run."""
    return _load_child_dimension(Inputs(spark, data_dir), TRACKS)


def dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album dimension after the next run, including albums of artists added in that run."""
    return _load_child_dimension(Inputs(spark, data_dir), ALBUMS)


def fact_tracks(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Load and publish only the track facts for one staged date."""
    return _facts(Inputs(spark, data_dir), TRACKS, day)


def fact_albums(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Load and publish only the album facts for one staged date."""
    return _facts(Inputs(spark, data_dir), ALBUMS, day)


def _write_partitioned_copy(data: Inputs, feed: Feed) -> DatePartitionedTable:
    table = data.empty_warehouse().staging(feed)
    table.replace(data.staging(feed), data.calendar(feed).days)
    return table


def _load_child_dimension(data: Inputs, feed: Feed) -> DataFrame:
    staging = {
        source_feed: data.staging(source_feed) for source_feed in (ARTISTS, feed)
    }
    warehouse_version = load_staging(
        data.stored_warehouse(),
        staging,
        data.calendar(ARTISTS).days[:1],
        with_facts=False,
    )
    return format_validity_dates(warehouse_version.dimension(feed))


def _facts(data: Inputs, feed: Feed, day: date | None) -> DataFrame:
    return load_facts(
        data.stored_warehouse(),
        feed,
        data.staging(feed),
        _resolve_run_dates(data, feed, day),
    ).facts(feed)


def _resolve_run_dates(data: Inputs, feed: Feed, day: date | None) -> tuple[date, ...]:
    return (day,) if day else data.calendar(feed).days[-1:]
