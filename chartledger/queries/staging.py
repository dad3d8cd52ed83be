"""Queries that build charts and staging tables from raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.rows import union_by_name
from chartledger.model import ALBUMS, ARTISTS, CHILD_FEEDS, TRACKS, Feed
from chartledger.operators.extraction import element_faults
from chartledger.plans.fetching import plan_requests
from chartledger.plans.staging import (
    deduplicate_staging,
    stage_responses,
    validate_responses,
)
from chartledger.queries.inputs import Inputs
from chartledger.sources.warehouse import Warehouse

EXAMPLE_ENDPOINT = "https://api.example.invalid/2.0/"


def extract_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tag's daily artist chart as date-partitioned Parquet and read it back."""
    return _stage_feeds(Inputs(spark, data_dir)).chart().read()


def stage_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each charted artist's daily totals, with its tag label and rank."""
    return _stage_feeds(Inputs(spark, data_dir), ARTISTS).staging(ARTISTS).read()


def stage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each charted artist's daily top tracks."""
    return _stage_feeds(Inputs(spark, data_dir), TRACKS).staging(TRACKS).read()


def stage_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each charted artist's daily top albums."""
    return _stage_feeds(Inputs(spark, data_dir), ALBUMS).staging(ALBUMS).read()


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artist requests required by each day's charts, with their lookup keys and URLs."""
    return plan_requests(Inputs(spark, data_dir).charts(), EXAMPLE_ENDPOINT)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw response and quarantine the invalid ones."""
    data = Inputs(spark, data_dir)
    return validate_responses(
        data.empty_warehouse(), data.responses(), data.response_days()
    )


def element_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid track and album fields found in otherwise valid responses."""
    data = Inputs(spark, data_dir)
    invalid_fields = union_by_name(
        element_faults(feed, data.parsed(feed.method)) for feed in CHILD_FEEDS
    )
    quarantine = data.empty_warehouse().quarantine("elements")
    quarantine.replace(invalid_fields, data.response_days())
    return quarantine.read().drop("stats_date")


def staging_track_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw track staging to one row per track and day, with duplicate and conflict counts."""
    data = Inputs(spark, data_dir)
    return deduplicate_staging(
        data.empty_warehouse(), TRACKS, data.staging(TRACKS), data.calendar(TRACKS).days
    )


def _stage_feeds(data: Inputs, *feeds: Feed) -> Warehouse:
    warehouse = data.empty_warehouse()
    stage_responses(warehouse, data.responses(), data.response_days(), feeds)
    return warehouse
