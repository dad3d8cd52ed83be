"""Transform raw API responses into the chart and staging tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.errors import InvalidInputError
from chartledger.functions.rows import any_null, first_by
from chartledger.model import FEEDS, Feed
from chartledger.operators import extraction
from chartledger.operators.snapshots import deduplication_order
from chartledger.runtime.parallelism import estimate_partition_count
from chartledger.runtime.scratch import materialize, scratch_scope
from chartledger.runtime.session import run_concurrently
from chartledger.sources.responses import (
    USABLE_STATUSES,
    parse_responses,
    unusable_responses,
    drop_parsed_bodies,
)
from chartledger.sources.tables import DatePartitionedTable, filter_by_dates
from chartledger.sources.warehouse import Warehouse


def stage_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    days: Sequence[date],
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
) -> None:
    """Overwrite the given date partitions of the chart table and the staging tables of ``feeds``.

    Invalid rows go to the quarantine tables ``responses``, ``unanswered_chart_rows``, ``track_elements`` and
    ``album_elements``. In ``strict`` mode the first invalid row fails the job instead, before anything is written.
    A job for a subset of feeds skips the other feeds' response bodies, so it uses a separate quarantine table such as
    ``chart_track_responses``.
    """
    excluded_methods = [feed.method for feed in FEEDS if feed not in feeds]
    with scratch_scope(warehouse.spark):
        parsed, chart = read_responses(
            responses.filter(~F.col("method").isin(excluded_methods)), days
        )
        stage_parsed(warehouse, parsed, chart, days, feeds, strict)


def read_responses(
    responses: DataFrame, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed responses and charts for ``days``, materialized because all downstream steps reuse them."""
    parsed = materialize(
        drop_parsed_bodies(parse_responses(filter_by_dates(responses, days))),
        compact=True,
    )
    return parsed, materialize(extraction.extract_daily_charts(parsed), compact=True)


def stage_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    chart: DataFrame,
    days: Sequence[date],
    feeds: Sequence[Feed],
    strict: bool,
) -> None:
    """Stage the output of :func:`read_responses`. See :func:`stage_responses` for details."""
    prefix_parts = (
        ["chart", *(feed.kind for feed in feeds)] if len(feeds) < len(FEEDS) else []
    )
    outputs = []
    quarantine_builders = {
        "_".join([*prefix_parts, "responses"]): partial(unusable_responses, parsed)
    }
    for feed in feeds:
        if feed.is_child:
            outputs.append(
                (
                    warehouse.staging(feed),
                    partial(extraction.child_snapshots, feed, chart, parsed),
                )
            )
            quarantine_builders[f"{feed.kind}_elements"] = partial(
                extraction.element_faults, feed, parsed
            )
        else:
            outputs.append(
                (
                    warehouse.staging(feed),
                    partial(extraction.artist_snapshots, chart, parsed),
                )
            )
            quarantine_builders["unanswered_chart_rows"] = partial(
                extraction.unanswered_chart_rows, chart, parsed
            )
    outputs.append((warehouse.chart(), lambda: chart))
    for name, build_rows in quarantine_builders.items():
        if strict:
            _raise_if_any_invalid(name, build_rows())
        outputs.append((warehouse.quarantine(name), build_rows))
    run_concurrently(
        warehouse.spark,
        [partial(_replace, table, build_rows, days) for table, build_rows in outputs],
    )


def validate_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    days: Sequence[date],
    strict: bool = False,
) -> DataFrame:
    """Classify the responses for the given dates and count the ``elements`` in each usable one.

    Unusable responses go to the quarantine table ``responses``, or fail the job in ``strict`` mode.
    """
    parsed = drop_parsed_bodies(parse_responses(filter_by_dates(responses, days)))
    element_count = F.when(
        F.col("status").isin(*USABLE_STATUSES),
        F.coalesce(F.array_size("items"), F.lit(1)),
    )
    classified = materialize(
        parsed.withColumn("elements", element_count).drop("items", "answer")
    )
    unusable = unusable_responses(classified)
    if strict:
        _raise_if_any_invalid("responses", unusable)
    warehouse.quarantine("responses").replace(unusable, days)
    return classified.select(
        "response_id", "stats_date", "method", "status", "elements"
    )


def deduplicate_staging(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Deduplicate raw rows into the warehouse's staging table and return a deduplication report.

    For each natural key and date, ``copies`` counts the input rows, ``rejected`` the rows containing a null, and
    ``variants`` the distinct measure combinations among the rest. Rejected rows go to the quarantine table
    ``<kind>_nulls``.
    """
    key_columns = [*feed.natural_key, "stats_date"]
    has_null = any_null(feed.staging_schema.names)
    rows = filter_by_dates(raw, days)
    # One shuffle on the natural key serves both aggregations and co-locates each key's dates for better compression.
    variant_counts = (
        rows.repartition(estimate_partition_count(rows), *feed.natural_key)
        .groupBy(*key_columns, *feed.measures)
        .count()
    )
    best_measures = first_by(
        [has_null, *deduplication_order(feed)],
        *(F.when(~has_null, F.col(name)).alias(name) for name in feed.measures),
    )
    dedup_stats = variant_counts.groupBy(*key_columns).agg(
        best_measures.alias("best"),
        F.sum("count").alias("copies"),
        F.sum(F.when(has_null, F.col("count")).otherwise(0)).alias("rejected"),
        F.count_if(~has_null).alias("variants"),
    )
    dedup_stats = dedup_stats.select(
        "stats_date", *feed.natural_key, "best.*", "copies", "rejected", "variants"
    )
    report = materialize(dedup_stats, compact=True)
    deduplicated = report.filter(F.col("variants") > 0).select(
        *feed.staging_schema.names
    )
    outputs = [
        (warehouse.staging(feed), deduplicated),
        (warehouse.quarantine(f"{feed.kind}_nulls"), raw.filter(has_null)),
    ]
    run_concurrently(
        warehouse.spark, [partial(table.replace, rows, days) for table, rows in outputs]
    )
    return report


def _replace(
    table: DatePartitionedTable, rows: Callable[[], DataFrame], days: Sequence[date]
) -> None:
    table.replace(rows(), days)


def _raise_if_any_invalid(name: str, rows: DataFrame) -> None:
    if invalid_row := rows.drop("body").first():
        raise InvalidInputError(f"unusable input among {name}: {invalid_row.asDict()}")
