"""Streaming jobs over incoming responses. None uses a watermark, so late-arriving data is never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartledger.audits.responses import with_timely_response_flag
from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import union_by_name
from chartledger.functions.text import lookup_key
from chartledger.model import ARTISTS, CHART_METHOD, Feed
from chartledger.operators import extraction
from chartledger.operators.extraction import REQUEST_KEY
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize
from chartledger.runtime.session import run_concurrently
from chartledger.sources.responses import (
    parse_methods,
    parse_responses,
    unusable_responses,
    drop_parsed_bodies,
)
from chartledger.sources.tables import DatePartitionedTable
from chartledger.sources.warehouse import Warehouse
from chartledger.streaming.running import drain
from chartledger.streaming.upserts import UpsertTable

_OVERDUE_COLUMNS = "response_id BIGINT, rank INT, stats_date DATE, tag STRING, name STRING, fetched_at TIMESTAMP"


def flatten_lists(
    warehouse: Warehouse, feed: Feed, responses_df: DataFrame
) -> DatePartitionedTable:
    """Append each valid track or album in each response to ``landed_<kind>s`` exactly once, without deduplicating.

    Invalid records go to the quarantine tables ``landed_<kind>_responses`` and ``landed_<kind>_elements``.
    """
    method = feed.method
    prefix = f"landed_{feed.kind}"
    columns = [
        "response_id",
        "position",
        "stats_date",
        "lookup_key",
        "name",
        *feed.counters,
    ]

    def flatten(parsed_df: DataFrame) -> DataFrame:
        elements_df = extraction.extract_valid_elements(
            feed, extraction.filter_list_responses(parsed_df, method)
        )
        return elements_df.select(*columns, *(["rank"] if feed.ranked else []))

    stream_df = drop_parsed_bodies(parse_methods(responses_df, method))
    table = warehouse.dated_table(f"{prefix}s", flatten(stream_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        outputs = [
            (table, flatten(parsed_df)),
            (
                warehouse.quarantine(f"{prefix}_responses"),
                unusable_responses(parsed_df),
            ),
            (
                warehouse.quarantine(f"{prefix}_elements"),
                extraction.element_faults(feed, parsed_df),
            ),
        ]
        run_concurrently(
            warehouse.spark,
            [partial(target.append_batch, df, batch_id) for target, df in outputs],
        )

    drain(warehouse, f"{prefix}s", stream_df, process_batch)
    return table


def monitor_fetch_health(
    warehouse: Warehouse, responses_df: DataFrame, window: str = "5 minutes"
) -> UpsertTable:
    """Upsert request volume and failure metrics per method and time window into ``fetch_health``.

    State is one small row per window and method, so it can be retained indefinitely for late responses.
    """
    failure_columns = {
        "no_body": "no_body",
        "malformed": "malformed",
        "service_error": "service_errors",
    }
    status = F.col("status")
    metrics_df = (
        parse_responses(responses_df)
        .groupBy(
            F.window("fetched_at", window)["start"].alias("window_start"), "method"
        )
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(status == value).alias(column)
                for value, column in failure_columns.items()
            ),
            (F.count_if(status.isin(*failure_columns)) / F.count("*")).alias(
                "failure_rate"
            ),
        )
    )
    table = UpsertTable(
        warehouse.spark,
        f"{warehouse.root}/fetch_health",
        metrics_df.schema,
        ["window_start", "method"],
    )
    drain(warehouse, "fetch_health", metrics_df, table.upsert, mode="update")
    return table


def overdue_lookups(warehouse: Warehouse) -> UpsertTable:
    """Return the table maintained by :func:`monitor_overdue_lookups`."""
    schema = StructType.fromDDL(f"{_OVERDUE_COLUMNS}, cleared BOOLEAN")
    path = f"{warehouse.root}/overdue_lookups"
    return UpsertTable(
        warehouse.spark, path, schema, ["response_id", "rank"], removed_if="cleared"
    )


def monitor_overdue_lookups(
    warehouse: Warehouse,
    responses_df: DataFrame,
    max_delay: timedelta = timedelta(minutes=7),
) -> UpsertTable:
    """Track chart entries with no artist response within ``max_delay`` in ``overdue_lookups``.

    A late-arriving response can still clear an entry, but a stream-stream outer join cannot retract its output.
    Instead, each batch's entries are checked against the stored responses for their artists, and its responses against
    the overdue entries. Only newly overdue or cleared entries are written.
    """
    overdue_table = overdue_lookups(warehouse)
    lookups_table = warehouse.dated_table("lookup_answers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        entries_df = extraction.extract_chart_entries(
            extraction.filter_list_responses(parsed_df, CHART_METHOD),
            "response_id",
            "fetched_at",
        )
        lookups_df = extraction.extract_artist_records(parsed_df).select(
            *REQUEST_KEY, "fetched_at"
        )
        lookups_table.append_batch(lookups_df, batch_id)
        keys_df = entries_df.select(
            "stats_date", lookup_key("name").alias("lookup_key")
        ).distinct()
        matched_df = skew_join(
            lookups_table.read(RunCalendar.of(entries_df).days),
            keys_df,
            REQUEST_KEY,
            "left_semi",
        )
        new_overdue_df = with_timely_response_flag(
            entries_df, matched_df, max_delay, "cleared"
        ).filter("NOT cleared")
        cleared_df = with_timely_response_flag(
            overdue_table.read(before_batch=batch_id), lookups_df, max_delay, "cleared"
        ).filter("cleared")
        overdue_table.upsert(
            union_by_name([new_overdue_df, cleared_df]).select(
                *overdue_table.schema.names
            ),
            batch_id,
        )

    stream_df = parse_methods(responses_df, CHART_METHOD, ARTISTS.method).drop("body")
    drain(warehouse, "overdue_lookups", stream_df, process_batch)
    return overdue_table
