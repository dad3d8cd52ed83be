"""Fetch responses from the chart service into the landing zone."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chartledger.functions.text import encoded_key, tag_words
from chartledger.model import CHART_METHOD, FEEDS, LANDED_SCHEMA
from chartledger.operators.extraction import (
    get_charted_artists,
    extract_daily_charts,
    is_usable,
)
from chartledger.operators.ordering import number_rows
from chartledger.runtime.scratch import materialize, scratch_scope
from chartledger.sources.landing import Landing
from chartledger.sources.responses import parse_methods, parse_responses
from chartledger.sources.retries import SendFunction, send_with_retries
from chartledger.sources.tables import filter_by_dates
from chartledger.sources.transport import Transport, build_request_url

# Genre tags whose charts are fetched unless the caller specifies others.
DEFAULT_TAGS = (
    "heavy+metal",
    "thrash+metal",
    "nu+metal",
    "black+metal",
    "doom+metal",
    "industrial+metal",
    "progressive+metal",
    "power+metal",
    "symphonic+metal",
    "folk+metal",
    "death+metal",
    "deathcore",
)

REQUEST_COLUMNS = ["stats_date", "method", "lookup_key"]
_BODIES_PER_BATCH = 500


@dataclass(frozen=True)
class FetchPolicy:
    concurrency: int = 8
    """Maximum number of concurrent requests across the cluster."""
    retries: int = 5
    pause: float = 1.0
    """Delay in seconds before the first retry."""
    wave_size: int = 1_000_000
    """Number of requests per write to the landing zone. An interruption loses at most one wave of responses."""
    refetch_failed: bool = False
    """Whether to resend requests whose stored response is unusable."""


def build_artist_requests(chart: DataFrame) -> DataFrame:
    """Build the three requests for each artist on a day's charts, deduplicated across tags."""
    return get_charted_artists(chart).withColumn(
        "method", F.explode(F.lit([feed.method for feed in FEEDS]))
    )


def plan_requests(chart: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests from :func:`build_artist_requests` with their target URLs."""
    return build_artist_requests(chart).select(
        "stats_date",
        "method",
        "name",
        "chart_rows",
        "lookup_key",
        encoded_key("name").alias("encoded_key"),
        build_request_url(endpoint, "method", "name").alias("url"),
    )


def fetch_requests(
    landing: Landing,
    requests: DataFrame,
    days: Sequence[date],
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
) -> int:
    """Send each distinct request for the given dates that is not yet in the landing zone, and return the count.

    The raw result of each request's last attempt is stored, whether or not it succeeded. If ``requests`` has a ``name``
    column, names that share a lookup key are fetched separately and each is stored with its ``asked_name``.
    """
    asked_name = (
        F.col("name") if "name" in requests.columns else F.lit(None).cast("string")
    )
    distinct_requests = (
        filter_by_dates(requests, days)
        .withColumn("asked_name", asked_name)
        .dropDuplicates([*REQUEST_COLUMNS, "asked_name"])
    )
    responses = landing.answers(days)
    completed = (
        parse_responses(responses).where(is_usable())
        if policy.refetch_failed
        else responses
    )
    completed = completed.select(
        F.struct(*REQUEST_COLUMNS).alias("done"), F.col("asked_name").alias("done_for")
    )
    join_condition = (F.struct(*REQUEST_COLUMNS) == F.col("done")) & F.coalesce(
        F.col("asked_name") == F.col("done_for"), F.lit(True)
    )
    last_id = landing.last_response_id()
    with scratch_scope(landing.spark):
        pending_requests = transport.prepare(
            distinct_requests.join(completed, join_condition, "left_anti")
        )
        queue = number_rows(
            pending_requests, [*REQUEST_COLUMNS, "asked_name"], "response_id", last_id
        )
        wave_number = F.expr(f"(response_id - {last_id + 1}) DIV {policy.wave_size}")
        waves = materialize(
            queue.rows.withColumn("wave", wave_number), "wave", compact=True
        )
        for wave, id_offset in enumerate(range(last_id, queue.last, policy.wave_size)):
            landing.reserve_ids(min(id_offset + policy.wave_size, queue.last))
            # Each task sends one request at a time, so the partition count caps concurrency.
            wave_requests = waves.where(F.col("wave") == wave).repartition(
                policy.concurrency, "response_id"
            )
            sender = _make_sender(transport.send, policy.retries, policy.pause)
            landing.outcomes.append(wave_requests.mapInArrow(sender, LANDED_SCHEMA))
    return queue.last - last_id


def fetch_day(
    landing: Landing,
    tags: DataFrame,
    day: date,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
) -> None:
    """Fetch the chart for each ``tag``, then each charted artist's totals, tracks and albums, and mark the day complete."""
    chart_requests = tags.select(
        F.lit(day).alias("stats_date"),
        F.lit(CHART_METHOD).alias("method"),
        F.col("tag").alias("lookup_key"),
        tag_words("tag").alias("name"),
    )
    run = landing.mark_started(day)
    fetch_requests(landing, chart_requests, [day], transport, policy)
    chart = extract_daily_charts(parse_methods(landing.answers([day]), CHART_METHOD))
    fetch_requests(landing, build_artist_requests(chart), [day], transport, policy)
    landing.mark_complete(day, run)


def _make_sender(send: SendFunction, retries: int, retry_delay: float):
    schema = to_arrow_schema(LANDED_SCHEMA)

    def send_request(request: dict) -> dict:
        response, attempts, succeeded = send_with_retries(
            send, request, retries, retry_delay
        )
        return request | {
            "response_id": (
                request["response_id"]
                if response.response_id is None
                else response.response_id
            ),
            "fetched_at": datetime.now(timezone.utc),
            "body": response.body,
            "error": response.error,
            "attempts": attempts,
            "succeeded": succeeded,
        }

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BODIES_PER_BATCH):
                requests = batch.slice(start, _BODIES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [send_request(request) for request in requests], schema
                )

    return send_batches
