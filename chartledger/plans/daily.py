"""End-to-end daily pipeline, ordered so that a failed fetch is not recorded as an entry leaving the chart."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from chartledger.errors import IncompleteDayError
from chartledger.model import ARTISTS, FEEDS
from chartledger.operators.outages import Outage, failed_requests
from chartledger.plans.fetching import FetchPolicy, fetch_day
from chartledger.plans.loading import load_staging, get_unseen_days
from chartledger.plans.staging import read_responses, stage_parsed
from chartledger.runtime.scratch import scratch_scope
from chartledger.sources.landing import Landing
from chartledger.sources.transport import Transport
from chartledger.sources.warehouse import WarehouseSnapshot, Warehouse

FAILED_REQUESTS = "failed_requests"


def run_day(
    warehouse: Warehouse,
    landing: Landing,
    tags: DataFrame,
    day: date,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    allow_failures: bool = False,
) -> WarehouseSnapshot:
    """Fetch the charts for ``tags`` and their artists, then load the day with :func:`validate_and_load_day`.

    Rerun after an outage to retry only the requests that have no usable response.
    """
    if not get_unseen_days(snapshot := warehouse.latest(), [day]):
        return snapshot
    fetch_day(landing, tags, day, transport, replace(policy, refetch_failed=True))
    return validate_and_load_day(
        warehouse, read_complete_responses(landing, day), day, allow_failures
    )


def read_complete_responses(landing: Landing, day: date) -> DataFrame:
    """Read a date's responses from the landing zone. Raises if its fetch has not completed."""
    if not landing.is_complete(day):
        raise IncompleteDayError(f"the fetching of {day} has not ended")
    return landing.answers([day])


def validate_and_load_day(
    warehouse: Warehouse,
    responses: DataFrame,
    day: date,
    allow_failures: bool = False,
    strict: bool = False,
) -> WarehouseSnapshot:
    """Check a date for failed requests, then load its chart, staging, dimension and fact tables.

    Requests without a usable response are written to the ``failed_requests`` table. If there are any, the date is
    rejected and nothing else is written. With ``allow_failures`` the date is loaded anyway, and the entries those
    requests would have covered are left unchanged. Loading an already loaded date is a no-op.
    """
    if not get_unseen_days(snapshot := warehouse.latest(), [day]):
        return snapshot
    with scratch_scope(warehouse.spark):
        parsed, chart = read_responses(responses, [day])
        failures_table = warehouse.dated_table(FAILED_REQUESTS)
        failures_table.replace(failed_requests(chart, parsed), [day])
        failures = failures_table.read([day])
        if not allow_failures and (
            counts := sorted(failures.groupBy("method").count().collect())
        ):
            raise IncompleteDayError(
                f"requests of {day} have failed: {dict(counts)}; see {failures_table.path}"
            )
        stage_parsed(warehouse, parsed, chart, [day], FEEDS, strict)
        staging = {feed: warehouse.staging(feed).read([day]) for feed in FEEDS}
        return load_staging(
            warehouse,
            staging,
            [day],
            outage=Outage(failures, chart, snapshot.dimension(ARTISTS)),
        )
