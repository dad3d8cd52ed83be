"""Incrementally load completed days from the landing zone into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartledger.functions.dates import RunCalendar
from chartledger.plans.daily import validate_and_load_day
from chartledger.plans.loading import load_responses
from chartledger.sources.landing import Landing
from chartledger.sources.warehouse import WarehouseSnapshot, Warehouse
from chartledger.streaming.running import drain


def load_completed_days(
    warehouse: Warehouse, landing: Landing, hold_unanswered: bool = False
) -> WarehouseSnapshot:
    """Load every day marked complete in the landing zone since the last call.

    The stream reads completion markers rather than responses, because chart exits cannot be detected from a partial
    day. Days in the same micro-batch are merged in one pass, and already processed days are skipped. A day older than
    one already loaded fails the stream until it has been staged and the warehouse rebuilt.

    With ``hold_unanswered``, days are loaded one at a time and entries whose requests failed are not treated as exits.
    """

    def process_batch(completions_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.latest()
        days = [
            day
            for day in RunCalendar.of(completions_df).days
            if not snapshot.has_seen(day)
        ]
        if hold_unanswered:
            for day in days:
                validate_and_load_day(
                    warehouse, landing.answers([day]), day, allow_failures=True
                )
        else:
            load_responses(warehouse, landing.answers(days), days)

    drain(warehouse, "completed_days", landing.completions(), process_batch)
    return warehouse.latest()
