"""Standalone fact table loads against existing dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from chartledger.functions.dates import RunCalendar
from chartledger.model import ARTISTS, Feed
from chartledger.operators.facts import (
    build_daily_facts,
    build_facts_from_history,
    with_stored_ids,
)
from chartledger.operators.snapshots import get_rejected_rows
from chartledger.runtime.session import run_concurrently
from chartledger.sources.tables import repartition_by_date
from chartledger.sources.warehouse import WarehouseSnapshot, Warehouse


def load_facts(
    warehouse: Warehouse, feed: Feed, staging: DataFrame, days: Sequence[date]
) -> WarehouseSnapshot:
    """Resolve names to durable ids and publish the resulting facts, overwriting the given dates.

    Rows with a null value or no matching id are written to the quarantine table ``<kind>_facts``.
    """
    draft = warehouse.draft()
    resolved = with_stored_ids(
        feed,
        staging,
        {source: draft.base.live_versions(source) for source in (ARTISTS, feed)},
    )
    rejected = get_rejected_rows(resolved, staging.columns, "no_id")
    run_concurrently(
        warehouse.spark,
        [
            partial(
                draft.replace_facts,
                feed,
                repartition_by_date(build_daily_facts(feed, resolved), days),
                days,
            ),
            partial(warehouse.quarantine(f"{feed.kind}_facts").replace, rejected, days),
        ],
    )
    return draft.publish()


def recover_facts(warehouse: Warehouse, feed: Feed) -> WarehouseSnapshot:
    """Rebuild and publish track or album facts for every run in the dimension history. Use when staging data is lost."""
    draft = warehouse.draft()
    versions = draft.base.dimension(feed)
    calendar = RunCalendar.of(versions, "effective_date")
    draft.replace_facts(
        feed,
        repartition_by_date(
            build_facts_from_history(feed, versions, calendar), calendar.days
        ),
        calendar.days,
    )
    return draft.publish()
