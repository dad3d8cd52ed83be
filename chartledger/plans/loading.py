"""Load staged dates into the dimension and fact tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.errors import OutOfOrderLoadError
from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import any_null
from chartledger.model import ARTISTS, FEEDS, Feed
from chartledger.operators import backlog, keys, versioning
from chartledger.operators.facts import build_facts_from_new_versions
from chartledger.operators.ordering import NumberedRows
from chartledger.operators.outages import Outage, get_held_keys
from chartledger.plans.staging import stage_responses
from chartledger.runtime.parallelism import small_splits
from chartledger.runtime.scratch import materialize, scratch_scope
from chartledger.runtime.session import run_concurrently
from chartledger.sources.tables import filter_by_dates
from chartledger.sources.warehouse import (
    PendingSnapshot,
    WarehouseSnapshot,
    LoadProgress,
    Warehouse,
)

log = logging.getLogger(__name__)


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    days: Sequence[date],
    strict: bool = False,
) -> WarehouseSnapshot:
    """Load raw responses for the given run dates into the chart, staging, dimension and fact tables."""
    snapshot = warehouse.latest()
    days = get_unseen_days(snapshot, days)
    if not days:
        return snapshot
    stage_responses(warehouse, responses, days, strict=strict)
    return load_staging(
        warehouse, {feed: warehouse.staging(feed).read(days) for feed in FEEDS}, days
    )


def load_staging(
    warehouse: Warehouse,
    staging: Mapping[Feed, DataFrame],
    days: Sequence[date],
    with_facts: bool = True,
    outage: Outage | None = None,
) -> WarehouseSnapshot:
    """Merge the given dates of each staged feed into its dimension, write the facts, and publish atomically.

    Reloading the latest date is a no-op, and older dates are rejected. A date with no rows for a feed does not count as
    a run of that feed, so no entries are marked as leaving and late-arriving rows can still be loaded. Rows with nulls,
    and child rows whose artist is unknown as of their date, go to the quarantine table ``<kind>_rows``. Entries missing
    only because of a single date's ``outage`` are recorded in the table ``held_<kind>s`` instead of marked as leaving.
    """
    draft = warehouse.draft()
    pending_days = {
        feed: feed_days
        for feed in staging
        if (feed_days := get_pending_days(draft.base, feed, days))
    }
    return load_into_draft(draft, staging, pending_days, with_facts, outage)


def catch_up(
    warehouse: Warehouse, staging: Mapping[Feed, DataFrame], days_per_edition: int = 31
) -> WarehouseSnapshot:
    """Load all staged dates that are not yet loaded, with the same result as loading them one at a time.

    Dates are merged in batches of ``days_per_edition``, one pass per batch, and a restart resumes after the last
    published batch. Each feed has its own calendar, so one may be staged later than the others. A late-arriving date
    before the feed's last run is rejected; use :func:`chartledger.plans.restating.correct_days` instead.
    """
    snapshot = warehouse.latest()
    unloaded_days = {
        feed: staged_days(df) - set(snapshot.loaded_days(feed))
        for feed, df in staging.items()
    }
    backlog_days = sorted(
        {
            day
            for feed, days in unloaded_days.items()
            for day in get_pending_days(snapshot, feed, days)
        }
    )
    for start in range(0, len(backlog_days), days_per_edition):
        batch = backlog_days[start : start + days_per_edition]
        pending_days = {
            feed: [day for day in batch if day > snapshot.loaded_through(feed)]
            for feed in staging
        }
        snapshot = load_into_draft(warehouse.draft(), staging, pending_days)
    return snapshot


def rebuild(
    warehouse: Warehouse, staging: Mapping[Feed, DataFrame], with_facts: bool = True
) -> WarehouseSnapshot:
    """Rebuild the star schema from staging history alone and publish it as a full replacement.

    All ids are reassigned, so ``staging`` must include the artists and nothing that depends on the old ids is kept.
    """
    if ARTISTS not in staging:
        raise ValueError(
            "tracks and albums cannot be rebuilt without the artists they belong to"
        )
    empty_snapshot = WarehouseSnapshot(
        replace(warehouse, inherited={}),
        warehouse.latest().number,
        folders={},
        recorded_progress={},
    )
    days = sorted(set().union(*map(staged_days, staging.values())))
    return load_into_draft(
        PendingSnapshot(empty_snapshot),
        staging,
        dict.fromkeys(staging, days),
        with_facts,
    )


def get_pending_days(
    snapshot: WarehouseSnapshot, feed: Feed, days: Collection[date]
) -> list[date]:
    """Return the given dates not yet loaded into a dimension, ascending. Raises if any precedes its last loaded date."""
    last_loaded_day = snapshot.loaded_through(feed)
    if min(days, default=last_loaded_day) < last_loaded_day:
        raise OutOfOrderLoadError(
            f"{feed.dimension_table} is loaded through {last_loaded_day} and cannot take {min(days)}"
        )
    return sorted(set(days) - set(snapshot.loaded_days(feed)))


def get_unseen_days(snapshot: WarehouseSnapshot, days: Collection[date]) -> list[date]:
    """Return the given dates not yet processed for all feeds, ascending. Raises if any is out of order."""
    pending_days = {
        day for feed in FEEDS for day in get_pending_days(snapshot, feed, days)
    }
    return sorted(day for day in pending_days if not snapshot.has_seen(day))


def staged_days(staging: DataFrame) -> set[date]:
    return set(RunCalendar.of(staging).days)


def load_into_draft(
    draft: PendingSnapshot,
    staging: Mapping[Feed, DataFrame],
    pending_days: Mapping[Feed, Sequence[date]],
    with_facts: bool = True,
    outage: Outage | None = None,
) -> WarehouseSnapshot:
    """Merge each feed's ``pending_days`` without validating their order, and publish the draft if anything changed."""
    staging = {
        feed: filter_by_dates(staging[feed], days)
        for feed, days in pending_days.items()
    }
    base, spark = draft.base, draft.warehouse.spark
    with scratch_scope(spark), small_splits(spark):
        # Assign artist ids first so the three feeds can then be merged independently.
        build_registry = partial(_build_artist_registry, base, staging.get(ARTISTS))
        plan_tasks = [
            partial(
                _FeedLoad.plan,
                draft,
                f,
                staging[f],
                pending_days[f],
                with_facts,
                outage,
            )
            for f in staging
        ]
        registry, *loads = run_concurrently(spark, [build_registry, *plan_tasks])
        if any(
            day < base.loaded_through(ARTISTS)
            for load in loads
            for day in load.runs.days
        ):
            registry = _with_arrival_dates(registry, base)
        run_concurrently(
            spark,
            [
                partial(step, registry)
                for load in loads
                for step in (load.merge, load.set_aside)
            ],
        )
    if (
        draft.preview().folders == base.folders
        and draft.preview().recorded_progress == base.recorded_progress
    ):
        return base
    snapshot = draft.publish()
    log.info("published edition %d of %s", snapshot.number, draft.warehouse.root)
    return snapshot


def _build_artist_registry(
    base: WarehouseSnapshot, artist_staging: DataFrame | None
) -> NumberedRows:
    stored = base.live_versions(ARTISTS)
    if artist_staging is None:
        return NumberedRows(keys.get_stored_artist_registry(stored), last=-1)
    last_id = base.progress(ARTISTS).last_entity_id
    return keys.register_artists(
        stored, artist_staging, last_id, base.reserved_ids(ARTISTS)
    )


def _with_arrival_dates(
    registry: NumberedRows, base: WarehouseSnapshot
) -> NumberedRows:
    """Fill ``known_from`` with the first effective date of artists added by earlier loads, for feeds that lag behind."""
    is_not_inherited = F.col("id") > base.progress(ARTISTS).last_inherited_id
    first_seen = F.when(F.every(is_not_inherited), F.min("effective_date")).alias(
        "arrived"
    )
    joined = registry.rows.join(
        base.dimension(ARTISTS).groupBy("artist_name").agg(first_seen),
        "artist_name",
        "left",
    )
    return NumberedRows(
        joined.withColumn("known_from", F.coalesce("known_from", "arrived")).drop(
            "arrived"
        ),
        registry.last,
    )


@dataclass(frozen=True)
class _FeedLoad:
    """The state and steps for loading a single feed."""

    draft: PendingSnapshot
    feed: Feed
    staging: DataFrame
    days: Sequence[date]
    with_facts: bool
    outage: Outage | None
    runs: RunCalendar
    """The subset of ``days`` on which this feed has rows."""
    progress: LoadProgress
    """The id high-water marks before the load, and the loaded dates after it."""

    @classmethod
    def plan(
        cls,
        draft: PendingSnapshot,
        feed: Feed,
        staging: DataFrame,
        days: Sequence[date],
        with_facts: bool,
        outage: Outage | None,
    ) -> _FeedLoad:
        base_progress = draft.base.progress(feed)
        runs = RunCalendar.of(staging)
        empty_days = tuple(sorted({*base_progress.empty_days, *days} - set(runs.days)))
        progress = replace(
            base_progress, days=(*base_progress.days, *runs.days), empty_days=empty_days
        )
        return cls(draft, feed, staging, days, with_facts, outage, runs, progress)

    def merge(self, registry: NumberedRows) -> None:
        """Write the updated stored versions, the new versions and the facts."""
        draft, feed = self.draft, self.feed
        if not self.runs.days and draft.base.holds(feed):
            draft.record(feed, self.progress)
            return
        stored = draft.take_live_versions(feed)
        is_full_history = not draft.base.holds(feed)
        if self.runs.days and not self.outage:
            reserved_ids = draft.base.reserved_ids(feed)
            last_entity_id = (
                self.progress.last_entity_id if feed.is_child else registry.last
            )
            positioned = backlog.build_positioned_versions(
                feed,
                stored,
                self.staging,
                registry.rows,
                reserved_ids,
                self.runs,
                is_full_history,
            )
            timeline = backlog.extract_baseline_rows(positioned)
            close_versions = partial(
                backlog.carried_versions, feed, stored, positioned, is_full_history
            )
            assign_ids = partial(
                backlog.numbered_gain,
                feed,
                positioned,
                self.runs,
                self.progress.last_id,
                last_entity_id,
            )
        else:
            timeline = materialize(
                versioning.build_timeline(
                    feed, stored, self._identified(registry), self.runs
                ),
                compact=True,
            )
            timeline = (
                self.outage.hold(feed, timeline, registry.rows)
                if self.outage
                else timeline
            )
            close_versions = partial(
                (
                    versioning.close_in_history
                    if is_full_history
                    else versioning.close_superseded
                ),
                feed,
                stored,
                timeline,
            )
            assign_ids = partial(self._numbered_gain, timeline, registry)
        writes = [
            partial(self._carry, close_versions),
            partial(self._gain, timeline, assign_ids),
        ]
        if self.outage:
            writes.append(
                partial(
                    draft.warehouse.held(feed).replace,
                    get_held_keys(feed, timeline),
                    self.days,
                )
            )
        run_concurrently(timeline.sparkSession, writes)

    def set_aside(self, registry: NumberedRows) -> None:
        """Quarantine the rows excluded from the merge. Only unknown artists are joined back to the staged rows."""
        rejected = self.staging.filter(any_null(self.staging.columns)).withColumn(
            "reason", F.lit("null_value")
        )
        if self.feed.is_child:
            orphans = keys.filter_unknown_artist_rows(
                self.staging.dropna(), registry.rows
            ).drop("known_from")
            rejected = rejected.unionByName(
                orphans.withColumn("reason", F.lit("unknown_artist"))
            )
        self.draft.warehouse.quarantine(f"{self.feed.kind}_rows").replace(
            rejected, self.days
        )

    def _identified(self, registry: NumberedRows) -> DataFrame:
        return (
            keys.with_artist_ids(self.staging, registry.rows)
            if self.feed.is_child
            else self.staging
        )

    def _carry(self, close_versions: Callable[[], DataFrame]) -> None:
        self.draft.add_versions(self.feed, close_versions())

    def _numbered_gain(
        self, timeline: DataFrame, registry: NumberedRows
    ) -> versioning.NewVersions:
        draft = self.draft
        feed = self.feed
        progress = self.progress
        entity_ids = registry
        if feed.is_child:
            entity_ids = versioning.assign_new_entity_ids(
                feed, timeline, progress.last_entity_id, draft.base.reserved_ids(feed)
            )
        return versioning.assign_version_ids(
            feed, timeline, entity_ids, progress.last_id
        )

    def _gain(
        self, timeline: DataFrame, assign_ids: Callable[[], versioning.NewVersions]
    ) -> None:
        draft = self.draft
        feed = self.feed
        progress = self.progress
        numbered = assign_ids()
        writes = [partial(draft.add_versions, feed, numbered.versions)]
        if self.with_facts and feed.is_child:
            writes.append(partial(self._write_facts, numbered.versions, timeline))
        run_concurrently(timeline.sparkSession, writes)
        draft.record(
            feed,
            replace(
                progress,
                last_id=numbered.last_id,
                last_entity_id=numbered.last_entity_id,
            ),
        )
        log.info(
            "%s gained %d versions",
            feed.dimension_table,
            numbered.last_id - progress.last_id,
        )

    def _write_facts(self, new_versions: DataFrame, timeline: DataFrame) -> None:
        self.draft.replace_facts(
            self.feed,
            build_facts_from_new_versions(self.feed, new_versions, timeline),
            self.days,
        )
