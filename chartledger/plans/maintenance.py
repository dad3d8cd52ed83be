"""Maintenance jobs that rewrite stored dimensions. Each publishes a new snapshot and leaves its input unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chartledger.functions.rows import union_by_name
from chartledger.model import ALBUMS, ARTISTS, FEEDS, Feed
from chartledger.operators.repairs import (
    compact_history,
    repair_album_history,
    build_canonical_id_map,
    with_canonical_ids,
)
from chartledger.operators.snapshots import deduplicate_daily_rows
from chartledger.runtime.scratch import materialize, scratch_scope
from chartledger.runtime.session import run_concurrently
from chartledger.sources.tables import repartition_by_date
from chartledger.sources.warehouse import PendingSnapshot, WarehouseSnapshot, Warehouse

DROPPED_ALBUM_VERSIONS = "dropped_album_versions"
ID_MAP = "id_map"


def repair_albums(warehouse: Warehouse) -> WarehouseSnapshot:
    """Repair the album dimension and save the dropped versions to :data:`DROPPED_ALBUM_VERSIONS`."""
    draft = warehouse.draft()
    stored = draft.base.dimension(ALBUMS)
    draft.replace_dimension(ALBUMS, repair_album_history(stored))
    dropped = stored.join(
        draft.preview().dimension(ALBUMS).select("id"), "id", "left_anti"
    )
    draft.replace_table(DROPPED_ALBUM_VERSIONS, dropped)
    return draft.publish()


def compact_dimension(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Merge the unchanged versions of a child dimension, and return it with the ``versions`` merged into each row."""
    draft = warehouse.draft()
    compacted = materialize(compact_history(feed, draft.base.dimension(feed)))
    draft.replace_dimension(feed, compacted)
    draft.publish()
    return compacted


def consolidate_ids(warehouse: Warehouse) -> WarehouseSnapshot:
    """Remap each artist, track and album with multiple ids to its smallest id, in both dimensions and facts.

    Artists are merged first, so that tracks and albums stored under different ids of one artist are grouped together.
    The id mappings are recorded in the table :data:`ID_MAP`.
    """
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        artist_id_map = materialize(
            build_canonical_id_map(ARTISTS, draft.base.dimension(ARTISTS))
        )
        id_maps = run_concurrently(
            warehouse.spark,
            [partial(_remap_ids, draft, feed, artist_id_map) for feed in FEEDS],
        )
        draft.replace_table(ID_MAP, union_by_name(id_maps))
    return draft.publish()


def _remap_ids(
    draft: PendingSnapshot, feed: Feed, artist_id_map: DataFrame
) -> DataFrame:
    versions = with_canonical_ids(
        draft.base.dimension(feed), "artist_id", artist_id_map
    )
    facts = with_canonical_ids(draft.base.facts(feed), "artist_id", artist_id_map)
    entity_id_map = artist_id_map
    if feed.is_child:
        entity_id_map = materialize(build_canonical_id_map(feed, versions))
        versions, facts = (
            with_canonical_ids(df, feed.entity_id, entity_id_map)
            for df in (versions, facts)
        )
    draft.replace_dimension(feed, versions)
    if days := draft.base.fact_days(feed):
        draft.replace_facts(
            feed,
            repartition_by_date(
                deduplicate_daily_rows(feed, facts, feed.fact_key), days
            ),
            days,
        )
    return entity_id_map
