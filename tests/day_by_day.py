"""Pure-Python reference implementation that loads one row and one day at a time, used to verify the Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from datetime import date

from chartledger.model import (
    ARTISTS,
    CHART_METHOD,
    CHILD_FEEDS,
    FEEDS,
    OPEN_END_DATE,
    Feed,
)
from chartledger.queries import inputs_sql as sql
from chartledger.queries import staging_sql
from chartledger.sources.warehouse import WarehouseSnapshot
from tests.support import assert_same_rows, read_table, collect_sorted_rows, run_sql


class ReferenceWarehouse:
    def __init__(self, data_dir: str | None = None):
        self.versions = {
            feed: (
                read_table(data_dir, f"prior_{feed.dimension_table}")
                if data_dir
                else []
            )
            for feed in FEEDS
        }
        self.facts = {feed: [] for feed in CHILD_FEEDS}
        self.inherited = {
            feed: len(versions) for feed, versions in self.versions.items()
        }
        self.held = {feed: [] for feed in FEEDS}

    def load(
        self,
        staging: dict[Feed, list[dict]],
        should_keep_open: Callable = lambda *args: False,
    ) -> ReferenceWarehouse:
        for run_date in sorted(
            {row["stats_date"] for rows in staging.values() for row in rows}
        ):
            for feed in FEEDS:
                if rows := [
                    row
                    for row in staging.get(feed, [])
                    if row["stats_date"] == run_date
                ]:
                    self._merge(
                        feed,
                        run_date,
                        [row for row in rows if None not in row.values()],
                        should_keep_open,
                    )
        return self

    def histories(self, feed: Feed) -> dict[tuple, list[dict]]:
        versions_by_key = defaultdict(list)
        for version in sorted(self.versions[feed], key=lambda version: version["id"]):
            key = tuple(version[name] for name in feed.version_key)
            if None not in key:
                versions_by_key[key].append(version)
        return versions_by_key

    def summary(self, feed: Feed, version: dict) -> tuple:
        """Format a dimension version as it appears in the load reports."""
        names = [
            row["artist_name"]
            for row in self.versions[ARTISTS]
            if row["artist_id"] == version["artist_id"]
        ]
        artist_name = (
            min(set(names) - {None}, default=None)
            if feed.is_child
            else version["artist_name"]
        )
        values = (
            version.get(column)
            for column in (
                feed.item,
                "current_rank",
                "max_rank",
                "playcount",
                "new_plays",
            )
        )
        return feed.kind, artist_name, *values

    def gained(self, feed: Feed) -> list[dict]:
        return self.versions[feed][self.inherited[feed] :]

    def fact_playcount(self, feed: Feed, version: dict) -> int | None:
        """Return the fact playcount on a listed track or album version's effective date, or None for other versions."""
        if not feed.is_child or not is_listed(version):
            return None
        fact_key = (
            version["effective_date"],
            version["artist_id"],
            version[feed.entity_id],
        )
        (fact,) = (
            f
            for f in self.facts[feed]
            if (f["stats_date"], f["artist_id"], f[feed.entity_id]) == fact_key
        )
        return fact["playcount"]

    def rows(self, feed: Feed) -> list[tuple]:
        return _to_tuples(self.versions[feed], feed.dimension_schema.names)

    def assert_equals(self, snapshot: WarehouseSnapshot) -> None:
        for feed in FEEDS:
            assert_same_rows(snapshot.dimension(feed), self.rows(feed))
        for feed in CHILD_FEEDS:
            assert_same_rows(
                snapshot.facts(feed),
                _to_tuples(self.facts[feed], feed.fact_schema.names),
            )

    def by_falling_id(self, feed: Feed) -> list[dict]:
        """Sort versions by descending durable id, so that a dict built from them keeps the smallest id per key."""
        return sorted(self.versions[feed], key=lambda version: -version[feed.entity_id])

    def _smallest_ids(self, feed: Feed) -> dict[tuple, int]:
        return {
            tuple(map(row.get, feed.entity_key)): row[feed.entity_id]
            for row in self.by_falling_id(feed)
        }

    def _merge(
        self, feed: Feed, run_date: date, rows: list[dict], should_keep_open: Callable
    ) -> None:
        artist_ids = self._smallest_ids(ARTISTS)
        entity_ids = self._smallest_ids(feed)
        histories = self.histories(feed)
        staged_by_key = {}
        for row in sorted(
            rows,
            key=lambda row: (
                row.get("rank"),
                -row["playcount"],
                -row.get("listeners", 0),
            ),
        ):
            key = (
                (artist_ids.get((row["artist"],)), row["name"])
                if feed.is_child
                else (row["name"], row["tag"])
            )
            if None not in key:
                staged_by_key.setdefault(key, row)

        last_id = max((version["id"] for version in self.versions[feed]), default=0)
        last_entity_id = max(
            (version[feed.entity_id] for version in self.versions[feed]), default=-1
        )
        for key in sorted({*staged_by_key, *histories}):
            open_versions = [
                version for version in histories[key] if version["last_known"] == "Yes"
            ]
            previous_version = open_versions[-1] if open_versions else {}
            if key in staged_by_key:
                values = _get_listed_values(staged_by_key[key], previous_version)
            elif is_listed(previous_version):
                if should_keep_open(feed, previous_version):
                    self.held[feed].append((run_date, previous_version))
                    continue
                values = previous_version | dict(
                    current_rank=None, is_active=False, new_plays=0, new_listeners=0
                )
            else:
                continue
            entity_key = key[: len(feed.entity_key)]
            if entity_key not in entity_ids:
                last_entity_id = entity_ids[entity_key] = last_entity_id + 1
            last_id += 1
            values |= dict(zip(feed.version_key, key)) | {
                "id": last_id,
                feed.entity_id: entity_ids[entity_key],
            }
            values |= dict(
                effective_date=run_date, expiration_date=OPEN_END_DATE, last_known="Yes"
            )
            self.versions[feed].append(
                {name: values[name] for name in feed.dimension_schema.names}
            )
            for version in open_versions:
                version.update(expiration_date=run_date, last_known="No")

        if feed.is_child:
            facts = {}
            for key, row in staged_by_key.items():
                facts.setdefault(
                    (key[0], entity_ids[key]),
                    row | {"artist_id": key[0], feed.entity_id: entity_ids[key]},
                )
            self.facts[feed] += facts.values()


def read_staging_tables(data_dir: str) -> dict[Feed, list[dict]]:
    return {feed: read_table(data_dir, feed.staging_table) for feed in FEEDS}


def build_staging_from_responses(data_dir: str) -> dict[Feed, list[dict]]:
    statements = (
        staging_sql.STAGE_ARTISTS,
        staging_sql.STAGE_TRACKS,
        staging_sql.STAGE_ALBUMS,
    )
    return {
        feed: run_sql(data_dir, statement).to_pylist()
        for feed, statement in zip(FEEDS, statements)
    }


def load_reference_with_failures(data_dir: str) -> ReferenceWarehouse:
    """Load the API responses in ``data_dir`` day by day, keeping versions open when a failed request omits them."""

    def run_query(statement: str) -> list[tuple]:
        return collect_sorted_rows(
            run_sql(
                data_dir,
                f"WITH {sql.CHART}, {sql.ARTIST_RESPONSES}, {sql.USABLE_RESPONSES} {statement}",
            )
        )

    usable_responses = set(
        run_query("SELECT stats_date, method, lookup_key FROM usable_responses")
    )
    requests = run_query(
        f"SELECT stats_date, method, lookup_key, {sql.tag_label_expr('lookup_key')} FROM documents"
    )
    charted_artists = run_query("SELECT stats_date, artist, lookup_key FROM charted")
    reference = ReferenceWarehouse(data_dir)
    staging = build_staging_from_responses(data_dir)
    for run_date in sorted({row[0] for row in requests}):
        failed_tags = {
            row[3]
            for row in requests
            if row[:2] == (run_date, CHART_METHOD) and row[:3] not in usable_responses
        }
        lookup_keys = {
            name: key
            for stats_date, name, key in charted_artists
            if stats_date == run_date
        }
        unfetched_artists = set()
        for (name, tag), history in reference.histories(ARTISTS).items():
            for latest in [
                version for version in history if version["last_known"] == "Yes"
            ][-1:]:
                unfetched_artists |= (
                    {name}
                    if tag in failed_tags
                    and is_listed(latest)
                    and name not in lookup_keys
                    else set()
                )

        def should_keep_open(feed: Feed, version: dict) -> bool:
            name = reference.summary(feed, version)[1]
            request_failed = (
                name in lookup_keys
                and (run_date, feed.method, lookup_keys[name]) not in usable_responses
            )
            return request_failed or (
                name in unfetched_artists
                if feed.is_child
                else version["artist_tag"] in failed_tags
            )

        daily_staging = {
            feed: [row for row in rows if row["stats_date"] == run_date]
            for feed, rows in staging.items()
        }
        reference.load(daily_staging, should_keep_open)
    return reference


def is_listed(version: dict) -> bool:
    return version.get("current_rank") is not None or bool(version.get("is_active"))


def _get_listed_values(row: dict, previous_version: dict) -> dict:
    new_plays = row["playcount"] - (previous_version.get("playcount") or 0)
    values = dict(playcount=row["playcount"], new_plays=new_plays, is_active=True)
    if "rank" in row:
        values |= dict(
            current_rank=row["rank"],
            max_rank=min(row["rank"], previous_version.get("max_rank", row["rank"])),
            listeners=row["listeners"],
            new_listeners=row["listeners"] - (previous_version.get("listeners") or 0),
            consecutive_times_in_top_50=previous_version.get(
                "consecutive_times_in_top_50", 0
            )
            + 1,
        )
    return values


def _to_tuples(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]
