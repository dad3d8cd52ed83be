from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartledger.audits.dimensions import find_rule_violations
from chartledger.errors import ConcurrentWriteError, OutOfOrderLoadError
from chartledger.model import ALBUMS, ARTISTS, CHILD_FEEDS, FEEDS, OPEN_END_DATE, TRACKS
from chartledger.plans.facts import load_facts
from chartledger.plans.loading import catch_up, load_staging, rebuild
from chartledger.queries.loads import star_schema_sql, warehouse_catch_up
from chartledger.queries.storage_steps import dim_artists
from chartledger.runtime.scratch import get_scratch_root
from chartledger.sources.dataset import Dataset
from chartledger.sources.tables import filter_by_dates
from chartledger.sources.warehouse import PendingSnapshot, Warehouse
from tests.day_by_day import ReferenceWarehouse, read_staging_tables
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows

# Daily (rank, listeners, playcount) over four days, keyed by (artist, tag).
FOUR_DAYS = {
    ("A", "Doom"): [(1, 10, 100), None, None, (3, 12, 130)],
    ("B", "Doom"): [(2, 5, 50), (1, 6, 65), (2, 6, 60), (2, 6, 60)],
    ("C", "Doom"): [None, (2, 7, 70), (1, 8, 80), (1, 9, 90)],
    ("C", "Folk"): [(1, 7, 70), (1, 7, 70), None, None],
    ("D", "Folk"): [None, None, (1, 1, 3), None],
}
# Hand-computed artist dimension for FOUR_DAYS. Rows end with the effective and expiration days; None means open-ended.
FOUR_DAY_HISTORY = [
    (1, 0, "A", "Doom", 1, 1, 10, 10, 100, 100, 1, 1, 2),
    (4, 0, "A", "Doom", 1, None, 10, 0, 100, 0, 1, 2, 4),
    (12, 0, "A", "Doom", 1, 3, 12, 2, 130, 30, 2, 4, None),
    (2, 1, "B", "Doom", 2, 2, 5, 5, 50, 50, 1, 1, 2),
    (5, 1, "B", "Doom", 1, 1, 6, 1, 65, 15, 2, 2, 3),
    (8, 1, "B", "Doom", 1, 2, 6, 0, 60, -5, 3, 3, 4),
    (13, 1, "B", "Doom", 1, 2, 6, 0, 60, 0, 4, 4, None),
    (6, 2, "C", "Doom", 2, 2, 7, 7, 70, 70, 1, 2, 3),
    (9, 2, "C", "Doom", 1, 1, 8, 1, 80, 10, 2, 3, 4),
    (14, 2, "C", "Doom", 1, 1, 9, 1, 90, 10, 3, 4, None),
    (3, 2, "C", "Folk", 1, 1, 7, 7, 70, 70, 1, 1, 2),
    (7, 2, "C", "Folk", 1, 1, 7, 0, 70, 0, 2, 2, 3),
    (10, 2, "C", "Folk", 1, None, 7, 0, 70, 0, 2, 3, None),
    (11, 3, "D", "Folk", 1, 1, 1, 1, 3, 3, 1, 3, 4),
    (15, 3, "D", "Folk", 1, None, 1, 0, 3, 0, 1, 4, None),
]


@pytest.fixture
def four_days(spark):
    rows = [
        (name, tag, stats[1], stats[2], stats[0], day(day_number))
        for (name, tag), daily_stats in FOUR_DAYS.items()
        for day_number, stats in enumerate(daily_stats, start=1)
        if stats
    ]
    return {ARTISTS: make_df(spark, ARTISTS.staging_schema, rows)}


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def inheriting(spark, warehouse, data):
    return Warehouse(spark, warehouse.root, data.all_dimensions())


@pytest.mark.parametrize("days_per_edition", [1, 4])
def test_four_day_history(warehouse, four_days, days_per_edition):
    expected = [
        (
            *values,
            day(start),
            day(end) if end else OPEN_END_DATE,
            "No" if end else "Yes",
        )
        for *values, start, end in FOUR_DAY_HISTORY
    ]
    snapshot = catch_up(warehouse, four_days, days_per_edition)
    assert_same_rows(snapshot.dimension(ARTISTS), expected)
    assert snapshot.live_versions(ARTISTS).count() == len(FOUR_DAYS)

    all_files = {
        file.as_uri().replace("%3D", "=")
        for file in Path(warehouse.root, "dim_artists").rglob("*.parquet")
    }
    unused_files = {
        file
        for file in all_files
        if any(f"{folder}/" in file for folder in snapshot.unused_folders())
    }
    assert all_files - unused_files == set(snapshot.dimension(ARTISTS).inputFiles())


def test_resumed_catch_up_matches_daily_loads(inheriting, data, monkeypatch):
    original_replace_facts = PendingSnapshot.replace_facts

    def fail_in_second_batch(pending, *args):
        if pending.base.number == 1:
            raise OSError("disk full")
        original_replace_facts(pending, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PendingSnapshot, "replace_facts", fail_in_second_batch)
        catch_up(inheriting, data.all_staging(), days_per_edition=3)

    staging_rows = read_staging_tables(data.folder)
    first_batch = {
        feed: [row for row in rows if row["stats_date"] <= day(3)]
        for feed, rows in staging_rows.items()
    }
    ReferenceWarehouse(data.folder).load(first_batch).assert_equals(inheriting.latest())

    restarted = Warehouse(inheriting.spark, inheriting.root)
    ReferenceWarehouse(data.folder).load(staging_rows).assert_equals(
        catch_up(restarted, data.all_staging(), days_per_edition=4)
    )
    assert catch_up(restarted, data.all_staging()).number == 3


def test_rebuild_replaces_existing_data_with_valid_history(inheriting, data):
    previous_snapshot = load_facts(inheriting, ARTISTS, data.staging(ARTISTS), [day(1)])
    snapshot = rebuild(inheriting, data.all_staging())

    ReferenceWarehouse().load(read_staging_tables(data.folder)).assert_equals(snapshot)
    assert (
        find_rule_violations(
            {feed: snapshot.dimension(feed) for feed in FEEDS}
        ).collect()
        == []
    )
    assert (
        snapshot.facts(ARTISTS).isEmpty()
        and not previous_snapshot.facts(ARTISTS).isEmpty()
    )


def test_catch_up_queries_match_daily_loads(spark, awkward_dir):
    reference = ReferenceWarehouse(awkward_dir).load(read_staging_tables(awkward_dir))
    expected = []
    for feed in FEEDS:
        fact_counts = Counter(
            (row["artist_id"], row[feed.entity_id])
            for row in reference.facts.get(feed, [])
        )
        for history in reference.histories(feed).values():
            for current in [
                version for version in history if version["last_known"] == "Yes"
            ][-1:]:
                fact_count = fact_counts[
                    current["artist_id"],
                    min(version[feed.entity_id] for version in history),
                ]
                expected.append(
                    (
                        *reference.summary(feed, current),
                        current["effective_date"],
                        len(history),
                        fact_count,
                    )
                )
    assert_same_rows(warehouse_catch_up(spark, awkward_dir), expected)

    expected_artists = [
        (*values, str(start), str(end), flag)
        for *values, start, end, flag in reference.rows(ARTISTS)
    ]
    assert_same_rows(dim_artists(spark, awkward_dir), expected_artists)


def test_reloading_latest_date_is_idempotent_and_older_dates_are_rejected(
    warehouse, four_days
):
    snapshot = load_staging(warehouse, four_days, [day(2)])
    assert (
        load_staging(warehouse, four_days, [day(2)]) == snapshot == warehouse.latest()
    )
    with pytest.raises(OutOfOrderLoadError):
        load_staging(warehouse, four_days, [day(1)])
    with pytest.raises(OutOfOrderLoadError):
        catch_up(warehouse, four_days)


def test_child_feed_can_catch_up_after_artists_on_different_dates(spark, warehouse):
    artists_df = make_df(
        spark,
        ARTISTS.staging_schema,
        [("A", "Doom", 1, 1, 1, day(day_number)) for day_number in (1, 3)],
    )
    albums_df = make_df(spark, ALBUMS.staging_schema, [("First", 5, day(2), "A")])
    catch_up(warehouse, {ARTISTS: artists_df})
    snapshot = catch_up(warehouse, {ARTISTS: artists_df, ALBUMS: albums_df})
    assert snapshot.dimension(ARTISTS).count() == 2
    assert collect_sorted_rows(snapshot.facts(ALBUMS)) == [(day(2), 0, 0, 5)]


def test_loads_late_arriving_feed(inheriting, data):
    staging_dfs = {
        feed: data.staging(feed).filter(F.col("stats_date") <= day(6))
        for feed in (ARTISTS, ALBUMS)
    }
    catch_up(
        inheriting,
        staging_dfs | {ALBUMS: filter_by_dates(staging_dfs[ALBUMS], [day(1)])},
    )
    snapshot = catch_up(inheriting, staging_dfs)

    staging_rows = {
        feed: [
            row
            for row in read_staging_tables(data.folder)[feed]
            if row["stats_date"] <= day(6)
        ]
        for feed in staging_dfs
    }
    ReferenceWarehouse(data.folder).load(staging_rows).assert_equals(snapshot)
    out_of_order_dfs = {
        ALBUMS: make_df(data.spark, ALBUMS.staging_schema, [("Late", 1, day(5), "c")])
    }
    with pytest.raises(OutOfOrderLoadError):
        catch_up(inheriting, out_of_order_dfs)
    with pytest.raises(OutOfOrderLoadError):
        load_staging(inheriting, out_of_order_dfs, [day(5)])


def test_sql_tables_expose_only_latest_published_snapshot(spark, warehouse, four_days):
    sql_warehouse = warehouse.open_to_sql()
    assert spark.table("dim_artists").isEmpty()
    load_staging(sql_warehouse, four_days, [day(1), day(2)])
    load_staging(sql_warehouse, four_days, [day(3), day(4)])
    sql_warehouse.draft().replace_dimension(
        ARTISTS, sql_warehouse.latest().dimension(ARTISTS).limit(1)
    )

    other_session = spark.newSession()
    Warehouse(other_session, warehouse.root).open_to_sql()
    for session in (spark, other_session):
        assert collect_sorted_rows(session.sql("SELECT id FROM dim_artists")) == [
            (version_id,) for version_id in range(1, 16)
        ]


def test_star_schema_join_does_not_duplicate_facts(spark, awkward_dir):
    reference = ReferenceWarehouse(awkward_dir).load(read_staging_tables(awkward_dir))
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for feed in CHILD_FEEDS:
        for fact in reference.facts[feed]:
            key_matches = [
                v
                for v in reference.versions[feed]
                if all(v[column] == fact[column] for column in feed.fact_key)
            ]
            valid_versions = [
                v
                for v in key_matches
                if v["effective_date"] <= fact["stats_date"] < v["expiration_date"]
            ]
            metrics = (
                1,
                len(valid_versions),
                fact["playcount"],
                sum(version["new_plays"] or 0 for version in valid_versions),
            )
            key = feed.kind, fact["stats_date"], reference.summary(feed, fact)[1]
            totals[key] = list(map(sum, zip(totals[key], metrics)))
    assert_same_rows(
        star_schema_sql(spark, awkward_dir),
        [(*key, *metrics) for key, metrics in totals.items()],
    )


def test_initial_load_quarantines_nulls_and_orphans(spark, warehouse):
    new_warehouse = Warehouse(
        spark,
        warehouse.root,
        {feed: make_df(spark, feed.dimension_schema, []) for feed in FEEDS},
    )
    staging_rows = {
        ARTISTS: [
            ("A", "Doom", 1, 1, 1, day(1)),
            ("Late", "Doom", 1, 1, 1, day(2)),
            (None, "Doom", 1, 1, 2, day(1)),
        ],
        TRACKS: [("t", 5, 1, 1, day(day_number), "Late") for day_number in (1, 2)]
        + [("u", None, 1, 1, day(1), "A")],
        ALBUMS: [],
    }
    scratch_before = set(Path(get_scratch_root(spark)).iterdir())
    staging_dfs = {
        feed: make_df(spark, feed.staging_schema, rows)
        for feed, rows in staging_rows.items()
    }
    snapshot = load_staging(new_warehouse, staging_dfs, [day(1), day(2)])

    (version,) = snapshot.dimension(TRACKS).collect()
    assert (
        version.id,
        version.track_id,
        version.artist_id,
        version.effective_date,
    ) == (1, 0, 1, day(2))
    assert collect_sorted_rows(snapshot.facts(TRACKS)) == [(day(2), 0, 1, 5, 1, 1)]
    assert (
        snapshot.holds(ALBUMS)
        and snapshot.dimension(ALBUMS).schema.names == ALBUMS.dimension_schema.names
    )
    assert collect_sorted_rows(
        new_warehouse.quarantine("artist_rows").read().select("reason")
    ) == [("null_value",)]
    assert collect_sorted_rows(
        new_warehouse.quarantine("track_rows").read().select("name", "reason")
    ) == [
        ("t", "unknown_artist"),
        ("u", "null_value"),
    ]
    assert set(Path(get_scratch_root(spark)).iterdir()) == scratch_before

    next_snapshot = load_staging(
        new_warehouse, {TRACKS: make_df(spark, TRACKS.staging_schema, [])}, [day(3)]
    )
    assert next_snapshot.folders == snapshot.folders and next_snapshot.progress(
        TRACKS
    ).empty_days == (day(3),)


def test_reloading_facts_overwrites_only_target_date(inheriting, data):
    initial_facts = collect_sorted_rows(
        load_facts(inheriting, ALBUMS, data.staging(ALBUMS), [day(1), day(2)]).facts(
            ALBUMS
        )
    )
    reasons_df = inheriting.quarantine("album_facts").read().select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [("no_id",), ("null_value",)]
    assert (
        collect_sorted_rows(
            load_facts(inheriting, ALBUMS, data.staging(ALBUMS), [day(2)]).facts(ALBUMS)
        )
        == initial_facts
    )
    snapshot = load_facts(inheriting, ALBUMS, data.staging(ALBUMS).limit(0), [day(2)])
    assert collect_sorted_rows(snapshot.facts(ALBUMS)) == [
        row for row in initial_facts if row[0] == day(1)
    ]


def test_second_concurrent_writer_is_rejected(warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
