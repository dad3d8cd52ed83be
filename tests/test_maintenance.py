from random import Random

import pytest
from pyspark.sql import functions as F

from chartledger.audits.dimensions import find_rule_violations
from chartledger.model import ALBUMS, ARTISTS, OPEN_END_DATE, TRACKS
from chartledger.operators import stored_history
from chartledger.operators.repairs import repair_album_history
from chartledger.plans import maintenance
from chartledger.plans.facts import recover_facts
from chartledger.queries import dimensions, dimensions_sql
from chartledger.sources.dataset import Dataset
from chartledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def inheriting(spark, warehouse, awkward_dir):
    return Warehouse(
        spark, warehouse.root, Dataset(spark, awkward_dir).all_dimensions()
    )


def test_repaired_album_history_is_valid_and_accounts_for_every_version(inheriting):
    previous_snapshot = inheriting.latest()
    snapshot = maintenance.repair_albums(inheriting)
    repaired_df = snapshot.dimension(ALBUMS)
    dropped_df = snapshot.table(maintenance.DROPPED_ALBUM_VERSIONS)

    violations_df = find_rule_violations(
        {ARTISTS: snapshot.dimension(ARTISTS), ALBUMS: repaired_df}
    ).filter("kind = 'album'")
    assert collect_sorted_rows(violations_df.select("rule").distinct()) == [
        ("no_parent",)
    ]
    assert_same_rows(repair_album_history(repaired_df), repaired_df)
    assert_same_rows(
        repaired_df.select("id").union(dropped_df.select("id")),
        previous_snapshot.dimension(ALBUMS).select("id"),
    )
    assert snapshot.progress(ALBUMS) == previous_snapshot.progress(ALBUMS)


@pytest.mark.parametrize("feed", [TRACKS, ALBUMS], ids=repr)
def test_compaction_preserves_total_new_plays_per_entity(inheriting, feed):
    def sum_new_plays(versions_df):
        return versions_df.groupBy(feed.entity_id).agg(F.sum(F.zeroifnull("new_plays")))

    original_df = inheriting.latest().dimension(feed)
    maintenance.compact_dimension(inheriting, feed)
    compacted_df = inheriting.latest().dimension(feed)
    assert compacted_df.count() < original_df.count()
    assert_same_rows(sum_new_plays(compacted_df), sum_new_plays(original_df))


def test_id_consolidation_rewrites_dimensions_and_facts(spark, warehouse):
    common = dict(
        current_rank=1,
        listeners=1,
        effective_date=day(1),
        expiration_date=OPEN_END_DATE,
        last_known="Yes",
    )
    artists = [
        common | dict(id=n, artist_id=n, artist_name="Twice", artist_tag=f"tag {n}")
        for n in (1, 2)
    ]
    tracks = [
        common | dict(id=1, track_id=10, artist_id=1, track_name="Song", playcount=5),
        common | dict(id=2, track_id=20, artist_id=2, track_name="Song", playcount=6),
        common
        | dict(id=3, track_id=30, artist_id=2, track_name="Uncounted", playcount=None),
    ]
    dimension_dfs = {
        feed: make_df(spark, feed.dimension_schema, rows)
        for feed, rows in [(ARTISTS, artists), (TRACKS, tracks)]
    }
    warehouse_with_duplicates = Warehouse(spark, warehouse.root, dimension_dfs)
    assert recover_facts(warehouse_with_duplicates, TRACKS).facts(TRACKS).count() == 3

    snapshot = maintenance.consolidate_ids(warehouse_with_duplicates)
    assert collect_sorted_rows(snapshot.table(maintenance.ID_MAP)) == [
        ("artist", 2, 1, 1),
        ("track", 20, 10, 1),
    ]
    assert collect_sorted_rows(snapshot.dimension(ARTISTS).select("artist_id")) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(
        snapshot.dimension(TRACKS).select("track_id", "artist_id")
    ) == [(10, 1), (10, 1), (30, 1)]
    assert collect_sorted_rows(snapshot.facts(TRACKS)) == [
        (day(1), 10, 1, 6, 1, 1),
        (day(1), 30, 1, None, 1, 1),
    ]


@pytest.mark.parametrize("slice_bits", [0, 3, 6])
def test_audit_and_compaction_match_sql_across_slices_of_skewed_history(
    spark, tmp_path, monkeypatch, slice_bits
):
    rng = Random(slice_bits)
    versions = []
    for version_id in rng.sample(range(900), 600):
        start = rng.randrange(1, 4)
        keys = dict(
            id=version_id,
            track_id=rng.choice([1] * 9 + [2]),
            artist_id=1,
            track_name="Rerun",
        )
        values = dict(
            max_rank=rng.randrange(3),
            playcount=rng.choice([5, 5, 5, 5, None]),
            new_plays=0,
        )
        validity = dict(
            effective_date=day(start),
            expiration_date=day(start + (rng.random() < 0.1)),
            last_known="No",
        )
        versions.append(keys | values | validity)
    data_dir = write_tables(tmp_path, {"prior_dim_tracks": versions})
    monkeypatch.setattr(stored_history, "slice_bits", lambda versions_df: slice_bits)

    for query in (
        dimensions.dimension_integrity_audit,
        dimensions.track_history_compaction,
    ):
        assert_same_rows(
            query(spark, data_dir),
            run_sql(data_dir, getattr(dimensions_sql, query.__name__.upper())),
        )
