"""Tests for orphan record detection. All artists and titles are synthetic."""

import re

import pytest

from chartledger.audits.staging import find_orphans
from chartledger.model import ALBUMS, ARTISTS, TRACKS
from chartledger.runtime import parallelism
from chartledger.runtime.session import overriding
from tests.support import day, make_df, get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "most_broadcast, join",
    [(2, r"BroadcastHashJoin \[artist"), (1, r"Join \[artist#\d+, lane")],
)
def test_find_orphans_avoids_artist_skew_with_broadcast_or_salted_join(
    spark, monkeypatch, most_broadcast, join
):
    monkeypatch.setattr(parallelism, "MAX_BROADCAST_KEYS", most_broadcast)
    titles = [
        (f"title {index}", artist)
        for index in range(50)
        for artist in ("Known", "Late", "Never")
    ]
    rows_by_feed = {
        ARTISTS: [
            ("Known", "Doom", 1, 1, 1, day(1)),
            ("Late", "Doom", 1, 1, 1, day(2)),
        ],
        TRACKS: [],
        ALBUMS: [
            (name, plays, day(n), artist)
            for name, artist in titles
            for n in (1, 2)
            for plays in (5, 7)
        ],
    }
    staging_dfs = {
        feed: make_df(spark, feed.staging_schema, rows)
        for feed, rows in rows_by_feed.items()
    }
    expected = [
        ("album", day(1), artist, name, 7, day(2))
        for name, artist in titles
        if artist == "Late"
    ]
    expected += [
        ("album", day(n), artist, name, 7, None)
        for name, artist in titles
        if artist == "Never"
        for n in (1, 2)
    ]
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        orphans_df = find_orphans(
            staging_dfs, make_df(spark, ARTISTS.dimension_schema, [])
        )
        assert re.search(join, get_executed_plan(orphans_df))
        assert collect_sorted_rows(orphans_df) == collect_sorted_rows(expected)
