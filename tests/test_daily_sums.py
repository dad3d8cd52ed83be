"""All artists and metrics in these tests are synthetic."""

import re

from chartledger.model import ARTISTS, CHILD_FEEDS, OPEN_END_DATE
from chartledger.reports import daily_sums
from tests.support import assert_same_rows, day, make_df


def test_bucketed_join_matches_facts_to_all_valid_versions_without_row_level_shuffle(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr(daily_sums, "VERSIONS_PER_LANE", 2)
    versions = [(0, entity_id, 1, day(1), OPEN_END_DATE) for entity_id in range(10)]
    versions += [
        (0, 0, None, day(2), day(3)),
        (0, 0, 50, day(2), day(4)),
        (0, 1, 900, day(1), day(2)),
    ]
    versions += [(1, 20, 7, day(2), day(3)), (2, 30, 4, day(3), OPEN_END_DATE)]
    facts = [(0, entity_id, 10, day(2)) for entity_id in range(10)]
    facts += [(0, 0, None, day(3)), (1, 20, 5, day(2)), (2, 30, 3, day(2))]

    def create_temp_view(view_name, schema, columns, rows):
        make_df(
            spark, schema, [dict(zip(columns, row)) for row in rows]
        ).createOrReplaceTempView(view_name)

    create_temp_view(
        "dim_artists",
        ARTISTS.dimension_schema,
        ["artist_id", "artist_name"],
        [(0, "B"), (0, "A"), (1, "A")],
    )
    for feed in CHILD_FEEDS:
        join_keys = ["artist_id", feed.entity_id]
        validity_cols = ["effective_date", "expiration_date"]
        create_temp_view(
            feed.dimension_table,
            feed.dimension_schema,
            [*join_keys, "new_plays", *validity_cols],
            versions,
        )
        create_temp_view(
            feed.fact_table,
            feed.fact_schema,
            [*join_keys, "playcount", "stats_date"],
            facts,
        )
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    expected = [
        (day(2), "A", 11, 13, 105, 67),
        (day(3), "A", 1, 2, 0, 51),
        (day(2), None, 1, 0, 3, 0),
    ]
    assert_same_rows(
        daily_sums.compute_daily_sums(spark),
        [(feed.kind, *sums) for feed in CHILD_FEEDS for sums in expected],
    )
    assert "SortMergeJoin" in "".join(written_plans)
    assert not re.search(
        r"Exchange hashpartitioning\(.*(track_id|album_id|stats_date)",
        "".join(written_plans),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
