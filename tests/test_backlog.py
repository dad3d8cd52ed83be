"""Backlog loads assign the same IDs as daily loads without shuffling the new dimension versions."""

import re

from chartledger.model import ALBUMS, ARTISTS, FEEDS, OPEN_END_DATE
from chartledger.plans.loading import catch_up
from chartledger.runtime import parallelism
from chartledger.runtime.session import overriding
from chartledger.sources.dataset import Dataset
from chartledger.sources.warehouse import Warehouse
from tests.day_by_day import ReferenceWarehouse, read_staging_tables
from tests.support import assert_same_rows, day, make_df, get_executed_plan


def test_multi_partition_backlog_load_matches_daily_loads(
    spark, warehouse, awkward_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_SLICE", 60)
    dataset = Dataset(spark, awkward_dir)
    snapshot = catch_up(
        Warehouse(spark, warehouse.root, dataset.all_dimensions()),
        dataset.all_staging(),
        days_per_edition=4,
    )

    ReferenceWarehouse(awkward_dir).load(
        read_staging_tables(awkward_dir)
    ).assert_equals(snapshot)
    assert snapshot.number > 1 and all(
        dataset.staging(feed).count() > parallelism.ROWS_PER_SLICE for feed in FEEDS
    )
    assert "rangepartitioning(effective_date" not in "".join(written_plans)


def test_daily_loads_expire_existing_versions_within_partitions(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_SLICE", 2)
    # The artist and album titles are synthetic.
    existing_rows = [
        (1, 3, 0, "away", 5, 5, day(1), day(2), "No", True),
        (2, 7, 0, "away", 5, 0, day(2), OPEN_END_DATE, "Yes", False),
        (3, 4, 0, "twice", 6, 6, day(1), OPEN_END_DATE, "Yes", True),
        (4, 4, 0, "twice", 8, 2, day(2), OPEN_END_DATE, "Yes", True),
        (5, 5, 0, None, 1, 1, day(2), OPEN_END_DATE, "Yes", True),
    ]
    initial_dimensions = {
        ARTISTS: make_df(
            spark, ARTISTS.dimension_schema, [dict(id=1, artist_id=0, artist_name="A")]
        ),
        ALBUMS: make_df(spark, ALBUMS.dimension_schema, existing_rows),
    }
    staging_df = make_df(
        spark,
        ALBUMS.staging_schema,
        [("twice", 9, day(3), "A"), ("away", 7, day(4), "A")],
    )
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        snapshot = catch_up(
            Warehouse(spark, warehouse.root, initial_dimensions),
            {ALBUMS: staging_df},
            days_per_edition=1,
        )

    expected = [
        existing_rows[0],
        (2, 7, 0, "away", 5, 0, day(2), day(4), "No", False),
        (3, 4, 0, "twice", 6, 6, day(1), day(3), "No", True),
        (4, 4, 0, "twice", 8, 2, day(2), day(3), "No", True),
        existing_rows[4],
        (6, 4, 0, "twice", 9, 1, day(3), day(4), "No", True),
        (7, 3, 0, "away", 7, 2, day(4), OPEN_END_DATE, "Yes", True),
        (8, 4, 0, "twice", 9, 0, day(4), OPEN_END_DATE, "Yes", False),
    ]
    assert_same_rows(snapshot.dimension(ALBUMS), expected)
    title_shuffles = re.findall(
        r"Exchange (\w+)\(.*\b(?:album_)?name#", "".join(written_plans)
    )
    assert title_shuffles == ["rangepartitioning"] * 2


def test_combines_rows_into_bounded_batches_without_shuffle(spark, monkeypatch):
    input_df = spark.range(0, 12, numPartitions=1).selectExpr(
        "id % 2 AS key", "id % 4 AS a", "nullif(id % 4, 3) AS b"
    )
    combined_df = parallelism.combine_within_partitions(input_df, ["key"])
    assert combined_df.count() == 2 and "Exchange" not in get_executed_plan(combined_df)
    assert_same_rows(
        combined_df.selectExpr("key", "inline(arrays_zip(a, b))"), input_df.distinct()
    )

    monkeypatch.setattr(parallelism, "GATHERED_BYTES", 1)
    with overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        batched_df = parallelism.combine_within_partitions(input_df, ["key"])
        assert batched_df.count() == 6
        assert_same_rows(
            batched_df.selectExpr("key", "inline(arrays_zip(a, b))"), input_df
        )
