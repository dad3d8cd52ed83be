"""Properties of the physical plans on which the jobs' behaviour at scale rests."""

import re
from contextlib import ExitStack
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chartledger.model import ALBUMS, TRACKS
from chartledger.plans.staging import deduplicate_staging
from chartledger.queries import (
    charts,
    dimensions,
    extraction_steps,
    merge_steps,
    storage_steps,
    tracks,
)
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.session import overriding
from chartledger.sources.dataset import Dataset
from tests.support import day, get_executed_plan

LAZY_QUERIES = [
    charts.entry_cohort_retention,
    charts.weekly_tag_rollup,
    dimensions.dimension_integrity_audit,
    dimensions.track_versions_with_artist_rank,
    extraction_steps.ranked_children_scan,
    merge_steps.scd2_expire,
    merge_steps.union_changes,
    tracks.track_rank_transitions,
    tracks.trending_tracks_per_tag,
]


@pytest.fixture
def as_if_large(spark):
    """Settings under which small tables are planned like huge ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(overriding(spark, key, value))
        yield


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_nothing_is_broadcast_crossed_gathered_or_sent_to_python(
    spark, awkward_dir, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow",
        get_executed_plan(query(spark, awkward_dir)),
    )


def test_a_hot_key_is_split_even_between_two_aggregations_on_it(spark, as_if_large):
    numbers = spark.range(0, 60_000, numPartitions=8)
    rows = numbers.selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "md5(string(id)) AS x"
    )
    joined = skew_join(rows, rows.groupBy("key").count(), "key")
    result = joined.groupBy("key").agg(F.max("count").alias("rows"), F.max("x"))
    assert max(row.rows for row in result.collect()) == 20_000
    assert "skew=true" in get_executed_plan(result)


def test_catalogue_sizes_reach_one_row_per_artist_before_they_meet_by_artist(
    spark, awkward_dir, as_if_large
):
    plan = get_executed_plan(
        storage_steps.warehouse_scan(spark, awkward_dir)
    ).splitlines()
    by_artist = re.compile(r"hashpartitioning\(artist_id#\w+, \d")
    below_shuffles = [below for step, below in pairwise(plan) if by_artist.search(step)]
    assert len(below_shuffles) == 2
    assert all(
        re.search(r"HashAggregate\(keys=\[artist_id#\w+\]", step)
        for step in below_shuffles
    )


def test_repeats_and_long_lists_are_cut_before_they_are_shuffled(spark, awkward_dir):
    plan = get_executed_plan(tracks.top_tracks_per_artist(spark, awkward_dir))
    from_the_scan_up = re.findall(r"Exchange|partial_min_by|, 50, Partial", plan)[::-1]
    assert from_the_scan_up == [
        "partial_min_by",
        "Exchange",
        ", 50, Partial",
        "Exchange",
    ]


def test_a_daily_merge_shuffles_the_stored_and_the_staged_rows_once_each(
    spark, awkward_dir
):
    assert (
        get_executed_plan(merge_steps.scd2_repeated(spark, awkward_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_deduplicating_and_storing_staging_shuffles_it_once(
    spark, warehouse, awkward_dir, written_plans
):
    data = Dataset(spark, awkward_dir)
    deduplicate_staging(
        warehouse, TRACKS, data.staging(TRACKS), data.calendar(TRACKS).days
    )
    assert [
        plan.count("Exchange")
        for plan in written_plans
        if "min_by" in plan or "variants" in plan
    ] == [1, 0]


def test_bodies_are_parsed_in_one_place_and_only_for_the_method_asked(
    spark, awkward_dir
):
    plan = get_executed_plan(extraction_steps.ranked_children_scan(spark, awkward_dir))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1
    assert "EqualTo(method,artist.gettoptracks)" in plan


def test_filters_and_column_choices_reach_the_scan(spark, awkward_dir):
    assert "EqualTo(stats_date,2025-03-01)" in get_executed_plan(
        merge_steps.filter_snapshot_date(spark, awkward_dir)
    )
    read = "ReadSchema: struct<track_id:bigint,artist_id:bigint,track_name:string>"
    assert read in get_executed_plan(merge_steps.distinct_key_map(spark, awkward_dir))


def test_one_date_is_read_without_the_files_of_others(spark, warehouse, awkward_dir):
    table = warehouse.staging(ALBUMS)
    table.append(Dataset(spark, awkward_dir).staging(ALBUMS))
    assert {file.split("/")[-2] for file in table.read([day(2)]).inputFiles()} == {
        f"stats_date={day(2)}"
    }


@pytest.mark.parametrize(
    "query",
    [tracks.track_snapshot_diff, tracks.track_title_variants],
    ids=lambda q: q.__name__,
)
def test_one_small_file_and_many_files_get_the_same_plan(
    spark, data_root, tmp_path, query
):
    packed = Dataset(spark, f"{data_root}/sf0.01")
    packed.staging(TRACKS).repartition(16).write.parquet(
        str(tmp_path / f"{TRACKS.staging_table}.parquet")
    )

    def operators(folder) -> list[str]:
        return re.findall(r"- (\w+)", get_executed_plan(query(spark, str(folder))))

    assert operators(packed.folder) == operators(tmp_path)
