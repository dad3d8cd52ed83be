from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from chartledger.queries import inputs_sql, tracks
from chartledger.reports.estimates import estimate_gain_quantiles, find_heavy_hitters
from tests.support import read_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def assert_near_quantile(
    sorted_gains: list[int], percentile: int, estimate: int
) -> None:
    lower_rank = bisect_left(sorted_gains, estimate)
    upper_rank = bisect_right(sorted_gains, estimate)
    count = len(sorted_gains)
    assert upper_rank > lower_rank, "the estimate is not one of the gains"
    assert (
        upper_rank >= (percentile / 100 - 0.005) * count - 1
        and lower_rank <= (percentile / 100 + 0.005) * count + 1
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    rows = read_table(folder, "staging_tracks_daily")
    tracks_by_period = defaultdict(list)
    earliest_date = min(row["stats_date"] for row in rows)
    for row in rows:
        stats_date = row["stats_date"]
        for period in (
            ("day", stats_date),
            ("week", stats_date - timedelta(stats_date.weekday())),
            ("all", earliest_date),
        ):
            tracks_by_period[period].append((row["artist"], row["name"]))

    estimates = tracks.approx_distinct_tracks(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(tracks_by_period)
    for row in estimates:
        track_keys = tracks_by_period[row[:2]]
        assert row.row_count == len(track_keys)
        assert row.tracks == pytest.approx(len(set(track_keys)), rel=0.05)
        assert row.artists == pytest.approx(len(dict(track_keys)), rel=0.05)


def test_gain_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = f"""
        WITH {inputs_sql.DEDUPED_TRACKS}
        SELECT stats_date, list(gain ORDER BY gain)
        FROM (SELECT *, playcount - lag(playcount) OVER (PARTITION BY artist, name ORDER BY stats_date) AS gain
              FROM kept_tracks)
        WHERE gain IS NOT NULL GROUP BY stats_date"""
    gains_by_date = dict(collect_sorted_rows(run_sql(folder, query)))

    estimates = collect_sorted_rows(tracks.approx_gain_quantiles(spark, folder))
    expected = [
        (stats_date, percentile, len(gains_by_date[stats_date]))
        for stats_date in gains_by_date
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in estimates] == expected
    for stats_date, percentile, _, gain in estimates:
        assert_near_quantile(gains_by_date[stats_date], percentile, gain)


def test_gain_quantiles_stay_accurate_beyond_sketch_capacity_and_precision(spark):
    snapshots_df = spark.range(400_000).selectExpr(
        "'A' AS artist",
        "string(id div 2) AS name",
        "date_from_unix_date(int(id % 2)) AS stats_date",
        "id % 2 * (100000000000000000 + id) AS playcount",
    )
    for _, percentile, _, gain in estimate_gain_quantiles(snapshots_df).collect():
        assert_near_quantile(range(10**17 + 1, 10**17 + 400_000, 2), percentile, gain)


def test_finds_heavy_hitters_at_threshold_in_long_tailed_data(spark):
    name_expr = """CASE WHEN id % 200 = 0 THEN 'scattered' WHEN id > 99496 THEN 'late' WHEN id < 502 THEN 'one short'
                   ELSE string(id) END AS name"""
    heavy_hitters_df = find_heavy_hitters(
        spark.range(0, 100_000, numPartitions=13).selectExpr(name_expr), ["name"]
    )
    assert collect_sorted_rows(heavy_hitters_df) == [
        ("name", "late", 501, 100_000),
        ("name", "scattered", 500, 100_000),
    ]
