"""Tests for model accuracy on held-out data."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from chartledger.learning import gains, recommendations, segments
from chartledger.model import ARTISTS
from chartledger.queries import charts_sql, models
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    read_table,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def staged(sample_dir):
    return read_table(sample_dir, ARTISTS.staging_table)


@pytest.fixture(scope="module")
def runs(staged):
    return sorted({row["stats_date"] for row in staged})


@pytest.fixture(scope="module")
def other_ending_dir(staged, runs, tmp_path_factory):
    """Write a copy of the sample with half of the last run's rows dropped and the other half modified."""
    earlier_rows = [row for row in staged if row["stats_date"] < runs[-1]]
    modified_rows = [
        row | dict(playcount=7, rank=1)
        for row in staged
        if row["stats_date"] == runs[-1]
    ][::2]
    return write_tables(
        tmp_path_factory.mktemp("other_ending"),
        {ARTISTS.staging_table: earlier_rows + modified_rows},
    )


def test_exit_probabilities_beat_base_rate_without_target_leakage(
    spark, sample_dir, other_ending_dir, runs
):
    changes = run_sql(sample_dir, charts_sql.CHART_CHANGE_FEED).to_pandas()
    exits = changes[changes.change == "leaving"]
    listed = changes[changes.change != "leaving"]
    base_rate = (exits.stats_date <= runs[-2]).sum() / (
        listed.stats_date < runs[-2]
    ).sum()

    result_df = models.chart_exit_prediction(spark, sample_dir)
    scored = result_df.toArrow().to_pandas()
    assert len(scored) == (listed.stats_date == runs[-2]).sum()
    assert scored.exited.sum() == (exits.stats_date == runs[-1]).sum()
    assert scored.exit_probability.between(0, 1).all()
    assert ((scored.exit_probability - scored.exited) ** 2).mean() < 0.9 * (
        (base_rate - scored.exited) ** 2
    ).mean()
    assert_same_rows(
        models.chart_exit_prediction(spark, other_ending_dir).drop("exited"),
        result_df.drop("exited"),
    )


def test_gain_forecasts_beat_naive_baseline_without_target_leakage(
    spark, sample_dir, other_ending_dir, runs
):
    forecasts = (
        models.play_gain_forecast(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("name")
    )

    def log_mae(predicted):
        return (
            (
                np.log1p(predicted.clip(lower=0))
                - np.log1p(forecasts.actual_gain.clip(lower=0))
            )
            .abs()
            .mean()
        )

    latest_rate = forecasts.last_gain / (runs[-2] - runs[-3]).days
    assert (
        len(forecasts) >= 300
        and forecasts.predicted_gain.between(0, np.inf, inclusive="left").all()
    )
    assert log_mae(forecasts.predicted_gain) < 0.9 * log_mae(
        latest_rate * (runs[-1] - runs[-2]).days
    )
    perturbed = (
        models.play_gain_forecast(spark, other_ending_dir)
        .toArrow()
        .to_pandas()
        .set_index("name")
    )
    assert np.allclose(
        perturbed.predicted_gain, forecasts.predicted_gain[perturbed.index], rtol=1e-9
    )


def test_median_rate_uses_only_runs_in_lookback_window(spark):
    totals = np.cumsum([1000] * 40 + [10] * 20).tolist()
    rows = [
        ("A", day(day_number), total)
        for day_number, total in enumerate(totals, start=1)
    ]
    history_df = make_df(spark, "name STRING, stats_date DATE, playcount BIGINT", rows)
    log_ratios = [
        gains.build_gain_features(history_df, day(61), lookback)
        .orderBy("stats_date")
        .tail(1)[0]
        .to_median
        for lookback in (14, 60)
    ]
    assert log_ratios == pytest.approx([0, np.log(1001 / 11)])


@pytest.mark.parametrize("days", [2, 3])
def test_models_handle_short_history_with_constant_gains_and_no_exits(
    spark, tmp_path, days
):
    rows = [
        (name, "Doom", 1, 10 * day_number, 1, day(day_number))
        for name in "AB"
        for day_number in range(1, days + 1)
    ]
    data_dir = write_tables(tmp_path, {ARTISTS.staging_table: rows})
    expected = [("A", 10, 10, 10.0), ("B", 10, 10, 10.0)] if days == 3 else []
    assert_same_rows(models.play_gain_forecast(spark, data_dir), expected)
    probabilities = [
        row.exit_probability
        for row in models.chart_exit_prediction(spark, data_dir).collect()
    ]
    assert len(probabilities) == len(expected) and all(
        0 <= probability < 0.5 for probability in probabilities
    )


def test_observed_columns_match_pandas_on_edge_case_data(spark, awkward_dir):
    rows = read_table(awkward_dir, ARTISTS.staging_table)
    *_, previous_date, cutoff_date, target_date = sorted(
        {row["stats_date"] for row in rows}
    )
    complete_rows = pd.DataFrame(row for row in rows if None not in row.values())

    ranks = complete_rows.groupby(["stats_date", "tag", "name"])["rank"].min()
    expected_exits = [
        (*entry, rank, entry not in ranks[target_date])
        for entry, rank in ranks[cutoff_date].items()
    ]
    scored_df = models.chart_exit_prediction(spark, awkward_dir).where(
        "exit_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(scored_df.drop("exit_probability"), expected_exits)

    totals = complete_rows.pivot_table("playcount", "name", "stats_date", "max")[
        [previous_date, cutoff_date, target_date]
    ].dropna()
    expected_gains = (
        totals.diff(axis=1)[[cutoff_date, target_date]].astype(int).itertuples()
    )
    forecasts_df = models.play_gain_forecast(spark, awkward_dir).where(
        "predicted_gain BETWEEN 0 AND 1e30"
    )
    assert_same_rows(forecasts_df.drop("predicted_gain"), expected_gains)

    assert_good_segments(
        models.artist_segments(spark, awkward_dir).toArrow().to_pandas()
    )


def assert_good_segments(segmented: pd.DataFrame) -> None:
    features = segmented[["reach", "depth"]]
    scaled = (features - features.mean()) / features.std(ddof=0).where(
        features.nunique() > 1, np.inf
    )

    def inertia(groups) -> float:
        return ((scaled - scaled.groupby(groups).transform("mean")) ** 2).sum().sum()

    centroids = scaled.groupby(segmented.segment).mean().to_numpy()
    nearest = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert set(segmented.segment) == set(range(min(4, len(features.drop_duplicates()))))
    assert (nearest == segmented.segment).mean() >= 0.98
    assert (
        inertia(segmented.segment)
        <= inertia([scaled.reach > 0, scaled.depth > 0]) + 1e-9
    )


def test_artist_segments_on_sample_data(spark, sample_dir, staged):
    segmented = models.artist_segments(spark, sample_dir).toArrow().to_pandas()
    assert_good_segments(segmented)

    valid_rows = pd.DataFrame(staged).dropna().query("listeners > 0 and playcount > 0")
    latest = (
        valid_rows.sort_values(["stats_date", "playcount", "listeners"])
        .groupby("name")
        .last()
    )
    expected = zip(
        latest.index,
        np.log(latest.listeners),
        np.log(latest.playcount / latest.listeners),
    )
    assert_same_rows(
        segmented.drop(columns="segment").itertuples(index=False), expected
    )


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)] * 3,
        [(0.1, 0.1)] * 7 + [(0.2, 0.2), (0.3, 0.3)],
        [(0.3, float(n * n)) for n in range(40)],
    ],
    ids=["one point", "three points", "one constant axis"],
)
def test_segments_handle_empty_quadrants(spark, points):
    df = make_df(spark, "reach DOUBLE, depth DOUBLE", points)
    assert_good_segments(
        df.withColumn("segment", segments.fit_segments(df).segment())
        .toArrow()
        .to_pandas()
    )


def test_recommendations_beat_popularity_baseline_on_held_out_tags(spark, data_root):
    rows = read_table(f"{data_root}/sf0.1", ARTISTS.staging_table)
    memberships = sorted(
        {(row["name"], row["tag"]) for row in rows if row["name"] is not None}
    )
    tag_counts = Counter(name for name, _ in memberships)
    holdout = set(
        dict(
            Random(0).sample(
                [pair for pair in memberships if tag_counts[pair[0]] > 1], 150
            )
        ).items()
    )
    train_pairs = [pair for pair in memberships if pair not in holdout]

    train_df = make_df(spark, "name STRING, tag STRING", train_pairs)
    recommended_df = recommendations.recommend(
        train_df, recommendations.mine_association_rules(train_df)
    ).select("name", "tag")
    hits = len(holdout & set(collect_sorted_rows(recommended_df)))
    popular_tags = dict(Counter(tag for _, tag in train_pairs).most_common(5))
    assert hits > 0.4 * len(holdout) and hits > 5 * sum(
        tag in popular_tags for _, tag in holdout
    )
