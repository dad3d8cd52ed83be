"""Forecast each artist's playcount gain by the next run. ``totals`` has one ``playcount`` per ``name`` and date.

The baseline forecast extrapolates the latest daily rate. The model learns a log-scale correction to it: how far the
rate reverts to the artist's typical rate, and how much a stalled counter catches up afterwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.numbers import change_since_previous
from chartledger.functions.rows import union_by_name
from chartledger.operators.snapshots import history_window
from chartledger.runtime.scratch import materialize

_FEATURE_COLUMNS = ["to_median", "to_mean", "backlog"]


def backtest(totals: DataFrame, calendar: RunCalendar, model_path: str) -> DataFrame:
    """Hold out the last run, train on the rest, and forecast the holdout with the saved model.

    Return ``last_gain``, ``actual_gain`` and ``predicted_gain`` for each artist with totals on the last three runs.
    """
    previous_date, cutoff_date, holdout_date = (None, None, None, *calendar.days)[-3:]
    features = materialize(
        build_gain_features(
            totals.filter(F.col("stats_date") <= F.lit(cutoff_date)), holdout_date
        )
    )
    train(features).save(model_path)
    latest_features = features.filter(
        (F.col("stats_date") == F.lit(cutoff_date))
        & (F.col("last_seen") == F.lit(previous_date))
    )
    actuals = totals.filter(F.col("stats_date") == F.lit(holdout_date)).selectExpr(
        "name", "playcount AS outcome"
    )
    return (
        forecast(latest_features, LinearRegressionModel.load(model_path))
        .join(actuals, "name")
        .selectExpr(
            "name",
            "gain AS last_gain",
            "outcome - playcount AS actual_gain",
            "predicted_gain",
        )
    )


def build_gain_features(
    totals: DataFrame, next_run: date, lookback_runs: int = 14
) -> DataFrame:
    """Build point-in-time features for the gain from each total to the artist's next total, or to ``next_run``.

    Each artist's first total is dropped. The typical rate is computed over a rolling window of ``lookback_runs``
    gains, so that it adapts to sustained changes.
    """
    window = history_window("name")
    last_seen = F.lag("stats_date").over(window)
    gain = change_since_previous("playcount", window)
    deltas = totals.withColumns(
        {
            "last_seen": last_seen,
            "gain": gain,
            "rate": F.greatest(gain, F.lit(0)) / F.datediff("stats_date", last_seen),
            "horizon": F.datediff(
                F.coalesce(F.lead("stats_date").over(window), F.lit(next_run)),
                "stats_date",
            ),
            "next_gain": F.lead("playcount").over(window) - F.col("playcount"),
        }
    )
    last_change_date = F.max(
        F.when(~F.col("gain").eqNullSafe(0), F.col("stats_date"))
    ).over(window)
    recent_rates = F.sort_array(
        F.collect_list("rate").over(window.rowsBetween(1 - lookback_runs, 0))
    )
    rolling_stats = deltas.withColumns(
        {
            "stalled_days": F.datediff("stats_date", last_change_date),
            "rates": recent_rates,
        }
    )

    count = F.array_size("rates")
    median = F.get("rates", F.shiftright(count, 1))
    clipped_mean = (
        F.aggregate(
            "rates", F.lit(0.0), lambda acc, rate: acc + F.least(rate, 2 * median)
        )
        / count
    )
    log_baseline = _log_gain(F.col("rate") * F.col("horizon"))
    log_median_gain = _log_gain(median * F.col("horizon"))
    return rolling_stats.dropna(subset="gain").select(
        "name",
        "stats_date",
        "last_seen",
        "playcount",
        "gain",
        "next_gain",
        log_baseline.alias("plain"),
        (log_median_gain - log_baseline).alias("to_median"),
        (_log_gain(clipped_mean * F.col("horizon")) - log_baseline).alias("to_mean"),
        (
            _log_gain(median * (F.col("horizon") + F.col("stalled_days")))
            - log_median_gain
        ).alias("backlog"),
    )


def train(features: DataFrame) -> LinearRegressionModel:
    """Fit the baseline correction in one pass on the rows from :func:`build_gain_features` whose outcome is known.

    Stalls and spikes are unpredictable, so outcomes far from the typical rate are down-weighted.
    """
    label = _log_gain(F.col("next_gain")) - F.col("plain")
    weight = 1 / (0.1 + F.abs(label - F.col("to_median")))
    examples = features.dropna(subset="next_gain").select(
        *_FEATURE_COLUMNS, label.alias("label"), weight.alias("weight")
    )
    # One zero-label example per feature acts as a weak prior, so the correction is zero without training data.
    prior = features.sparkSession.range(
        0, len(_FEATURE_COLUMNS), numPartitions=1
    ).selectExpr(
        *(
            f"double(id = {index}) AS {name}"
            for index, name in enumerate(_FEATURE_COLUMNS)
        ),
        "0D AS label",
        "1D AS weight",
    )
    regression = LinearRegression(
        weightCol="weight", solver="normal", fitIntercept=False
    )
    return regression.fit(
        union_by_name([examples, prior]).select(_feature_vector(), "label", "weight")
    )


def forecast(features: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add a non-negative ``predicted_gain`` to the output of :func:`build_gain_features`."""
    predicted = F.greatest(F.expm1(F.col("plain") + F.col("prediction")), F.lit(0.0))
    return model.transform(features.select("*", _feature_vector())).select(
        *features.columns, predicted.alias("predicted_gain")
    )


def _log_gain(gain: Column) -> Column:
    return F.log1p(F.greatest(gain, F.lit(0)))


def _feature_vector() -> Column:
    return array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
