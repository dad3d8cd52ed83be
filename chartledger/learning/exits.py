"""Predict which artists will drop off a chart. ``snapshots`` always refers to cleaned artist snapshots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import union_by_name
from chartledger.model import ARTISTS
from chartledger.operators.snapshots import history_window, with_presence
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize
from chartledger.sources.tables import filter_by_dates

# Cap the distance from the bottom of the chart, as larger values add no signal.
_MAX_DISTANCE = 12
_FEATURE_COLUMNS = ["distance", "chart_scale", "arrival", "tag_churn", "name_churn"]


def backtest(snapshots: DataFrame, calendar: RunCalendar, model_path: str) -> DataFrame:
    """Hold out the last run, train on the rest, and score the second-to-last run with the saved model.

    Each scored entry has its ``exit_probability`` and the actual outcome in ``exited``. With fewer than three runs
    there is no training data and the result is empty.
    """
    train_calendar = RunCalendar(calendar.days[:-1] if len(calendar.days) >= 3 else ())
    features = build_exit_features(
        snapshots.filter(F.col("stats_date") <= F.lit(train_calendar.last)),
        train_calendar,
    )
    train(features, train_calendar).save(model_path)
    scored = score(
        filter_by_dates(features, [train_calendar.last]),
        LogisticRegressionModel.load(model_path),
    )
    holdout_entries = filter_by_dates(snapshots, [calendar.last]).selectExpr(
        "tag", "name", "true AS survived"
    )
    return scored.join(holdout_entries, ["tag", "name"], "left").select(
        "tag",
        "name",
        "rank",
        F.col("survived").isNull().alias("exited"),
        "exit_probability",
    )


def build_exit_features(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Build discretized point-in-time features and the ``exits`` label for each chart entry.

    The features are the distance from the bottom of the chart, the log-scaled chart size, the arrival type, and the
    historical churn of the tag and of the artist.
    """
    entries = materialize(with_presence(snapshots, ARTISTS.natural_key, calendar))
    chart_stats = _compute_daily_churn(
        entries, "tag", F.max("rank").cast("long").alias("bottom")
    )
    entries = skew_join(
        entries, _compute_daily_churn(entries, "name"), ["name", "stats_date"]
    )
    entries = skew_join(entries, chart_stats, ["tag", "stats_date"])
    arrival = (
        F.when(F.col("stayed"), "stayed")
        .when(F.col("last_seen").isNull(), "new")
        .otherwise("returned")
    )
    return entries.select(
        "stats_date",
        "tag",
        "name",
        "rank",
        F.least(F.col("bottom") - F.col("rank"), F.lit(_MAX_DISTANCE)).alias(
            "distance"
        ),
        F.floor(F.log2(F.greatest("bottom", F.lit(1)))).alias("chart_scale"),
        arrival.alias("arrival"),
        "tag_churn",
        "name_churn",
        F.col("leaves_on").isNotNull().alias("exits"),
    )


def train(features: DataFrame, calendar: RunCalendar) -> LogisticRegressionModel:
    """Fit a logistic regression on the rows from :func:`build_exit_features` whose outcome is known.

    The number of distinct feature combinations is bounded, so they are pre-aggregated and the optimizer iterates over
    weighted counts instead of the full history.
    """
    counts = (
        features.filter(F.col("stats_date") < F.lit(calendar.last))
        .groupBy(*_FEATURE_COLUMNS, "exits")
        .count()
    )
    # A pseudocount of 0.5 per class keeps the fit defined when the training data has only one class.
    classes = features.sparkSession.range(0, 2, numPartitions=1)
    smoothing = classes.selectExpr(
        "'new' AS arrival", "id = 1 AS exits", "0.5D AS count"
    )
    examples = (
        union_by_name([counts, smoothing])
        .fillna(0)
        .select(_feature_vector(), F.expr("double(exits) AS label"), "count")
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        materialize(examples)
    )


def score(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``exit_probability`` to the output of :func:`build_exit_features`.

    It is rounded to six decimals so that floating-point summation order does not affect the result.
    """
    scored = model.transform(features.select("*", _feature_vector()))
    return scored.select(
        *features.columns,
        F.round(vector_to_array("probability")[1], 6).alias("exit_probability"),
    )


def _compute_daily_churn(
    entries: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the smoothed log-odds of an exit per group and date, from earlier dates only, to the nearest 0.5."""
    daily_counts = entries.groupBy(group_column, "stats_date").agg(
        F.count("leaves_on").alias("exited"),
        F.count_if(F.col("leaves_on").isNull()).alias("remained"),
        *extra_aggs,
    )
    exited, remained = (
        F.sum(name).over(history_window(group_column)) - F.col(name)
        for name in ("exited", "remained")
    )
    churn = F.rint(2 * F.log((exited + 0.5) / (remained + 5))) / 2
    return daily_counts.withColumn(f"{group_column}_churn", churn).drop(
        "exited", "remained"
    )


def _feature_vector() -> Column:
    bottom_proximity = 1 - F.col("distance") / _MAX_DISTANCE
    arrival = F.col("arrival")
    rank_features = [
        bottom_proximity,
        bottom_proximity**4,
        bottom_proximity * F.col("chart_scale"),
    ]
    history_features = [
        arrival == "new",
        arrival == "returned",
        F.col("tag_churn"),
        F.col("name_churn"),
    ]
    return array_to_vector(
        F.array(*(value.cast("double") for value in rank_features + history_features))
    ).alias("features")
