"""Queries that train models on the staged chart history, then save, reload and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.learning import exits, gains, recommendations, segments
from chartledger.model import ARTISTS
from chartledger.operators.snapshots import get_artist_totals
from chartledger.queries.inputs import Inputs
from chartledger.runtime.scratch import materialize, new_scratch_path


def chart_exit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted chart exit probability and actual outcome for each entry in the second-to-last run."""
    inputs = Inputs(spark, data_dir)
    return exits.backtest(
        inputs.snapshots(ARTISTS),
        inputs.calendar(ARTISTS),
        new_scratch_path(spark, "model"),
    )


def play_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's forecast and actual playcount gain for the last run."""
    inputs = Inputs(spark, data_dir)
    return gains.backtest(
        get_artist_totals(inputs.staging(ARTISTS)),
        inputs.calendar(ARTISTS),
        new_scratch_path(spark, "model"),
    )


def artist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment artists by audience size and listening depth, returning the features and assigned segment."""
    features = materialize(
        segments.build_audience_features(Inputs(spark, data_dir).staging(ARTISTS))
    )
    model_path = f"{new_scratch_path(spark, 'model')}/segmentation.json"
    segments.fit_segments(features).save(spark, model_path)
    return features.withColumn(
        "segment", segments.SegmentationModel.load(spark, model_path).segment()
    )


def tag_recommendation(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Recommend the top ``n`` new tags for each artist, each with the existing tag it is based on."""
    memberships = materialize(Inputs(spark, data_dir).memberships())
    model_path = new_scratch_path(spark, "model")
    recommendations.mine_association_rules(memberships).save(spark, model_path)
    return recommendations.recommend(
        memberships, recommendations.AssociationRules.load(spark, model_path), n
    )
