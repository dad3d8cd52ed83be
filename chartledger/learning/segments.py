"""Cluster artists into four segments by audience size and listening depth, e.g. cult acts versus casual hits.

Uses k-means initialised from the four quadrants. No iteration can increase the error, so the result is never worse
than the quadrant split, and no random seed is needed. Each iteration is a single aggregation to four rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartledger.runtime import files

FEATURE_COLUMNS = ("reach", "depth")
NUM_SEGMENTS = 4
# The fit has converged once at most this fraction of artists would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.01
# Squared distances up to this value are floating-point error from computing a mean.
_DISTANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class SegmentationModel:
    """Per-feature standardisation parameters and the segment centroids in standardised feature space."""

    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        if not files.create_text_atomically(spark, path, json.dumps(asdict(self))):
            raise FileExistsError(path)

    def coordinates(self) -> list[Column]:
        return [
            (F.col(feature) - mean) * scale
            for feature, mean, scale in zip(FEATURE_COLUMNS, self.means, self.scales)
        ]

    def distances(self) -> Column:
        """Return an array column of squared distances to each centroid."""
        x, y = self.coordinates()
        centroids = F.from_json(F.lit(json.dumps(self.centres)), "ARRAY<ARRAY<DOUBLE>>")
        return F.transform(
            centroids, lambda centroid: (x - centroid[0]) ** 2 + (y - centroid[1]) ** 2
        )

    def segment(self) -> Column:
        """Return the zero-based index of the nearest centroid."""
        distances = self.distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def build_audience_features(artist_staging: DataFrame) -> DataFrame:
    """Compute ``reach`` = ln(listeners) and ``depth`` = ln(plays per listener) from each artist's latest positive stats."""
    valid_stats = artist_staging.filter(
        "name IS NOT NULL AND listeners > 0 AND playcount > 0"
    )
    latest = valid_stats.groupBy("name").agg(
        F.max(F.struct("stats_date", "playcount", "listeners")).alias("latest")
    )
    latest_stats = latest.select("name", "latest.*")
    return latest_stats.selectExpr(
        "name", "ln(listeners) AS reach", "ln(playcount / listeners) AS depth"
    )


def fit_segments(features: DataFrame) -> SegmentationModel:
    """Fit four segments to the output of :func:`build_audience_features`, or fewer if there are fewer distinct points.

    Iterates until convergence, which is guaranteed because every iteration that reassigns an artist reduces the error.
    """
    model = _fit_scaler(features)
    x, y = model.coordinates()
    quadrant = (x > 0).cast("int") * 2 + (y > 0).cast("int")
    model = _update_centroids(
        _collect_cluster_stats(features, model, quadrant, quadrant), features, model
    )
    prev_model = None
    while True:
        stats = _collect_cluster_stats(
            features, model, model.segment(), (prev_model or model).segment()
        )
        # ``model`` holds the cluster means of ``prev_model``, so this counts artists closer to another cluster's mean.
        if prev_model and sum(
            row.moved for row in stats
        ) <= _REASSIGNMENT_TOLERANCE * sum(row.artists for row in stats):
            return prev_model
        prev_model = model if len(stats) == len(model.centres) else None
        model = _update_centroids(stats, features, model)


def _fit_scaler(features: DataFrame) -> SegmentationModel:
    means = F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURE_COLUMNS))
    scales = (
        F.when(F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name)))
        for name in FEATURE_COLUMNS
    )
    return SegmentationModel(
        *features.agg(means, F.array(*map(F.zeroifnull, scales))).first()
    )


def _collect_cluster_stats(
    features: DataFrame, model: SegmentationModel, segment: Column, prev_segment: Column
) -> list[Row]:
    stats = features.groupBy(segment.alias("segment")).agg(
        F.array(*map(F.avg, model.coordinates())).alias("mean"),
        F.count("*").alias("artists"),
        F.count_if(segment != prev_segment).alias("moved"),
    )
    return sorted(stats.collect())


def _update_centroids(
    stats: list[Row], features: DataFrame, model: SegmentationModel
) -> SegmentationModel:
    """Set centroids to the cluster means, reseeding each empty cluster at the point farthest from its nearest centroid."""
    model = replace(model, centres=[row.mean for row in stats])
    while 0 < len(model.centres) < NUM_SEGMENTS:
        distance = F.array_min(model.distances())
        max_distance, point = features.agg(
            F.max(F.struct(distance, F.array(*model.coordinates())))
        ).first()[0]
        if max_distance <= _DISTANCE_EPSILON:
            break
        model = replace(model, centres=[*model.centres, point])
    return model
