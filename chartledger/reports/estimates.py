"""Approximate statistics from bounded-size sketches, for quickly profiling tables that are too large to shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import week_start
from chartledger.functions.numbers import change_since_previous
from chartledger.model import TRACKS
from chartledger.operators.snapshots import history_window
from chartledger.sources.tables import DatePartitionedTable

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.07%.
_KLL_WIDTH = 4096


def store_daily_sketches(
    table: DatePartitionedTable, track_staging: DataFrame, dates: Sequence[date]
) -> None:
    """Write one row per date with its row count and mergeable HLL sketches of its distinct tracks and artists."""
    sketches = track_staging.groupBy("stats_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("artist", "name"), _HLL_PRECISION).alias("tracks"),
        F.hll_sketch_agg(F.xxhash64("artist"), _HLL_PRECISION).alias("artists"),
    )
    table.replace(sketches, dates)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct tracks and artists by day, week and overall."""
    periods = F.create_map(
        F.lit("day"),
        F.col("stats_date"),
        F.lit("week"),
        week_start("stats_date"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("level", "start"))
        .groupBy("level", "start")
        .agg(
            F.coalesce("start", F.min("stats_date")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("tracks", "artists")
            ),
        )
        .drop("start")
    )


def estimate_gain_quantiles(
    track_snapshots: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-run quantiles of the plays that tracks gained since their previous snapshot."""
    gain = change_since_previous("playcount", history_window(*TRACKS.natural_key))
    gains = track_snapshots.select("stats_date", gain.alias("gain")).dropna()
    sketches = gains.groupBy("stats_date").agg(
        F.count("*").alias("tracks"),
        F.kll_sketch_agg_bigint("gain", _KLL_WIDTH).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    gain_by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("percent", "gain")
    return sketches.select("stats_date", "tracks", gain_by_percentile).select(
        "stats_date", "percent", "tracks", "gain"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values of the given string columns that occur in at least ``min_share`` of all rows.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The second
    computes exact counts for those candidates only, so the long tail of rare values is never shuffled.
    """
    total_rows = df.count()
    candidates = df.freqItems(list(columns), support=min_share / 2).first()
    candidate_columns = (
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    )
    occurrences = (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "field", "value")
        .dropna()
    )
    counts = occurrences.groupBy("field", "value").count()
    return counts.filter(F.col("count") / total_rows >= min_share).select(
        "field",
        "value",
        F.col("count").alias("estimated_rows"),
        F.lit(total_rows).cast("long").alias("total_rows"),
    )
