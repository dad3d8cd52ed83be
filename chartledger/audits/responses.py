"""Checks for data lost between chart entries, API responses and staging."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.numbers import floor_divide
from chartledger.functions.text import MAX_TITLE_LENGTH, lookup_key, short_title
from chartledger.model import TRACKS
from chartledger.operators import extraction
from chartledger.operators.extraction import REQUEST_KEY
from chartledger.runtime.parallelism import skew_join


def find_lookup_mismatches(chart: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return charted artists whose lookup has a problem: ``unanswered``, ``other_name`` or ``shared_key``.

    An artist is staged under the name in the response, but its tracks are staged under the name on the chart, so a
    mismatch orphans the tracks.
    """
    charted = extraction.get_charted_artists(chart).select(
        *REQUEST_KEY, F.col("name").alias("chart_name")
    )
    names_per_key = charted.groupBy(REQUEST_KEY).agg(F.count("*").alias("names_on_key"))
    responses = extraction.extract_artist_records(parsed).groupBy(REQUEST_KEY)
    responses = responses.agg(F.max_by("name", "response_id").alias("answered_name"))
    problem = (
        F.when(F.col("answered_name").isNull(), "unanswered")
        .when(F.col("answered_name") != F.col("chart_name"), "other_name")
        .when(F.col("names_on_key") > 1, "shared_key")
    )
    return (
        charted.join(names_per_key, REQUEST_KEY)
        .join(responses, REQUEST_KEY, "left")
        .select(
            "stats_date",
            "chart_name",
            "lookup_key",
            "answered_name",
            "names_on_key",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def find_title_collisions(parsed: DataFrame) -> DataFrame:
    """Find an artist's distinct long titles that staging truncates to the same key and so merges into one track."""
    tracks = extraction.explode_list_elements(
        extraction.filter_list_responses(parsed, TRACKS.method)
    )
    long_titles = (
        tracks.select("lookup_key", "element.name")
        .filter(F.length("name") > MAX_TITLE_LENGTH)
        .distinct()
    )
    return (
        long_titles.groupBy(
            "lookup_key", short_title(F.col("name")).alias("short_name")
        )
        .agg(
            F.count("*").alias("titles"),
            F.min("name").alias("first_title"),
            F.max("name").alias("last_title"),
        )
        .filter(F.col("titles") > 1)
    )


def with_timely_response_flag(
    entries: DataFrame, responses: DataFrame, timeout: timedelta, flag_column: str
) -> DataFrame:
    """Flag whether each chart entry has a response fetched between its ``fetched_at`` and ``timeout`` later.

    Timestamps are grouped into buckets of width ``timeout``. An entry matches if the last response in its bucket is
    not earlier than the entry, or the first response in the next bucket is within the timeout. This is an equi-join
    with one row per key and bucket, which avoids a many-to-many join for artists that appear on every chart.
    """
    timeout_micros = F.lit(timeout // timedelta(microseconds=1))
    fetched_micros = F.unix_micros("fetched_at")
    bucket = floor_divide(fetched_micros, timeout_micros)
    bucket_bounds = (
        responses.withColumn("slot", F.explode(F.array(bucket, bucket - 1)))
        .groupBy(*REQUEST_KEY, "slot")
        .agg(
            F.max(F.when(F.col("slot") == bucket, fetched_micros)).alias("last_within"),
            F.min(F.when(F.col("slot") != bucket, fetched_micros)).alias("first_after"),
        )
    )
    keyed_entries = entries.withColumns(
        {"lookup_key": lookup_key("name"), "slot": bucket}
    )
    has_response = (F.col("last_within") >= fetched_micros) | (
        F.col("first_after") <= fetched_micros + timeout_micros
    )
    joined = skew_join(keyed_entries, bucket_bounds, [*REQUEST_KEY, "slot"], "left")
    return joined.select(
        *entries.columns, F.coalesce(has_response, F.lit(False)).alias(flag_column)
    )
