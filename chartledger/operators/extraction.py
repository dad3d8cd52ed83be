"""Extract the chart and the three staging feeds from parsed responses."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.numbers import parse_counter, parse_rank
from chartledger.functions.text import lookup_key, short_title, tag_label
from chartledger.model import ARTISTS, CHART_METHOD, TRACKS, Feed
from chartledger.operators.snapshots import deduplicate_daily_rows
from chartledger.runtime.parallelism import skew_join

REQUEST_KEY = ["lookup_key", "stats_date"]


def filter_list_responses(responses: DataFrame, method: str) -> DataFrame:
    """Return the responses for an API method that contain a list, including duplicates."""
    return responses.filter((F.col("method") == method) & F.col("items").isNotNull())


def get_latest_list_responses(responses: DataFrame, method: str) -> DataFrame:
    """Return the latest list for each request to an API method, ignoring any later failed responses."""
    return (
        filter_list_responses(responses, method)
        .groupBy(*REQUEST_KEY)
        .agg(F.max_by("items", "response_id").alias("items"))
    )


def explode_list_elements(list_responses: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``element``, with its 1-based ``position``."""
    elements = list_responses.select(
        "*", F.posexplode("items").alias("position", "element")
    ).drop("items")
    return elements.withColumn("position", F.col("position") + 1)


def extract_chart_entries(
    list_responses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Extract artists from tag charts, ranked by list position. Unnamed elements are dropped, leaving rank gaps."""
    entries = explode_list_elements(list_responses).select(
        *passthrough_columns,
        "stats_date",
        F.col("lookup_key").alias("tag"),
        F.col("position").alias("rank"),
        "element.name",
        "element.url",
        "element.mbid",
    )
    return entries.filter(F.col("name").isNotNull())


def extract_daily_charts(responses: DataFrame) -> DataFrame:
    """Extract the latest chart for each tag and day."""
    return extract_chart_entries(get_latest_list_responses(responses, CHART_METHOD))


def get_charted_artists(chart: DataFrame) -> DataFrame:
    """Return the distinct artist names per day, with their lookup key and chart row count."""
    artists = chart.groupBy("stats_date", "name").agg(F.count("*").alias("chart_rows"))
    return artists.withColumn("lookup_key", lookup_key("name"))


def extract_artist_records(responses: DataFrame) -> DataFrame:
    """Extract every named artist record with its counters. Unparseable counters become null."""
    payload = F.col("answer")
    counters = (
        parse_counter(payload["stats"][counter]).alias(counter)
        for counter in ARTISTS.counters
    )
    named = responses.filter(payload["name"].isNotNull())
    return named.select(
        "response_id",
        *REQUEST_KEY,
        "fetched_at",
        payload["name"].alias("name"),
        *counters,
    )


def is_usable() -> Column:
    """Return whether a response can be staged: it contains a list, or an artist with a name and valid counters."""
    payload = F.col("answer")
    required_fields = [
        payload["name"],
        *(parse_counter(payload["stats"][counter]) for counter in ARTISTS.counters),
    ]
    return F.col("items").isNotNull() | reduce(
        operator.and_, map(F.isnotnull, required_fields)
    )


def join_latest_responses(
    artists: DataFrame,
    responses: DataFrame,
    method: str,
    payload: Column,
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Add the latest usable ``payload`` for an API method as ``answer`` to rows with ``stats_date`` and ``name``.

    Responses requested under the exact name take precedence. Those with no recorded name are matched on lookup key
    as a fallback. ``distinct`` rows have no hot keys, so they use a plain join that reuses the aggregation's
    partitioning.
    """
    requested_name = (
        F.col("asked_name")
        if "asked_name" in responses.columns
        else F.lit(None).cast("string")
    )
    usable = responses.filter((F.col("method") == method) & is_usable())
    df = artists.withColumn("lookup_key", lookup_key("name"))
    for column, key_name, key_expr, candidates in [
        ("own", "name", requested_name, usable.filter(requested_name.isNotNull())),
        (
            "shared",
            "lookup_key",
            F.col("lookup_key"),
            usable.filter(requested_name.isNull()),
        ),
    ]:
        latest = candidates.groupBy("stats_date", key_expr.alias(key_name)).agg(
            F.max_by(payload, "response_id").alias(column)
        )
        join_keys = ["stats_date", key_name]
        df = (
            df.join(latest, join_keys, "left")
            if distinct
            else skew_join(df, latest, join_keys, "left")
        )
    df = df.withColumn("answer", F.coalesce("own", "shared")).drop("own", "shared")
    return df.filter(F.col("answer").isNotNull()) if how == "inner" else df


def filter_missing_responses(
    artists: DataFrame, responses: DataFrame, method: str
) -> DataFrame:
    """Return the rows that :func:`join_latest_responses` leaves unmatched, with their ``lookup_key``."""
    return (
        join_latest_responses(artists, responses, method, F.lit(True), "left")
        .filter(F.col("answer").isNull())
        .drop("answer")
    )


def artist_snapshots(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Build artist staging rows: rank and tag from the chart, name and counters from the latest usable response."""
    counters = {
        counter: parse_counter(F.col("answer.stats")[counter])
        for counter in ARTISTS.counters
    }
    joined = join_latest_responses(
        chart.select("stats_date", "rank", "tag", "name"),
        responses,
        ARTISTS.method,
        F.col("answer"),
    )
    staged = joined.withColumns(
        {"name": F.col("answer.name"), "tag": tag_label("tag"), **counters}
    )
    return staged.select(*ARTISTS.staging_schema.names)


def unanswered_chart_rows(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the chart rows that :func:`artist_snapshots` drops because they have no usable response."""
    return filter_missing_responses(chart, responses, ARTISTS.method)


def extract_valid_elements(feed: Feed, list_responses: DataFrame) -> DataFrame:
    """Extract the tracks or albums whose required fields all parse, as typed columns. Track titles are shortened."""
    parsed_fields = {
        field: value for field, (_, value) in _element_fields(feed).items()
    }
    valid = (
        explode_list_elements(list_responses)
        .withColumns(parsed_fields)
        .drop("element")
        .dropna(subset=list(parsed_fields))
    )
    return (
        valid.withColumn("name", short_title(F.col("name")))
        if feed is TRACKS
        else valid
    )


def element_faults(feed: Feed, responses: DataFrame) -> DataFrame:
    """Return one row per field that fails validation in :func:`extract_valid_elements`, with its raw value."""
    checks = (
        F.when(
            value.isNull(),
            F.struct(F.lit(field).alias("field"), raw_value.alias("raw_value")),
        )
        for field, (raw_value, value) in _element_fields(feed).items()
    )
    elements = explode_list_elements(filter_list_responses(responses, feed.method))
    errors = elements.withColumn("fault", F.explode(F.array(*checks))).filter(
        F.col("fault").isNotNull()
    )
    return errors.select(
        "response_id",
        "position",
        "fault.field",
        "method",
        *REQUEST_KEY,
        "fault.raw_value",
    )


def child_snapshots(feed: Feed, chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Build track or album staging rows for every charted artist, deduplicated across tags."""
    artists = chart.select("stats_date", "name").distinct()
    joined = join_latest_responses(
        artists, responses, feed.method, F.col("items"), distinct=True
    )
    list_responses = joined.withColumnsRenamed({"name": "artist", "answer": "items"})
    # The lookup key is derived from the artist. Including it lets Spark deduplicate without another shuffle.
    deduplicated = deduplicate_daily_rows(
        feed,
        extract_valid_elements(feed, list_responses),
        ["lookup_key", *feed.natural_key],
    )
    return deduplicated.select(*feed.staging_schema.names)


def _element_fields(feed: Feed) -> dict[str, tuple[Column, Column]]:
    """Map each required field of a feed to its (raw, parsed) columns. The parsed value is null if invalid."""
    element = F.col("element")
    fields = {"name": (element["name"], element["name"])}
    fields |= {
        counter: (element[counter], parse_counter(element[counter]))
        for counter in feed.counters
    }
    if feed.ranked:
        fields["rank"] = (
            element["@attr"]["rank"],
            parse_rank(element["@attr"]["rank"]),
        )
    return fields
