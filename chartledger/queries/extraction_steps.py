"""Individual extraction steps from raw response to staged row, for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions import text
from chartledger.functions.numbers import parse_counter, parse_rank
from chartledger.model import ALBUMS, ARTISTS, CHART_METHOD, TRACKS, Feed
from chartledger.operators import extraction
from chartledger.queries.inputs import Inputs
from chartledger.queries.staging import EXAMPLE_ENDPOINT
from chartledger.sources import transport
from chartledger.sources.responses import parse_responses


def chart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entries from all chart responses, including superseded ones."""
    parsed = Inputs(spark, data_dir).parsed(CHART_METHOD)
    return extraction.extract_chart_entries(
        extraction.filter_list_responses(parsed, CHART_METHOD), "response_id"
    )


def rank_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entries of each request's latest chart by list position. A null name marks a gap in the chart."""
    latest_lists = extraction.get_latest_list_responses(
        Inputs(spark, data_dir).parsed(CHART_METHOD), CHART_METHOD
    )
    elements = extraction.explode_list_elements(latest_lists)
    return elements.selectExpr(
        "stats_date", "lookup_key AS tag", "position AS rank", "element.name"
    )


def union_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's distinct artists across all tag charts, with their chart row counts."""
    return extraction.get_charted_artists(Inputs(spark, data_dir).charts())


def entity_stats_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the artist records that have a name and parseable counters."""
    return (
        extraction.extract_artist_records(
            Inputs(spark, data_dir).parsed(ARTISTS.method)
        )
        .drop("fetched_at")
        .dropna()
    )


def ranked_children_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid tracks from each request's latest list, before the join to the chart."""
    return extraction.extract_valid_elements(
        TRACKS, _read_latest_lists(Inputs(spark, data_dir), TRACKS)
    )


def unranked_children_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid albums from each request's latest list, before the join to the chart."""
    return extraction.extract_valid_elements(
        ALBUMS, _read_latest_lists(Inputs(spark, data_dir), ALBUMS)
    )


def tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that a non-strict load would use and skip, per date and method."""
    is_usable = extraction.is_usable()
    grouped = parse_responses(Inputs(spark, data_dir).responses()).groupBy(
        "stats_date", "method"
    )
    return grouped.agg(
        F.count_if(is_usable).alias("usable"), F.count_if(~is_usable).alias("skipped")
    )


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and nested counters from each artist response as raw strings."""
    parsed = Inputs(spark, data_dir).parsed(ARTISTS.method)
    return parsed.select(
        "response_id", "answer.name", "answer.stats.listeners", "answer.stats.playcount"
    )


def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all album lists into one row per element, including invalid elements."""
    elements = _elements(Inputs(spark, data_dir), ALBUMS)
    return elements.select(
        "response_id", "position", "element.name", "element.playcount"
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track list element to the four fields that staging reads."""
    fields = [
        "element.name",
        "element.playcount",
        "element.listeners",
        "element.`@attr`.rank",
    ]
    return _elements(Inputs(spark, data_dir), TRACKS).select(
        "response_id", "position", *fields
    )


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of each track element. Values that are not plain digits become null."""
    counters = {counter: parse_counter(F.col(counter)) for counter in TRACKS.counters}
    return project_fields(spark, data_dir).withColumns(
        {**counters, "rank": parse_rank(F.col("rank"))}
    )


def truncate_ellipsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct track title with the truncated form used in staging."""
    titles = project_fields(spark, data_dir).select("name").dropna().distinct()
    return titles.withColumn("short_name", text.short_title(F.col("name")))


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct charted artist name with the lookup key for its responses."""
    return (
        Inputs(spark, data_dir)
        .charts()
        .select("name", text.lookup_key("name").alias("lookup_key"))
        .distinct()
    )


def tag_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested tag with the label used in staging."""
    return _read_requested_tags(Inputs(spark, data_dir)).withColumn(
        "label", text.tag_label("tag")
    )


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested tag with its chart request URL."""
    url = transport.build_request_url(
        EXAMPLE_ENDPOINT, F.lit(CHART_METHOD), text.tag_words("tag")
    )
    return _read_requested_tags(Inputs(spark, data_dir)).withColumn("url", url)


def _read_latest_lists(data: Inputs, feed: Feed) -> DataFrame:
    return extraction.get_latest_list_responses(data.parsed(feed.method), feed.method)


def _elements(data: Inputs, feed: Feed) -> DataFrame:
    return extraction.explode_list_elements(data.parsed(feed.method))


def _read_requested_tags(data: Inputs) -> DataFrame:
    return (
        data.responses()
        .filter(F.col("method") == CHART_METHOD)
        .selectExpr("lookup_key AS tag")
        .distinct()
    )
