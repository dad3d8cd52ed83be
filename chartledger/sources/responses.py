"""Parse JSON response bodies from the chart service."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.model import (
    ALBUMS,
    ARTISTS,
    CHART_METHOD,
    FEEDS,
    RESPONSE_SCHEMA,
    TRACKS,
)

# JSON path to the item array for each of the three list methods.
_LIST_PATHS = {
    CHART_METHOD: ("topartists", "artist"),
    TRACKS.method: ("toptracks", "track"),
    ALBUMS.method: ("topalbums", "album"),
}

USABLE_STATUSES = ("ok", "empty")

# Numbers may be quoted or unquoted, and only a STRING field accepts both.
_ITEM_SCHEMA = """STRUCT<
    name: STRING, url: STRING, mbid: STRING, playcount: STRING, listeners: STRING, `@attr`: STRUCT<rank: STRING>>"""
_ARTIST_SCHEMA = (
    "STRUCT<name: STRING, stats: STRUCT<listeners: STRING, playcount: STRING>>"
)
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""
# Matches unquoted negatives and floats, which the parser would normalize: 1.50 to 1.5, 1e3 to 1000.0 and -0 to 0.
_NEGATIVE_OR_FLOAT_PATTERN = r'("(?:name|playcount|listeners|rank)"\s*:\s*)(?=-|\d+[.eE])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
# Sentinel key for the JSON wrapper around a body. Randomized so that it cannot collide with a key in the body.
_END_MARKER = f"mark_{uuid4().hex}"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body, adding ``items``, ``answer`` and ``status`` columns.

    ``items`` is the array expected for the API method and ``answer`` is the artist record; each is null if missing
    from the body. ``status`` is the first match among ``no_body``, ``malformed``, ``service_error``,
    ``unknown_method``, ``wrong_shape``, ``empty`` and ``ok``.
    """
    item_cases = " ".join(
        f"WHEN '{method}' THEN document.{outer}.{inner}"
        for method, (outer, inner) in _LIST_PATHS.items()
    )
    artist_sql = f"if(method = '{ARTISTS.method}', document.artist, NULL)"
    status_sql = f"""
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN document IS NULL THEN 'malformed'
             WHEN document.error IS NOT NULL THEN 'service_error'
             WHEN method NOT IN {(CHART_METHOD, *(feed.method for feed in FEEDS))} THEN 'unknown_method'
             WHEN items IS NULL AND answer.stats IS NULL THEN 'wrong_shape'
             WHEN array_size(items) = 0 THEN 'empty'
             ELSE 'ok' END AS status"""
    return (
        responses_df.withColumn(
            "json", F.regexp_replace("body", _NEGATIVE_OR_FLOAT_PATTERN, '$1"$2"')
        )
        # Use a generator so the body is parsed once; a plain column would be re-evaluated in every downstream filter.
        .selectExpr("*", f"explode({_parse_body_sql()}) AS document")
        .selectExpr(
            "*", f"CASE method {item_cases} END AS items", f"{artist_sql} AS answer"
        )
        .selectExpr("* EXCEPT (document, json)", status_sql)
    )


def parse_methods(responses_df: DataFrame, *methods: str) -> DataFrame:
    """Filter responses to the given API methods and parse only those bodies."""
    return parse_responses(responses_df.filter(F.col("method").isin(*methods)))


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that are neither ``ok`` nor ``empty``, with their status and raw body."""
    return parsed_df.filter(~F.col("status").isin(*USABLE_STATUSES)).select(
        *RESPONSE_SCHEMA.names, "status"
    )


def drop_parsed_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw body of successfully parsed responses before they are persisted."""
    return parsed_df.withColumn(
        "body", F.when(~F.col("status").isin(*USABLE_STATUSES), F.col("body"))
    )


def _parse_body_sql() -> str:
    """Build SQL for a single-element array containing the parsed body, or null if it is not a valid JSON object.

    Nearly all bodies match the declared schema and are parsed in one pass. The rest are validated for syntax only
    and then parsed element by element, so that one invalid array element does not null out the others.
    """

    def parse_elements_sql(outer: str, inner: str) -> str:
        # As STRING, an object looks the same as a JSON-encoded string. Only bodies with escapes can contain the latter.
        variants_sql = f"if(contains(json, chr(92)), get({_parse_with_marker_sql(_body_schema_fields('VARIANT'))}.{_END_MARKER}, 0).{outer}.{inner}, NULL)"
        is_string_sql = "schema_of_variant(get(typed, place)) = 'STRING'"
        element_sql = f"from_json(if({is_string_sql}, NULL, text), '{_ITEM_SCHEMA}')"
        array_sql = f"transform(loose.{outer}.{inner}, (text, place) -> {element_sql})"
        return f"CASE WHEN loose.{outer}.{inner} IS NOT NULL THEN transform(array({variants_sql}), typed -> {array_sql})[0] END"

    lists_sql = ", ".join(
        f"struct({parse_elements_sql(*path)} AS {path[1]}) AS {path[0]}"
        for path in _LIST_PATHS.values()
    )
    fallback_sql = f"struct(loose.{_END_MARKER} AS {_END_MARKER}, loose.error AS error, loose.artist AS artist, {lists_sql})"
    return f"""
        transform(array({_parse_with_marker_sql(_body_schema_fields(_ITEM_SCHEMA))}), declared -> CASE
            WHEN {_is_fully_parsed_sql("declared")} THEN declared.{_END_MARKER}[0]
            WHEN exists(array({_parse_with_marker_sql([])}), bare -> {_is_fully_parsed_sql("bare")})
                THEN transform({_parse_with_marker_sql(_body_schema_fields("STRING"))}.{_END_MARKER}, loose -> {fallback_sql})[0]
        END)"""


def _body_schema_fields(element_type: str) -> list[str]:
    list_fields = [
        f"{outer}: STRUCT<{inner}: ARRAY<{element_type}>>"
        for outer, inner in _LIST_PATHS.values()
    ]
    return ["error: STRING", f"artist: {_ARTIST_SCHEMA}", *list_fields]


def _parse_with_marker_sql(schema_fields: list[str]) -> str:
    """Build SQL to parse the body plus an end marker, since ``from_json`` ignores text after the first value."""
    wrapped_sql = (
        f"""concat('{{"{_END_MARKER}":[', json, ',{{"{_END_MARKER}":""}}]}}')"""
    )
    fields_ddl = ", ".join([f"{_END_MARKER}: STRING", *schema_fields])
    return f"from_json({wrapped_sql}, '{_END_MARKER} ARRAY<STRUCT<{fields_ddl}>>, misfit STRING', {_STRICT_JSON_OPTIONS})"


def _is_fully_parsed_sql(wrapper: str) -> str:
    return f"{wrapper}.misfit IS NULL AND get({wrapper}.{_END_MARKER}, 1).{_END_MARKER} IS NOT NULL"
