"""Common table expressions shared by the SQL query modules."""

NON_NULL_ARTISTS = "whole_artists AS (SELECT * FROM staging_artists_daily WHERE COLUMNS(*) IS NOT NULL)"
NON_NULL_TRACKS = (
    "whole_tracks AS (SELECT * FROM staging_tracks_daily WHERE COLUMNS(*) IS NOT NULL)"
)
NON_NULL_ALBUMS = (
    "whole_albums AS (SELECT * FROM staging_albums_daily WHERE COLUMNS(*) IS NOT NULL)"
)

DEDUP_ORDER = "rank, playcount DESC, listeners DESC"

DEDUPED_ARTISTS = f"""{NON_NULL_ARTISTS},
kept_artists AS (
    SELECT * FROM whole_artists
    QUALIFY row_number() OVER (PARTITION BY stats_date, tag, name ORDER BY {DEDUP_ORDER}) = 1)"""

DEDUPED_TRACKS = f"""{NON_NULL_TRACKS},
kept_tracks AS (
    SELECT * FROM whole_tracks
    QUALIFY row_number() OVER (PARTITION BY stats_date, artist, name ORDER BY {DEDUP_ORDER}) = 1)"""

DEDUPED_ALBUMS = f"""{NON_NULL_ALBUMS},
kept_albums AS (SELECT stats_date, artist, name, max(playcount) AS playcount FROM whole_albums GROUP BY ALL)"""

ARTIST_TOTALS = f"""{NON_NULL_ARTISTS},
totals AS (SELECT name, stats_date, max(playcount) AS total FROM whole_artists GROUP BY ALL)"""

MEMBERSHIPS = "memberships AS (SELECT DISTINCT name, tag FROM staging_artists_daily WHERE name IS NOT NULL)"

# DuckDB accepts NaN, Infinity and trailing commas as valid JSON, so check for them outside string literals.
DOCUMENTS = r"""documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN body END AS doc
    FROM api_responses)"""

ARTIST_RESPONSES = """answers AS (
    SELECT response_id, stats_date, lookup_key, fetched_at, doc ->> '$.artist.name' AS name,
           doc ->> '$.artist.stats.listeners' AS listeners, doc ->> '$.artist.stats.playcount' AS playcount
    FROM documents WHERE method = 'artist.getinfo' AND name IS NOT NULL)"""


def runs(table: str) -> str:
    """Build the ``runs`` CTE: each distinct date in ``table`` with its run number and previous and next run dates."""
    return f"""runs AS (
    SELECT stats_date, row_number() OVER w AS run, lag(stats_date) OVER w AS previous_run,
           lead(stats_date) OVER w AS next_run
    FROM (SELECT DISTINCT stats_date FROM {table}) WINDOW w AS (ORDER BY stats_date))"""


def lookup_key_expr(name: str) -> str:
    return f"replace(replace({name}, '&', ''), ' ', '+')"


def tag_label_expr(tag: str) -> str:
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(replace({tag}, '+', ' '), ' ')], ' ')"


def truncated_title_expr(title: str) -> str:
    return f"if(length({title}) > 80, left({title}, 80) || '...', {title})"


def is_number(expr: str, max_digits: int = 18) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}'), false)"


def validity_columns_expr(next_effective_date: str) -> str:
    return f"""effective_date::VARCHAR AS effective_date,
       coalesce(({next_effective_date})::VARCHAR, '9999-12-31') AS expiration_date,
       if(({next_effective_date}) IS NULL, 'Yes', 'No') AS last_known"""


def _elements(cte_name: str, method: str, json_path: str) -> str:
    return f"""{cte_name} AS (
    SELECT response_id, stats_date, method, lookup_key, fetched_at, is_latest, position::INT AS position,
           e ->> '$.name' AS name, e ->> '$.url' AS url, e ->> '$.mbid' AS mbid, e ->> '$.playcount' AS playcount,
           e ->> '$.listeners' AS listeners, e ->> '$."@attr".rank' AS rank
    FROM (
        SELECT *, unnest(items) AS e, generate_subscripts(items, 1) AS position
        FROM (
            SELECT * EXCLUDE (doc, body), json_extract(doc, '{json_path}[*]') AS items,
                   response_id = max(response_id) OVER (PARTITION BY stats_date, lookup_key) AS is_latest
            FROM documents WHERE method = '{method}' AND json_type(doc, '{json_path}') = 'ARRAY')))"""


CHART_ELEMENTS = _elements("chart_elements", "tag.getTopArtists", "$.topartists.artist")
TRACK_ELEMENTS = _elements("track_elements", "artist.gettoptracks", "$.toptracks.track")
ALBUM_ELEMENTS = _elements("album_elements", "artist.gettopalbums", "$.topalbums.album")

USABLE_TRACK = f"name IS NOT NULL AND {is_number('playcount')} AND {is_number('listeners')} AND {is_number('rank', 9)}"
USABLE_ALBUM = f"name IS NOT NULL AND {is_number('playcount')}"

USABLE_RESPONSES = f"""usable_responses AS (
    SELECT response_id, stats_date, method, lookup_key FROM documents
    WHERE method = 'tag.getTopArtists' AND json_type(doc, '$.topartists.artist') = 'ARRAY'
       OR method = 'artist.gettoptracks' AND json_type(doc, '$.toptracks.track') = 'ARRAY'
       OR method = 'artist.gettopalbums' AND json_type(doc, '$.topalbums.album') = 'ARRAY'
       OR response_id IN (
           SELECT response_id FROM answers WHERE {is_number("listeners")} AND {is_number("playcount")}))"""

CHART = f"""{DOCUMENTS}, {CHART_ELEMENTS},
chart AS (
    SELECT stats_date, lookup_key AS tag, position AS rank, name, url, mbid
    FROM chart_elements WHERE is_latest AND name IS NOT NULL),
charted AS (
    SELECT stats_date, name AS artist, {lookup_key_expr("name")} AS lookup_key, count(*) AS chart_rows
    FROM chart GROUP BY ALL)"""
