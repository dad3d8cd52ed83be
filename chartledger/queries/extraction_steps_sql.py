"""DuckDB reference SQL for :mod:`chartledger.queries.extraction_steps`."""

from chartledger.queries import inputs_sql as sql

_TRACKS = f"WITH {sql.DOCUMENTS}, {sql.TRACK_ELEMENTS}"
_ALBUMS = f"WITH {sql.DOCUMENTS}, {sql.ALBUM_ELEMENTS}"
_TAGS = "(SELECT DISTINCT lookup_key AS tag FROM api_responses WHERE method = 'tag.getTopArtists')"

CHART_SCAN = f"""
WITH {sql.CHART}
SELECT response_id, stats_date, lookup_key AS tag, position AS rank, name, url, mbid
FROM chart_elements WHERE name IS NOT NULL
"""

RANK_BY_POSITION = f"""
WITH {sql.CHART} SELECT stats_date, lookup_key AS tag, position AS rank, name FROM chart_elements WHERE is_latest
"""

UNION_CHARTS = f"WITH {sql.CHART} SELECT stats_date, artist AS name, chart_rows, lookup_key FROM charted"

ENTITY_STATS_SCAN = f"""
WITH {sql.DOCUMENTS}, {sql.ARTIST_RESPONSES}
SELECT response_id, lookup_key, stats_date, name, playcount::BIGINT AS playcount, listeners::BIGINT AS listeners
FROM answers WHERE {sql.is_number("playcount")} AND {sql.is_number("listeners")}
"""

RANKED_CHILDREN_SCAN = f"""
{_TRACKS}
SELECT lookup_key, stats_date, position, {sql.truncated_title_expr("name")} AS name, playcount::BIGINT AS playcount,
       listeners::BIGINT AS listeners, rank::INT AS rank
FROM track_elements WHERE is_latest AND {sql.USABLE_TRACK}
"""

UNRANKED_CHILDREN_SCAN = f"""
{_ALBUMS}
SELECT lookup_key, stats_date, position, name, playcount::BIGINT AS playcount
FROM album_elements WHERE is_latest AND {sql.USABLE_ALBUM}
"""

TOLERANT_SCAN = f"""
WITH {sql.DOCUMENTS}, {sql.ARTIST_RESPONSES}, {sql.USABLE_RESPONSES}
SELECT stats_date, method, count(used.response_id) AS usable, count(*) - usable AS skipped
FROM documents LEFT JOIN (SELECT response_id FROM usable_responses) used USING (response_id)
GROUP BY stats_date, method
"""

JSON_FIELDS = f"""
WITH {sql.DOCUMENTS}
SELECT response_id, doc ->> '$.artist.name' AS name, doc ->> '$.artist.stats.listeners' AS listeners,
       doc ->> '$.artist.stats.playcount' AS playcount
FROM documents WHERE method = 'artist.getinfo'
"""

FLATTEN_LISTS = (
    f"{_ALBUMS} SELECT response_id, position, name, playcount FROM album_elements"
)

PROJECT_FIELDS = f"{_TRACKS} SELECT response_id, position, name, playcount, listeners, rank FROM track_elements"

CAST_TYPES = f"""
{_TRACKS}
SELECT response_id, position, name,
       if({sql.is_number("playcount")}, playcount, NULL)::BIGINT AS playcount,
       if({sql.is_number("listeners")}, listeners, NULL)::BIGINT AS listeners,
       if({sql.is_number("rank", 9)}, rank, NULL)::INT AS rank
FROM track_elements
"""

TRUNCATE_ELLIPSIS = f"""
{_TRACKS} SELECT DISTINCT name, {sql.truncated_title_expr("name")} AS short_name FROM track_elements WHERE name IS NOT NULL
"""

LOOKUP_KEY = f"WITH {sql.CHART} SELECT DISTINCT artist AS name, lookup_key FROM charted"

TAG_LABEL = f"SELECT tag, {sql.tag_label_expr('tag')} AS label FROM {_TAGS}"

REQUEST_URL = f"""
SELECT tag, 'https://api.example.invalid/2.0/?method=tag.getTopArtists&tag='
            || replace(url_encode(tag), '%2B', '+') || '&format=json' AS url
FROM {_TAGS}
"""
