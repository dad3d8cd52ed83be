"""Reference SQL for :mod:`chartledger.queries.staging`."""

from chartledger.queries import inputs_sql as sql

STAGED_ARTISTS = f"""{sql.ARTIST_RESPONSES},
staged_artists AS (
    SELECT a.name, {sql.tag_label_expr("c.tag")} AS tag, listeners::BIGINT AS listeners, playcount::BIGINT AS playcount,
           c.rank, c.stats_date
    FROM chart c
    JOIN (
        SELECT * FROM answers WHERE {sql.is_number("listeners")} AND {sql.is_number("playcount")}
        QUALIFY row_number() OVER (PARTITION BY stats_date, lookup_key ORDER BY response_id DESC) = 1
    ) a ON a.stats_date = c.stats_date AND a.lookup_key = {sql.lookup_key_expr("c.name")})"""

STAGED_TRACKS = f"""{sql.TRACK_ELEMENTS},
staged_tracks AS (
    SELECT * FROM (
        SELECT {sql.truncated_title_expr("name")} AS name, playcount::BIGINT AS playcount, listeners::BIGINT AS listeners,
               rank::INT AS rank, stats_date, artist
        FROM charted JOIN track_elements USING (stats_date, lookup_key) WHERE is_latest AND {sql.USABLE_TRACK})
    QUALIFY row_number() OVER (PARTITION BY stats_date, artist, name ORDER BY {sql.DEDUP_ORDER}) = 1)"""

STAGED_ALBUMS = f"""{sql.ALBUM_ELEMENTS},
staged_albums AS (
    SELECT name, max(playcount::BIGINT) AS playcount, stats_date, artist
    FROM charted JOIN album_elements USING (stats_date, lookup_key)
    WHERE is_latest AND {sql.USABLE_ALBUM} GROUP BY ALL)"""

EXTRACT_CHARTS = f"WITH {sql.CHART} SELECT * FROM chart"
STAGE_ARTISTS = f"WITH {sql.CHART}, {STAGED_ARTISTS} SELECT * FROM staged_artists"
STAGE_TRACKS = f"WITH {sql.CHART}, {STAGED_TRACKS} SELECT * FROM staged_tracks"
STAGE_ALBUMS = f"WITH {sql.CHART}, {STAGED_ALBUMS} SELECT * FROM staged_albums"

REQUEST_PLAN = f"""
WITH {sql.CHART}
SELECT stats_date, method, artist AS name, chart_rows, lookup_key,
       replace(replace(replace(url_encode(artist), '%20', '+'), '%2A', '*'), '~', '%7E') AS encoded_key,
       'https://api.example.invalid/2.0/?method=' || method || '&artist=' || encoded_key || '&format=json' AS url
FROM (SELECT *, unnest(['artist.getinfo', 'artist.gettoptracks', 'artist.gettopalbums']) AS method FROM charted)
"""

RESPONSE_VALIDATION = f"""
WITH {sql.DOCUMENTS},
expected (method, path, shape) AS (VALUES
    ('tag.getTopArtists', '$.topartists.artist', 'ARRAY'), ('artist.getinfo', '$.artist.stats', 'OBJECT'),
    ('artist.gettoptracks', '$.toptracks.track', 'ARRAY'), ('artist.gettopalbums', '$.topalbums.album', 'ARRAY'))
SELECT response_id, stats_date, method,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (doc ->> '$.error') IS NOT NULL THEN 'service_error'
            WHEN path IS NULL THEN 'unknown_method'
            WHEN json_type(doc, path) IS DISTINCT FROM shape THEN 'wrong_shape'
            WHEN shape = 'ARRAY' AND json_array_length(doc, path) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'empty')
            THEN if(shape = 'ARRAY', json_array_length(doc, path), 1)::INT END AS elements
FROM documents LEFT JOIN expected USING (method)
"""

ELEMENT_QUARANTINE = f"""
WITH {sql.DOCUMENTS}, {sql.TRACK_ELEMENTS}, {sql.ALBUM_ELEMENTS},
elements AS (FROM track_elements UNION ALL FROM album_elements),
faults AS (
    SELECT *, 'name' AS field, name AS raw_value FROM elements WHERE name IS NULL
    UNION ALL SELECT *, 'playcount', playcount FROM elements WHERE NOT {sql.is_number("playcount")}
    UNION ALL SELECT *, 'listeners', listeners FROM track_elements WHERE NOT {sql.is_number("listeners")}
    UNION ALL SELECT *, 'rank', rank FROM track_elements WHERE NOT {sql.is_number("rank", 9)})
SELECT response_id, position, field, method, lookup_key, raw_value FROM faults
"""

STAGING_TRACK_DEDUP = f"""
WITH {sql.DEDUPED_TRACKS},
tallies AS (
    SELECT stats_date, artist, name, count(*) AS copies,
           count(*) FILTER (playcount IS NULL OR listeners IS NULL) AS rejected,
           count(DISTINCT (rank, playcount, listeners)) FILTER (playcount + listeners IS NOT NULL) AS variants
    FROM staging_tracks_daily GROUP BY ALL)
SELECT stats_date, artist, name, rank, playcount, listeners, copies, rejected, variants
FROM tallies LEFT JOIN kept_tracks USING (stats_date, artist, name)
"""
