"""DuckDB reference SQL for :mod:`chartledger.queries.audits`."""

from chartledger.queries import inputs_sql as sql

LOOKUP_MISMATCH_AUDIT = f"""
WITH {sql.CHART}, {sql.ARTIST_RESPONSES},
compared AS (
    SELECT stats_date, artist AS chart_name, lookup_key, answered_name,
           count(*) OVER (PARTITION BY stats_date, lookup_key) AS names_on_key
    FROM charted
    LEFT JOIN (SELECT stats_date, lookup_key, arg_max(name, response_id) AS answered_name FROM answers GROUP BY ALL)
        USING (stats_date, lookup_key))
SELECT *, CASE WHEN answered_name IS NULL THEN 'unanswered' WHEN answered_name != chart_name THEN 'other_name'
               WHEN names_on_key > 1 THEN 'shared_key' END AS problem
FROM compared WHERE problem IS NOT NULL
"""

TRUNCATED_TITLE_COLLISIONS = f"""
WITH {sql.DOCUMENTS}, {sql.TRACK_ELEMENTS}
SELECT lookup_key, {sql.truncated_title_expr("name")} AS short_name, count(DISTINCT name) AS titles,
       min(name) AS first_title, max(name) AS last_title
FROM track_elements GROUP BY ALL HAVING titles > 1
"""

COMPOSITE_KEY_COLLISIONS = """
SELECT kind, artist, name, name || artist AS joined_key, count(*) OVER (PARTITION BY kind, joined_key) AS pairs,
       to_json([name, artist])::VARCHAR AS safe_key
FROM (
    SELECT 'track' AS kind, artist, name FROM staging_tracks_daily
    UNION SELECT 'album', artist, name FROM staging_albums_daily)
WHERE name IS NOT NULL QUALIFY pairs > 1
"""

ORPHAN_CHILDREN = f"""
WITH {sql.NON_NULL_ARTISTS}, {sql.NON_NULL_TRACKS}, {sql.NON_NULL_ALBUMS},
children AS (SELECT 'track' AS kind, * FROM whole_tracks UNION ALL BY NAME SELECT 'album' AS kind, * FROM whole_albums)
SELECT kind, stats_date, artist, name, max(playcount) AS playcount, known_from
FROM children
ANTI JOIN prior_dim_artists ON artist = artist_name
LEFT JOIN (SELECT name AS artist, min(stats_date) AS known_from FROM whole_artists GROUP BY ALL) USING (artist)
WHERE known_from IS NULL OR known_from > stats_date GROUP BY ALL
"""

FEED_COMPLETENESS = f"""
WITH {sql.NON_NULL_ARTISTS}, {sql.NON_NULL_TRACKS}, {sql.NON_NULL_ALBUMS},
days AS (
    SELECT stats_date FROM staging_artists_daily
    UNION SELECT stats_date FROM staging_tracks_daily
    UNION SELECT stats_date FROM staging_albums_daily),
expected AS (
    SELECT tag, unnest((SELECT list(stats_date) FROM days)) AS stats_date
    FROM (SELECT DISTINCT tag FROM staging_artists_daily))
SELECT stats_date, tag, count(DISTINCT name) AS artists,
       greatest(max(rank), 0) - count(DISTINCT rank) FILTER (rank >= 1) AS missing_ranks,
       count(DISTINCT name) FILTER (has_tracks IS NULL) AS without_tracks,
       count(DISTINCT name) FILTER (has_albums IS NULL) AS without_albums,
       artists > 0 AND missing_ranks + without_tracks + without_albums = 0 AS complete
FROM expected
LEFT JOIN whole_artists USING (stats_date, tag)
LEFT JOIN (SELECT DISTINCT stats_date, artist AS name, true AS has_tracks FROM whole_tracks) USING (stats_date, name)
LEFT JOIN (SELECT DISTINCT stats_date, artist AS name, true AS has_albums FROM whole_albums) USING (stats_date, name)
GROUP BY stats_date, tag
"""
