"""DuckDB reference SQL for :mod:`chartledger.queries.dimensions`."""

from chartledger.queries import inputs_sql as sql

_VERSIONS = """versions AS (
    SELECT 'artist' AS kind, artist_id AS entity_id, artist_name AS owner, artist_tag AS item, * FROM prior_dim_artists
    UNION ALL BY NAME
    SELECT 'track' AS kind, track_id AS entity_id, artist_id::VARCHAR AS owner, track_name AS item, *
    FROM prior_dim_tracks
    UNION ALL BY NAME
    SELECT 'album' AS kind, album_id AS entity_id, artist_id::VARCHAR AS owner, album_name AS item, *
    FROM prior_dim_albums)"""

_SPELLINGS = """spellings AS (
    SELECT DISTINCT artist_id, artist_name FROM prior_dim_artists WHERE artist_name IS NOT NULL)"""

ARTIST_HISTORY_LOOKUP = f"""
WITH {_VERSIONS},
chosen AS (
    SELECT artist_name FROM prior_dim_artists WHERE artist_name IS NOT NULL
    GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1)
SELECT kind, id, artist_id, item, current_rank, playcount, new_plays, effective_date::VARCHAR AS effective_date,
       expiration_date::VARCHAR AS expiration_date, last_known
FROM versions
WHERE if(kind = 'artist', artist_name = (FROM chosen),
         artist_id IN (SELECT artist_id FROM prior_dim_artists SEMI JOIN chosen USING (artist_name)))
"""

CHART_AS_OF = """
SELECT artist_tag, artist_name, id, artist_id, current_rank, max_rank, listeners, playcount, effective_date
FROM prior_dim_artists
WHERE artist_name IS NOT NULL AND effective_date <= DATE '2025-02-20' AND expiration_date > DATE '2025-02-20'
QUALIFY row_number() OVER (PARTITION BY artist_name, artist_tag ORDER BY id DESC) = 1 AND current_rank IS NOT NULL
"""

TRACK_VERSIONS_WITH_ARTIST_RANK = """
WITH ranked AS (
    SELECT t.id, a.artist_tag, a.current_rank, a.playcount
    FROM prior_dim_tracks t
    JOIN prior_dim_artists a
        ON a.artist_id = t.artist_id AND a.effective_date <= t.effective_date AND t.effective_date < a.expiration_date
    QUALIFY row_number() OVER (PARTITION BY t.id, a.artist_tag ORDER BY a.id DESC) = 1 AND a.current_rank IS NOT NULL),
best AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS tags FROM ranked
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY current_rank, artist_tag) = 1)
SELECT id, track_id, artist_id, effective_date, coalesce(tags, 0) AS ranked_tags, best.current_rank AS artist_rank,
       artist_tag, best.playcount AS artist_playcount
FROM prior_dim_tracks LEFT JOIN best USING (id)
"""

NATURAL_KEY_MAP = f"""
WITH {_VERSIONS}, {_SPELLINGS}
SELECT *, count(*) OVER (PARTITION BY kind, artist_name, item_name) > 1 AS ambiguous
FROM (
    SELECT DISTINCT kind, s.artist_name, item AS item_name, artist_id, entity_id AS item_id
    FROM versions JOIN spellings s USING (artist_id) WHERE kind != 'artist' AND item IS NOT NULL)
"""

TRACK_ID_ASSIGNMENT = f"""
WITH {_SPELLINGS},
known AS (
    SELECT artist_name AS artist, track_name AS name, min(track_id) AS stored_id
    FROM prior_dim_tracks JOIN spellings USING (artist_id) GROUP BY ALL)
SELECT artist, name,
       coalesce(stored_id, (SELECT coalesce(max(track_id), -1) FROM prior_dim_tracks)
           + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_seen, artist, name)) AS track_id,
       first_seen, stored_id IS NULL AS is_new
FROM (SELECT artist, name, min(stats_date) AS first_seen FROM staging_tracks_daily GROUP BY ALL)
LEFT JOIN known USING (artist, name)
"""

DIMENSION_INTEGRITY_AUDIT = f"""
WITH {_VERSIONS},
verdicts AS (
    SELECT kind, id,
           expiration_date > lead(effective_date) OVER w AS overlap,
           expiration_date < lead(effective_date) OVER w AS gap,
           last_known = 'Yes' AND lead(id) OVER w IS NOT NULL AS stale_current,
           last_known != 'Yes' AND lead(id) OVER w IS NULL AS no_current,
           expiration_date <= effective_date AS empty_interval,
           coalesce(new_plays, 0) != coalesce(playcount, 0) - coalesce(lag(playcount) OVER w, 0) AS bad_delta,
           max_rank > lag(max_rank) OVER w AS best_rank_worse,
           entity_id > min(entity_id) OVER (PARTITION BY kind, owner, if(kind = 'artist', '', item)) AS second_id,
           artist_id NOT IN (SELECT artist_id FROM prior_dim_artists) AS no_parent
    FROM versions WHERE owner IS NOT NULL AND item IS NOT NULL
    WINDOW w AS (PARTITION BY kind, owner, item ORDER BY effective_date, id))
SELECT kind, id, rule FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (kind, id)) INTO NAME rule VALUE broken) WHERE broken
UNION ALL
SELECT kind, id, 'no_name' FROM versions WHERE owner IS NULL OR item IS NULL
"""

ALBUM_HISTORY_REPAIR = f"""
WITH daily AS (
    SELECT * FROM prior_dim_albums WHERE album_name IS NOT NULL AND playcount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id, album_name, effective_date ORDER BY id DESC) = 1),
kept AS (
    SELECT * FROM daily
    QUALIFY is_active OR lag(is_active, 1, true) OVER (PARTITION BY artist_id, album_name ORDER BY effective_date))
SELECT id, min(album_id) OVER (PARTITION BY artist_id, album_name) AS album_id, artist_id, album_name, playcount,
       playcount - lag(playcount, 1, 0) OVER w AS new_plays, {sql.validity_columns_expr("lead(effective_date) OVER w")}, is_active
FROM kept WINDOW w AS (PARTITION BY artist_id, album_name ORDER BY effective_date)
"""

DUPLICATE_ID_CONSOLIDATION = f"""
WITH {_VERSIONS},
artist_survivors AS (
    SELECT artist_id, min(smallest) AS survivor
    FROM (
        SELECT artist_id, if(artist_name IS NULL, artist_id, min(artist_id) OVER (PARTITION BY artist_name)) AS smallest
        FROM prior_dim_artists)
    GROUP BY ALL),
matched AS (
    SELECT kind, entity_id,
           CASE WHEN kind = 'artist' THEN survivor WHEN item IS NULL THEN entity_id
                ELSE min(entity_id) OVER (PARTITION BY kind, coalesce(survivor, artist_id), item) END AS smallest
    FROM versions LEFT JOIN artist_survivors USING (artist_id))
SELECT kind, entity_id AS old_id, min(smallest) AS new_id, count(*) AS versions
FROM matched GROUP BY ALL HAVING new_id != old_id
"""

TRACK_HISTORY_COMPACTION = """
WITH marked AS (
    SELECT *, (effective_date, artist_id, track_name, current_rank, listeners, playcount) IS DISTINCT FROM
              lag((expiration_date, artist_id, track_name, current_rank, listeners, playcount)) OVER w AS starts,
           row_number() OVER w AS place
    FROM prior_dim_tracks WINDOW w AS (PARTITION BY track_id ORDER BY effective_date, id)),
stretches AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY track_id ORDER BY place) AS stretch FROM marked)
SELECT arg_min(id, place) AS id, track_id, artist_id, track_name, min(max_rank) AS max_rank, current_rank, listeners,
       sum(coalesce(new_listeners, 0))::BIGINT AS new_listeners, playcount,
       sum(coalesce(new_plays, 0))::BIGINT AS new_plays, min(effective_date)::VARCHAR AS effective_date,
       arg_max(expiration_date, place)::VARCHAR AS expiration_date, arg_max(last_known, place) AS last_known,
       count(*) AS versions
FROM stretches GROUP BY track_id, stretch, artist_id, track_name, current_rank, listeners, playcount
"""
