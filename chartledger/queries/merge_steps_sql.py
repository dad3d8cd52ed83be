"""Reference SQL for the queries in :mod:`chartledger.queries.merge_steps`."""

from chartledger.queries import inputs_sql as sql
from chartledger.queries.dimensions_sql import ARTIST_HISTORY_LOOKUP
from chartledger.queries.loads_sql import (
    ALBUM_MERGE,
    ARTIST_MERGE,
    DATES_AS_TEXT,
    STORED_PARENTS,
    TRACK_MERGE,
)

_ALBUM_IDS = """album_keys AS (
    SELECT artist_id, album_name, min(album_id) AS album_id
    FROM prior_dim_albums WHERE album_name IS NOT NULL GROUP BY ALL)"""

_BACKLOG = f"""
WITH {ARTIST_MERGE}, {sql.DEDUPED_ARTISTS},
backlog AS (
    SELECT stats_date, name AS artist_name, tag AS artist_tag, rank, least(min(rank) OVER w, p.max_rank) AS max_rank,
           k.playcount - coalesce(lag(k.playcount) OVER w, p.playcount, 0) AS new_plays,
           k.listeners - coalesce(lag(k.listeners) OVER w, p.listeners, 0) AS new_listeners,
           count(*) OVER w + coalesce(p.consecutive_times_in_top_50, 0) AS consecutive_times_in_top_50
    FROM kept_artists k LEFT JOIN open_artists p ON p.artist_name = name AND p.artist_tag = tag
    WINDOW w AS (PARTITION BY name, tag ORDER BY stats_date))
SELECT stats_date, artist_name, artist_tag"""

FILTER_SNAPSHOT_DATE = "FROM staging_tracks_daily WHERE stats_date = (SELECT min(stats_date) FROM staging_tracks_daily)"

FILTER_CURRENT = (
    f"SELECT {DATES_AS_TEXT} FROM prior_dim_artists WHERE last_known = 'Yes'"
)

FILTER_BY_KEY = f"""
SELECT {DATES_AS_TEXT}
FROM prior_dim_artists SEMI JOIN (FROM ({ARTIST_HISTORY_LOOKUP}) WHERE kind = 'artist') USING (id)
"""

DEDUP_ROWS = f"WITH {sql.DEDUPED_ALBUMS} FROM kept_albums"

RENAME_COLUMNS = f"""
WITH {sql.DEDUPED_ARTISTS}
SELECT stats_date AS effective_date, name AS artist_name, tag AS artist_tag, rank AS current_rank, playcount, listeners
FROM kept_artists
"""

COMPOSITE_KEY = """
SELECT DISTINCT artist, name, to_json([artist, name])::VARCHAR AS key FROM staging_albums_daily WHERE name IS NOT NULL
"""

TOP_N_PER_GROUP = f"""
WITH {sql.DEDUPED_ARTISTS}
SELECT stats_date, name, tag, rank, playcount, listeners,
       row_number() OVER (PARTITION BY tag, stats_date ORDER BY rank, name)::INT AS position
FROM kept_artists QUALIFY position <= 50
"""

SNAPSHOT_DIFF = f"""
WITH {sql.DEDUPED_ARTISTS}, {sql.runs("staging_artists_daily")}
SELECT b.stats_date, b.name, b.tag, a.stats_date AS previous_date, b.playcount - a.playcount AS playcount_change,
       b.listeners - a.listeners AS listeners_change, a.rank - b.rank AS rank_change
FROM kept_artists a
JOIN runs USING (stats_date)
JOIN kept_artists b ON a.name = b.name AND a.tag = b.tag AND next_run = b.stats_date
"""

MAX_SURROGATE_ID = """
SELECT coalesce(max(id), 0) AS last_id, coalesce(max(track_id), -1) AS last_entity_id FROM prior_dim_tracks
"""

DISTINCT_KEY_MAP = "SELECT artist_id, track_name, min(track_id) AS track_id FROM prior_dim_tracks GROUP BY ALL"

INITIAL_IDS = f"""
WITH {sql.NON_NULL_ARTISTS}
SELECT name AS artist_name, row_number() OVER (ORDER BY min(stats_date), name) - 1 AS artist_id,
       min(stats_date) AS known_from
FROM whole_artists GROUP BY name
"""

INCREMENTAL_IDS = f"""
WITH {sql.NON_NULL_ARTISTS}, {STORED_PARENTS}
SELECT artist AS artist_name, artist_id, NULL::DATE AS known_from FROM parents WHERE artist IS NOT NULL
UNION ALL
SELECT name,
       (SELECT coalesce(max(artist_id), -1) FROM stored_artists) + row_number() OVER (ORDER BY min(stats_date), name),
       min(stats_date)
FROM whole_artists ANTI JOIN parents ON artist = name GROUP BY name
"""

PARENT_ID_LOOKUP = f"""
WITH {STORED_PARENTS}
SELECT artist, name, playcount, stats_date, artist_id FROM staged_albums JOIN parents USING (artist)
"""

PARENT_NAME_LOOKUP = f"""
WITH {_ALBUM_IDS}
SELECT album_keys.*, min(artist_name) AS artist_name
FROM album_keys JOIN prior_dim_artists USING (artist_id) GROUP BY ALL
"""

FACT_KEY_LOOKUP = f"""
WITH {STORED_PARENTS}, {_ALBUM_IDS}
SELECT artist, name, playcount, stats_date, artist_id, album_id
FROM staged_albums
LEFT JOIN (SELECT *, album_name AS name FROM parents JOIN album_keys USING (artist_id)) USING (artist, name)
"""

DROP_COLUMNS = f"""
SELECT stats_date, album_id, artist_id, max(playcount) AS playcount
FROM ({FACT_KEY_LOOKUP}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

ANTI_JOIN_NEW = f"""
WITH {TRACK_MERGE}
SELECT artist_id, track_name, rank, playcount, listeners
FROM today_tracks ANTI JOIN open_tracks USING (artist_id, track_name)
"""

INNER_JOIN_REPEATED = f"""
WITH {TRACK_MERGE}
SELECT artist_id, track_name, if(current_rank IS NULL, 'returning', 'repeated') AS change, s.playcount,
       coalesce(p.playcount, 0) AS old_playcount
FROM today_tracks s JOIN open_tracks p USING (artist_id, track_name)
"""

ANTI_JOIN_LEAVING = f"""
WITH {TRACK_MERGE}
SELECT artist_id, track_name, track_id, effective_date AS leaves_on FROM gained_tracks WHERE current_rank IS NULL
"""

FILTER_NULL_LOGIC = f"""
WITH {ALBUM_MERGE}
SELECT artist_id, album_name FROM today_albums ANTI JOIN stored_albums USING (artist_id, album_name)
"""

SEMI_JOIN_EXPIRING = (
    f"WITH {TRACK_MERGE} SELECT id, track_id, artist_id, track_name FROM closed_tracks"
)

SCD2_NEW = f"WITH {ARTIST_MERGE} FROM changed_artists WHERE change = 'new'"
SCD2_REPEATED = f"WITH {ARTIST_MERGE} FROM changed_artists WHERE change IN ('repeated', 'returning')"
SCD2_LEAVING = f"WITH {ARTIST_MERGE} FROM changed_artists WHERE change = 'leaving'"
SCD2_EXPIRE = f"WITH {ARTIST_MERGE} SELECT {DATES_AS_TEXT} FROM dim_artists SEMI JOIN stored_artists USING (id)"

UNION_CHANGES = f"WITH {ALBUM_MERGE} FROM changed_albums"

STAMP_COLUMNS = f"WITH {TRACK_MERGE} SELECT artist_id, track_name, {sql.validity_columns_expr('NULL')} FROM gained_tracks"

VERSION_ROW_IDS = (
    f"WITH {ALBUM_MERGE} SELECT artist_id, album_name, id FROM gained_albums"
)

FILL_NULL = f"""
WITH {ALBUM_MERGE}
SELECT artist_id, album_name, coalesce(p.playcount, 0) AS baseline
FROM today_albums LEFT JOIN open_albums p USING (artist_id, album_name)
"""

COUNTER_DELTA = f"{_BACKLOG}, new_plays, new_listeners FROM backlog"
BEST_RANK = f"{_BACKLOG}, rank, max_rank FROM backlog"
APPEARANCE_COUNT = f"{_BACKLOG}, consecutive_times_in_top_50 FROM backlog"

DATE_STAMPS = f"""
WITH {sql.DEDUPED_ARTISTS}, {sql.runs("staging_artists_daily")}
SELECT name AS artist_name, tag AS artist_tag, {sql.validity_columns_expr("next_run")}
FROM (SELECT *, stats_date AS effective_date FROM kept_artists JOIN runs USING (stats_date))
"""
