"""Reference SQL for the queries in :mod:`chartledger.queries.loads`.

A single-day load is expressed as CTEs that join ``run_day``, ``stored_<kind>s`` and ``staged_<kind>s``.
Surrogate keys are assigned in date and key order, so the SQL can reproduce them too.
"""

from chartledger.queries import inputs_sql as sql
from chartledger.queries.staging_sql import STAGED_ALBUMS, STAGED_ARTISTS, STAGED_TRACKS

_KINDS = ("artist", "track", "album")
_RUN_DATE = "(SELECT day FROM run_day)"

STORED = ", ".join(f"stored_{kind}s AS (FROM prior_dim_{kind}s)" for kind in _KINDS)
EMPTY_STORED = ", ".join(
    f"stored_{kind}s AS (FROM prior_dim_{kind}s LIMIT 0)" for kind in _KINDS
)
STAGED = ", ".join(f"staged_{kind}s AS (FROM staging_{kind}s_daily)" for kind in _KINDS)

_PLAYS = """coalesce(s.playcount, p.playcount) AS playcount,
           coalesce(s.playcount - coalesce(p.playcount, 0), 0) AS new_plays"""
_RANK_AND_LISTENERS = """least(s.rank, p.max_rank) AS max_rank, s.rank AS current_rank,
           coalesce(s.listeners, p.listeners) AS listeners,
           coalesce(s.listeners - coalesce(p.listeners, 0), 0) AS new_listeners"""
_APPEARANCES = "coalesce(p.consecutive_times_in_top_50, 0) + (s.rank IS NOT NULL)::INT AS consecutive_times_in_top_50"


def first_day_cte(table: str) -> str:
    return f"run_day AS (SELECT min(stats_date) AS day FROM {table})"


def _merge(
    kind: str,
    snapshot: str,
    key: str,
    id_key: str,
    preference: str,
    was_listed: str,
    values: str,
) -> str:
    return f"""
today_{kind}s AS (
    SELECT * FROM ({snapshot}) WHERE COLUMNS(*) IS NOT NULL AND stats_date = {_RUN_DATE}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {preference}) = 1),
open_{kind}s AS (
    SELECT * FROM stored_{kind}s WHERE last_known = 'Yes' AND {kind}_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY id DESC) = 1),
{kind}_ids AS (
    SELECT {id_key}, min({kind}_id) AS entity_id FROM stored_{kind}s GROUP BY ALL
    UNION ALL
    SELECT {id_key}, (SELECT coalesce(max({kind}_id), -1) FROM stored_{kind}s) + row_number() OVER (ORDER BY {id_key})
    FROM (SELECT DISTINCT {id_key} FROM today_{kind}s ANTI JOIN stored_{kind}s USING ({id_key}))),
changed_{kind}s AS (
    SELECT {key}, {values},
           CASE WHEN s.stats_date IS NULL THEN 'leaving' WHEN p.id IS NULL THEN 'new'
                WHEN {was_listed} THEN 'repeated' ELSE 'returning' END AS change
    FROM today_{kind}s s FULL JOIN open_{kind}s p USING ({key}) WHERE s.stats_date IS NOT NULL OR {was_listed}),
gained_{kind}s AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_{kind}s) + row_number() OVER (ORDER BY {key}) AS id,
           entity_id AS {kind}_id, * EXCLUDE (entity_id, change),
           {_RUN_DATE} AS effective_date, DATE '9999-12-31' AS expiration_date, 'Yes' AS last_known
    FROM changed_{kind}s JOIN {kind}_ids USING ({id_key})),
closed_{kind}s AS (
    SELECT * REPLACE ({_RUN_DATE} AS expiration_date, 'No' AS last_known)
    FROM stored_{kind}s s SEMI JOIN gained_{kind}s USING ({key}) WHERE s.last_known = 'Yes'),
dim_{kind}s AS (
    FROM stored_{kind}s ANTI JOIN closed_{kind}s USING (id)
    UNION ALL BY NAME FROM closed_{kind}s
    UNION ALL BY NAME FROM gained_{kind}s)"""


def _select_with_parent_id(kind: str) -> str:
    return f"SELECT * RENAME (name AS {kind}_name) FROM staged_{kind}s JOIN parents USING (artist)"


def _facts(kind: str, columns: str, dedup_order: str, condition: str) -> str:
    return f"""
fact_{kind}s AS (
    SELECT stats_date, {kind}_id, artist_id, {columns}
    FROM ({_select_with_parent_id(kind)} WHERE COLUMNS(*) IS NOT NULL AND {condition})
    JOIN (SELECT artist_id, {kind}_name, min({kind}_id) AS {kind}_id FROM dim_{kind}s GROUP BY ALL)
        USING (artist_id, {kind}_name)
    QUALIFY row_number() OVER (PARTITION BY stats_date, artist_id, {kind}_id ORDER BY {dedup_order}) = 1)"""


def _track_and_album_fact_ctes(condition: str) -> str:
    track_cte = _facts(
        "track", "playcount, listeners, rank", sql.DEDUP_ORDER, condition
    )
    return f"{track_cte}, {_facts('album', 'playcount', 'playcount DESC', condition)}"


def _parent_ids_cte(artist_table: str) -> str:
    return f"parents AS (SELECT artist_name AS artist, min(artist_id) AS artist_id FROM {artist_table} GROUP BY ALL)"


_MERGE_ARTISTS = _merge(
    "artist",
    snapshot="SELECT * RENAME (name AS artist_name, tag AS artist_tag) FROM staged_artists",
    key="artist_name, artist_tag",
    id_key="artist_name",
    preference=sql.DEDUP_ORDER,
    was_listed="p.current_rank IS NOT NULL",
    values=f"{_RANK_AND_LISTENERS}, {_PLAYS}, {_APPEARANCES}",
)
_MERGE_TRACKS = _merge(
    "track",
    snapshot=_select_with_parent_id("track"),
    key="artist_id, track_name",
    id_key="artist_id, track_name",
    preference=sql.DEDUP_ORDER,
    was_listed="p.current_rank IS NOT NULL",
    values=f"{_RANK_AND_LISTENERS}, {_PLAYS}",
)
_MERGE_ALBUMS = _merge(
    "album",
    snapshot=_select_with_parent_id("album"),
    key="artist_id, album_name",
    id_key="artist_id, album_name",
    preference="playcount DESC",
    was_listed="p.is_active",
    values=f"{_PLAYS}, s.stats_date IS NOT NULL AS is_active",
)

STORED_PARENTS = f"{STORED}, {STAGED}, {_parent_ids_cte('stored_artists')}"
ARTIST_MERGE = (
    f"{STORED}, {STAGED}, {first_day_cte('staged_artists')}, {_MERGE_ARTISTS}"
)
TRACK_MERGE = f"{STORED_PARENTS}, {first_day_cte('staged_tracks')}, {_MERGE_TRACKS}"
ALBUM_MERGE = f"{STORED_PARENTS}, {first_day_cte('staged_albums')}, {_MERGE_ALBUMS}"

ONE_DAY_LOAD = f"""{_MERGE_ARTISTS}, {_parent_ids_cte("dim_artists")}, {_MERGE_TRACKS}, {_MERGE_ALBUMS},
{_track_and_album_fact_ctes(f"stats_date = {_RUN_DATE}")},
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM dim_artists GROUP BY ALL),
gained AS (
    SELECT 'artist' AS kind, artist_tag AS item, artist_id AS entity_id, * FROM gained_artists
    UNION ALL BY NAME
    SELECT 'track' AS kind, track_name AS item, track_id AS entity_id, g.*, artist_name,
           if(current_rank IS NULL, NULL, f.playcount) AS fact_playcount
    FROM gained_tracks g LEFT JOIN names USING (artist_id) LEFT JOIN fact_tracks f USING (artist_id, track_id)
    UNION ALL BY NAME
    SELECT 'album' AS kind, album_name AS item, album_id AS entity_id, g.*, artist_name,
           if(is_active, f.playcount, NULL) AS fact_playcount
    FROM gained_albums g LEFT JOIN names USING (artist_id) LEFT JOIN fact_albums f USING (artist_id, album_id))"""

DATES_AS_TEXT = "* REPLACE (effective_date::VARCHAR AS effective_date, expiration_date::VARCHAR AS expiration_date)"

DIM_ARTISTS_MERGE = f"WITH {ARTIST_MERGE} SELECT {DATES_AS_TEXT} FROM dim_artists"
DIM_TRACKS_MERGE = f"WITH {TRACK_MERGE} SELECT {DATES_AS_TEXT} FROM dim_tracks"
DIM_ALBUMS_MERGE = f"WITH {ALBUM_MERGE} SELECT {DATES_AS_TEXT} FROM dim_albums"

DAILY_LOAD = f"""
WITH {sql.CHART}, {STAGED_ARTISTS}, {STAGED_TRACKS}, {STAGED_ALBUMS}, {STORED}, {first_day_cte("api_responses")},
{ONE_DAY_LOAD}
SELECT kind, artist_name, item, current_rank, max_rank, playcount, new_plays, fact_playcount FROM gained
"""

WAREHOUSE_FIRST_LOAD = f"""
WITH {EMPTY_STORED}, {STAGED}, {first_day_cte("staged_artists")}, {ONE_DAY_LOAD}
SELECT kind, artist_name, item, id, entity_id, artist_id, current_rank, max_rank, new_listeners, playcount, new_plays,
       {sql.validity_columns_expr("NULL")}
FROM gained
"""

LOAD_RESTART_AFTER_STOP = f"""
WITH {STORED}, {STAGED}, {first_day_cte("staged_artists")}, {ONE_DAY_LOAD},
everything (table_name, day, last_known, playcount, new_plays) AS (
    SELECT 'dim_artists', effective_date, last_known, playcount, coalesce(new_plays, 0) FROM dim_artists
    UNION ALL SELECT 'dim_tracks', effective_date, last_known, playcount, coalesce(new_plays, 0) FROM dim_tracks
    UNION ALL SELECT 'dim_albums', effective_date, last_known, playcount, coalesce(new_plays, 0) FROM dim_albums
    UNION ALL SELECT 'fact_tracks', stats_date, NULL, playcount, NULL FROM fact_tracks
    UNION ALL SELECT 'fact_albums', stats_date, NULL, playcount, NULL FROM fact_albums)
SELECT table_name, day, count(*) AS row_count, sum((last_known = 'Yes')::INT)::BIGINT AS current_rows,
       sum(coalesce(playcount, 0))::BIGINT AS playcount, sum(new_plays)::BIGINT AS new_plays
FROM everything GROUP BY ALL
"""

_STORED_FACTS = f"""{STORED_PARENTS}, dim_tracks AS (FROM stored_tracks), dim_albums AS (FROM stored_albums),
{_track_and_album_fact_ctes("true")}"""

FACT_TRACKS_LOAD = f"WITH {_STORED_FACTS} FROM fact_tracks"
FACT_ALBUMS_LOAD = f"WITH {_STORED_FACTS} FROM fact_albums"

FACT_ARTIST_RANKS = f"""
WITH {sql.NON_NULL_ARTISTS}, {_parent_ids_cte("prior_dim_artists")}
SELECT stats_date, tag, artist_id, rank, listeners, playcount FROM whole_artists JOIN parents ON name = artist
QUALIFY row_number() OVER (PARTITION BY stats_date, tag, artist_id ORDER BY {sql.DEDUP_ORDER}) = 1
"""

FACTS_FROM_VERSIONS = """
SELECT stats_date, track_id, artist_id, playcount, listeners, current_rank AS rank
FROM prior_dim_tracks
JOIN (SELECT DISTINCT effective_date AS stats_date FROM prior_dim_tracks)
    ON effective_date <= stats_date AND stats_date < expiration_date
QUALIFY row_number() OVER (PARTITION BY stats_date, track_id ORDER BY id DESC) = 1 AND current_rank IS NOT NULL
"""

_ARTIST_FIRST_SEEN = """arrivals AS (
    SELECT name AS artist, min(stats_date) AS known_from, row_number() OVER (ORDER BY known_from, name) - 1 AS artist_id
    FROM whole_artists GROUP BY name)"""


def _version_history_ctes(
    source: str, key: str, extra_columns: str, exit_overrides: str
) -> str:
    """Build the ``versions`` CTE: one version per source row, plus an exit version if the next run lacks the key."""
    return f"""
seen AS (
    SELECT *, min(stats_date) OVER w AS first_seen, playcount - coalesce(lag(playcount) OVER w, 0) AS new_plays, {extra_columns}
    FROM {source} JOIN runs USING (stats_date) WHERE known_from <= stats_date
    WINDOW w AS (PARTITION BY {key} ORDER BY stats_date)),
versions AS (
    SELECT *, stats_date AS effective_date FROM seen
    UNION ALL
    SELECT * REPLACE (0 AS new_plays, {exit_overrides}), next_run
    FROM seen ANTI JOIN (SELECT {key}, stats_date AS next_run FROM seen) USING ({key}, next_run)
    WHERE next_run IS NOT NULL)"""


_RANKED = "min(rank) OVER w AS max_rank, listeners - coalesce(lag(listeners) OVER w, 0) AS new_listeners"
_UNRANKED = "NULL AS rank, 0 AS new_listeners"
_NEXT_EFFECTIVE_DATE = (
    "lead(effective_date) OVER (PARTITION BY {} ORDER BY effective_date)"
)
_ARTIST_HISTORY = _version_history_ctes(
    "kept_artists JOIN arrivals ON name = artist",
    "name, tag",
    f"{_RANKED}, count(*) OVER w AS times",
    _UNRANKED,
)

DIM_ARTISTS_REBUILD = f"""
WITH {sql.DEDUPED_ARTISTS}, {_ARTIST_FIRST_SEEN}, {sql.runs("staging_artists_daily")}, {_ARTIST_HISTORY}
SELECT row_number() OVER (ORDER BY effective_date, name, tag) AS id, artist_id, name AS artist_name, tag AS artist_tag,
       max_rank, rank AS current_rank, listeners, new_listeners, playcount, new_plays,
       times AS consecutive_times_in_top_50, {sql.validity_columns_expr(_NEXT_EFFECTIVE_DATE.format("name, tag"))}
FROM versions
"""

DIM_TRACKS_REBUILD = f"""
WITH {sql.NON_NULL_ARTISTS}, {sql.DEDUPED_TRACKS}, {_ARTIST_FIRST_SEEN}, {sql.runs("staging_tracks_daily")},
{_version_history_ctes("kept_tracks JOIN arrivals USING (artist)", "artist, name", _RANKED, _UNRANKED)}
SELECT row_number() OVER (ORDER BY effective_date, artist_id, name) AS id,
       dense_rank() OVER (ORDER BY first_seen, artist_id, name) - 1 AS track_id,
       artist_id, artist AS artist_name, name AS track_name, max_rank, rank AS current_rank,
       listeners, new_listeners, playcount, new_plays, {sql.validity_columns_expr(_NEXT_EFFECTIVE_DATE.format("artist, name"))}
FROM versions
"""

DIM_ALBUMS_REBUILD = f"""
WITH {sql.NON_NULL_ARTISTS}, {sql.DEDUPED_ALBUMS}, {_ARTIST_FIRST_SEEN}, {sql.runs("staging_albums_daily")},
{_version_history_ctes("kept_albums JOIN arrivals USING (artist)", "artist, name", "true AS is_active", "false AS is_active")}
SELECT row_number() OVER (ORDER BY effective_date, artist_id, name) AS id,
       dense_rank() OVER (ORDER BY first_seen, artist_id, name) - 1 AS album_id,
       artist_id, artist AS artist_name, name AS album_name, playcount, new_plays, is_active,
       {sql.validity_columns_expr(_NEXT_EFFECTIVE_DATE.format("artist, name"))}
FROM versions
"""

DIM_TAGS_HISTORY = f"""
WITH {sql.DEDUPED_ARTISTS}, {sql.DEDUPED_TRACKS},
charts AS (
    SELECT tag, stats_date AS effective_date, min(stats_date) OVER (PARTITION BY tag) AS first_seen,
           count(*) AS artists, sum(playcount)::BIGINT AS total_plays, avg(listeners) AS mean_listeners,
           first(name ORDER BY rank, name) AS top_artist
    FROM kept_artists GROUP BY tag, stats_date),
hits AS (
    SELECT tag, t.stats_date AS effective_date, t.name AS top_track, artist AS top_track_artist
    FROM kept_artists a JOIN kept_tracks t ON t.stats_date = a.stats_date AND t.artist = a.name
    QUALIFY row_number() OVER (PARTITION BY tag, t.stats_date ORDER BY t.playcount DESC, artist, t.name) = 1)
SELECT dense_rank() OVER (ORDER BY first_seen, tag) - 1 AS tag_id, tag, artists, total_plays, mean_listeners,
       top_artist, top_track, top_track_artist, {sql.validity_columns_expr(_NEXT_EFFECTIVE_DATE.format("tag"))}
FROM charts LEFT JOIN hits USING (tag, effective_date)
"""
