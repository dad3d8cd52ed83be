"""Reference SQL for :mod:`chartledger.queries.storage_steps`."""

from chartledger.queries import inputs_sql as sql
from chartledger.queries import loads_sql as loads
from chartledger.queries.exchange_sql import CSV_SNAPSHOT_EXPORT, STAGING_BACKUP_RESTORE

_NEXT_RUN = (
    f"{loads.STAGED}, {loads.first_day_cte('staged_artists')}, {loads.ONE_DAY_LOAD}"
)
_ON_LATEST_DAY = "stats_date = (SELECT max(stats_date) FROM staging_{}_daily)"

PARQUET_SINK = "FROM staging_artists_daily"

PARQUET_SCAN = f"FROM staging_albums_daily WHERE {_ON_LATEST_DAY.format('albums')}"

WAREHOUSE_APPEND = f"WITH {sql.DEDUPED_ALBUMS} SELECT name, playcount, stats_date, artist FROM kept_albums"

WAREHOUSE_SCAN = """
SELECT artist_id, count(DISTINCT track_id) AS tracks, count(*) AS versions
FROM prior_dim_tracks WHERE artist_id IN (SELECT artist_id FROM prior_dim_artists) GROUP BY artist_id
"""

ENSURE_TABLE = f"SELECT {loads.DATES_AS_TEXT} FROM prior_dim_albums"

CSV_SINK = f"""
SELECT tag, stats_date AS file_date,
       concat_ws(',', row_index, if(regexp_matches(name, '[,"\\r\\n]'), '"' || replace(name, '"', '""') || '"', name),
                 listeners, playcount, rank, stats_date) AS line
FROM ({CSV_SNAPSHOT_EXPORT}) WHERE {_ON_LATEST_DAY.format("artists")}
"""

TABLE_TRANSFORM = f"""
SELECT * EXCLUDE (feed) FROM ({STAGING_BACKUP_RESTORE}) WHERE feed = 'tracks' AND {_ON_LATEST_DAY.format("tracks")}
"""

SCD2_INITIAL_LOAD = f"WITH {loads.EMPTY_STORED}, {_NEXT_RUN} SELECT {loads.DATES_AS_TEXT} FROM dim_artists"
DIM_TRACKS = (
    f"WITH {loads.STORED}, {_NEXT_RUN} SELECT {loads.DATES_AS_TEXT} FROM dim_tracks"
)
DIM_ALBUMS = (
    f"WITH {loads.STORED}, {_NEXT_RUN} SELECT {loads.DATES_AS_TEXT} FROM dim_albums"
)

FACT_TRACKS = f"FROM ({loads.FACT_TRACKS_LOAD}) WHERE {_ON_LATEST_DAY.format('tracks')}"
FACT_ALBUMS = f"FROM ({loads.FACT_ALBUMS_LOAD}) WHERE {_ON_LATEST_DAY.format('albums')}"
