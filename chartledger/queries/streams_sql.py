"""Reference SQL for the results of :mod:`chartledger.queries.streams` once all input has been processed."""

from chartledger.queries import inputs_sql as sql

STREAM_TRACK_FLATTEN = f"""
WITH {sql.DOCUMENTS}, {sql.TRACK_ELEMENTS}
SELECT response_id, position, stats_date, lookup_key, {sql.truncated_title_expr("name")} AS name,
       playcount::BIGINT AS playcount, listeners::BIGINT AS listeners, rank::INT AS rank
FROM track_elements WHERE {sql.USABLE_TRACK}
"""

STREAM_FETCH_HEALTH = f"""
WITH {sql.DOCUMENTS}
SELECT time_bucket(INTERVAL 5 MINUTES, fetched_at) AS window_start, method, count(*) AS responses,
       count(*) FILTER (body IS NULL) AS no_body,
       count(body) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS malformed,
       count(doc ->> '$.error') AS service_errors, (no_body + malformed + service_errors) / responses AS failure_rate
FROM documents GROUP BY window_start, method
"""

STREAM_OVERDUE_LOOKUPS = f"""
WITH {sql.DOCUMENTS}, {sql.CHART_ELEMENTS}, {sql.ARTIST_RESPONSES}
SELECT response_id, position AS rank, stats_date, lookup_key AS tag, name
FROM chart_elements e
ANTI JOIN answers a ON a.stats_date = e.stats_date AND a.lookup_key = {sql.lookup_key_expr("e.name")}
    AND a.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 7 MINUTES
WHERE name IS NOT NULL
"""

STREAM_TRACK_STATE = f"""
WITH {sql.DEDUPED_TRACKS}
SELECT artist, name, min(stats_date) AS first_seen, max(stats_date) AS last_seen, count(*) AS days_seen,
       min(rank) AS max_rank, arg_max(rank, stats_date) AS rank, arg_max(playcount, stats_date) AS playcount,
       arg_max(listeners, stats_date) AS listeners
FROM kept_tracks GROUP BY artist, name
"""

STREAM_STAGING_DEDUP = (
    "SELECT DISTINCT name, playcount, stats_date, artist FROM staging_albums_daily"
)
