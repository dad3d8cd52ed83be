"""DuckDB reference SQL for :mod:`chartledger.queries.exchange`."""

from chartledger.model import FEEDS
from chartledger.queries import inputs_sql as sql

_VALID_LINES = r"""lines AS (
    SELECT tag, file_date, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM snapshot_files),
records AS (
    SELECT tag, file_date, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           [if(x[1] = '"', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS f
    FROM lines),
good_lines AS (
    SELECT tag, file_date, f[2] AS name, try_cast(f[3] AS BIGINT) AS listeners, try_cast(f[4] AS BIGINT) AS playcount,
           try_cast(f[5] AS INT) AS rank, try_cast(f[6] AS DATE) AS stats_date
    FROM records
    WHERE len(f) = 6 AND array_to_string(raw, ',') = line AND name != '' AND stats_date::VARCHAR = f[6]
        AND regexp_full_match(array_to_string(f[3:5], ' '), '[0-9]{1,18} [0-9]{1,18} [0-9]{1,9}'))"""

CSV_SNAPSHOT_EXPORT = f"""
WITH {sql.DEDUPED_ARTISTS}
SELECT tag, stats_date, (row_number() OVER (PARTITION BY tag, stats_date ORDER BY rank, name) - 1)::INT AS row_index,
       name, listeners, playcount, rank
FROM kept_artists
"""

CSV_SNAPSHOT_IMPORT = f"WITH {_VALID_LINES} FROM good_lines"

CSV_SNAPSHOT_DIFF = f"""
WITH {_VALID_LINES},
holders AS (
    SELECT * FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY tag, file_date, rank ORDER BY playcount DESC, listeners DESC, name) = 1),
steps AS (
    SELECT tag, file_date, lag(file_date) OVER (PARTITION BY tag ORDER BY file_date) AS previous_date
    FROM snapshot_files QUALIFY previous_date IS NOT NULL),
places AS (
    SELECT DISTINCT s.*, rank
    FROM steps s JOIN holders h ON h.tag = s.tag AND h.file_date IN (s.file_date, s.previous_date))
SELECT p.tag, p.file_date, p.rank, previous_date, later.name, earlier.name AS previous_name,
       later.playcount - earlier.playcount AS playcount_change, later.listeners - earlier.listeners AS listeners_change,
       coalesce(later.name = earlier.name, false) AS same_artist
FROM places p
LEFT JOIN holders later ON (later.tag, later.file_date, later.rank) = (p.tag, p.file_date, p.rank)
LEFT JOIN holders earlier ON (earlier.tag, earlier.file_date, earlier.rank) = (p.tag, p.previous_date, p.rank)
"""

SQL_WAREHOUSE_APPEND = "SELECT name, tag, listeners, playcount, rank, stats_date FROM staging_artists_daily"

CUSTOM_TABLE_LOAD = f"""
WITH {sql.DEDUPED_ALBUMS}
SELECT stats_date, artist, count(*) AS albums, sum(playcount)::BIGINT AS playcount FROM kept_albums GROUP BY ALL
"""

STAGING_BACKUP_RESTORE = " UNION ALL ".join(f"""
SELECT '{feed.kind}s' AS feed, stats_date, count(*) AS row_count, count(DISTINCT staged) AS distinct_rows,
       count(*) FILTER (name IS NULL OR {" + ".join(feed.counters)} IS NULL) AS rows_with_null,
       coalesce(sum(playcount), 0)::BIGINT AS playcount
FROM {feed.staging_table} staged GROUP BY stats_date""" for feed in FEEDS)
