"""Reference SQL for the queries in :mod:`chartledger.queries.tracks` that have exact results."""

from chartledger.queries import inputs_sql as sql

_ENTRIES = f"""{sql.DEDUPED_TRACKS}, {sql.runs("staging_tracks_daily")},
entries AS (FROM kept_tracks JOIN runs USING (stats_date))"""

TOP_TRACKS_PER_ARTIST = f"""
WITH {sql.DEDUPED_TRACKS}
SELECT stats_date, artist, (row_number() OVER w)::INT AS position, name, playcount, listeners, rank AS source_rank
FROM kept_tracks WINDOW w AS (PARTITION BY stats_date, artist ORDER BY playcount DESC, listeners DESC, name)
QUALIFY position <= 50
"""

TRACK_SNAPSHOT_DIFF = f"""
WITH {_ENTRIES}
SELECT b.stats_date, b.artist, b.name, a.stats_date AS previous_date, b.playcount - a.playcount AS playcount_change,
       b.listeners - a.listeners AS listeners_change, a.rank - b.rank AS rank_change
FROM entries a JOIN entries b ON a.artist = b.artist AND a.name = b.name AND a.next_run = b.stats_date
"""

TRACK_ROLLING_GAINS = f"""
WITH {sql.DEDUPED_TRACKS},
gains AS (
    SELECT *, coalesce(playcount - lag(playcount) OVER w, 0) AS new_plays,
           coalesce(listeners - lag(listeners) OVER w, 0) AS new_listeners
    FROM kept_tracks WINDOW w AS (PARTITION BY artist, name ORDER BY stats_date))
SELECT stats_date, artist, name, new_plays, (sum(new_plays) OVER w)::BIGINT AS plays_7d,
       (sum(new_listeners) OVER w)::BIGINT AS listeners_7d, count(*) OVER w AS days_seen_7d
FROM gains WINDOW w AS (PARTITION BY artist, name ORDER BY stats_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

TRENDING_TRACKS_PER_TAG = f"""
WITH {sql.DEDUPED_TRACKS}, {sql.NON_NULL_ARTISTS},
period AS (SELECT max(stats_date) - unnest(range(8))::INT AS stats_date FROM staging_tracks_daily),
gains AS (
    SELECT artist, name, arg_max(playcount, stats_date) - arg_min(playcount, stats_date) AS plays_gained
    FROM kept_tracks JOIN period USING (stats_date) GROUP BY ALL HAVING count(*) >= 2)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY plays_gained DESC, artist, name)::INT AS position,
       artist, name, plays_gained
FROM gains JOIN (SELECT DISTINCT tag, name AS artist FROM whole_artists JOIN period USING (stats_date)) USING (artist)
QUALIFY position <= 10
"""

CATALOGUE_CONCENTRATION = f"""
WITH {sql.DEDUPED_TRACKS},
ranked AS (
    SELECT *, sum(playcount) OVER (PARTITION BY stats_date, artist) AS total, sum(playcount) OVER w AS reached,
           row_number() OVER w AS place
    FROM kept_tracks WHERE playcount > 0 WINDOW w AS (PARTITION BY stats_date, artist ORDER BY playcount DESC, name))
SELECT stats_date, artist, count(*) AS tracks, total::BIGINT AS track_plays, max(playcount / total) AS top_share,
       sum((playcount / total) ** 2) AS concentration, min(place) FILTER (2 * reached >= total) AS tracks_for_half
FROM ranked GROUP BY stats_date, artist, total
"""

TRACK_TITLE_VARIANTS = f"""
WITH {sql.NON_NULL_TRACKS},
titles AS (
    SELECT artist, name, max(playcount) AS plays,
           translate(split_part(split_part(split_part(name, ' (', 1), ' [', 1), ' - ', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS stem
    FROM whole_tracks GROUP BY artist, name)
SELECT artist, trim(regexp_replace(stem, ' +', ' ', 'g'), ' ') AS song, count(*) AS variants,
       sum(plays)::BIGINT AS total_plays, first(name ORDER BY plays DESC, name) AS main_title
FROM titles WHERE song != '' GROUP BY ALL HAVING variants >= 2
"""

TRACK_RANK_TRANSITIONS = f"""
WITH {_ENTRIES},
banded AS (
    SELECT *, CASE WHEN rank <= 1 THEN 'top_1' WHEN rank <= 3 THEN 'top_3' WHEN rank <= 10 THEN 'top_10'
                   ELSE 'listed' END AS band
    FROM entries)
SELECT coalesce(a.band, 'absent') AS from_band, coalesce(b.band, 'absent') AS to_band, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_band) AS share
FROM (FROM banded WHERE next_run IS NOT NULL) a
FULL JOIN (FROM banded WHERE run > 1) b ON a.artist = b.artist AND a.name = b.name AND a.next_run = b.stats_date
GROUP BY from_band, to_band
"""

TRACK_GROWTH_TREND = f"""
WITH {sql.DEDUPED_TRACKS},
sums AS (
    SELECT artist, name, count(*) AS points, max(stats_date) AS last_date, max(x) AS last_x,
           sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM (SELECT *, (stats_date - DATE '1970-01-01')::HUGEINT AS x, playcount::HUGEINT AS y FROM kept_tracks)
    GROUP BY ALL HAVING points >= 3)
SELECT artist, name, points, last_date, (points * sxy - sx * sy) / (points * sxx - sx * sx) AS plays_per_day,
       (sy + plays_per_day * (points * (last_x + 7) - sx)) / points AS projected_playcount
FROM sums
"""

APPROX_HEAVY_HITTERS = """
SELECT field, value, count(*) AS estimated_rows, (SELECT count(*) FROM staging_tracks_daily) AS total_rows
FROM (UNPIVOT staging_tracks_daily ON artist, name INTO NAME field VALUE value)
GROUP BY field, value HAVING 200 * count(*) >= (SELECT count(*) FROM staging_tracks_daily)
"""
