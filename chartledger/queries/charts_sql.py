"""DuckDB reference SQL for :mod:`chartledger.queries.charts`."""

from chartledger.queries import inputs_sql as sql

_ENTRIES = f"""{sql.DEDUPED_ARTISTS}, {sql.runs("staging_artists_daily")},
entries AS (FROM kept_artists JOIN runs USING (stats_date))"""

_RUN_PAIRS = f"""{_ENTRIES},
run_pairs AS (
    FROM (SELECT stats_date, tag, name, rank FROM entries WHERE run > 1)
    FULL JOIN (SELECT next_run AS stats_date, tag, name, rank AS previous_rank, stats_date AS previous_date
               FROM entries WHERE next_run IS NOT NULL) USING (stats_date, tag, name))"""

CURRENT_CHART = f"""
WITH {sql.DEDUPED_ARTISTS}
SELECT tag, name, rank, listeners, playcount, min(rank) OVER w AS max_rank, min(stats_date) OVER w AS first_seen,
       count(*) OVER w AS days_on_chart, listeners - lag(listeners, 1, 0) OVER w AS new_listeners,
       playcount - lag(playcount, 1, 0) OVER w AS new_plays
FROM kept_artists WINDOW w AS (PARTITION BY tag, name ORDER BY stats_date)
QUALIFY stats_date = (SELECT max(stats_date) FROM staging_artists_daily)
"""

RANK_SLICE = f"""
WITH {sql.DEDUPED_ARTISTS}
SELECT stats_date, tag, name, rank, listeners, playcount FROM kept_artists WHERE rank BETWEEN 29 AND 33
"""

CHART_CHANGE_FEED = f"""
WITH {_RUN_PAIRS}
SELECT stats_date, tag, name,
       CASE WHEN lag(run) OVER w IS NULL THEN 'new' WHEN lag(run) OVER w = run - 1 THEN 'repeated'
            ELSE 'returning' END AS change,
       rank, lag(stats_date) OVER w AS last_seen, lag(rank) OVER w AS last_rank
FROM entries WINDOW w AS (PARTITION BY tag, name ORDER BY run)
UNION ALL
SELECT stats_date, tag, name, 'leaving', NULL, previous_date, previous_rank FROM run_pairs WHERE rank IS NULL
"""

CHART_STREAKS = f"""
WITH {_ENTRIES}
SELECT tag, name, min(stats_date) AS start_date, max(stats_date) AS end_date, count(*) AS runs, min(rank) AS best_rank,
       arg_max(playcount, run) - arg_min(playcount, run) AS plays_gained, bool_or(next_run IS NULL) AS ongoing
FROM (SELECT *, run - row_number() OVER (PARTITION BY tag, name ORDER BY run) AS island FROM entries)
GROUP BY tag, name, island
"""

RANK_MOVERS = f"""
WITH {_RUN_PAIRS}, moves AS (SELECT *, previous_rank - rank AS places FROM run_pairs WHERE places != 0)
SELECT stats_date, tag, if(places > 0, 'up', 'down') AS direction,
       (row_number() OVER w)::INT AS position, name, rank, previous_rank, places
FROM moves WINDOW w AS (PARTITION BY stats_date, tag, direction ORDER BY abs(places) DESC, rank, name)
QUALIFY position <= 3
"""

CHART_TURNOVER = f"""
WITH {_RUN_PAIRS}
SELECT stats_date, tag, count(rank - previous_rank) AS stayed, count(*) FILTER (previous_rank IS NULL) AS entered,
       count(*) FILTER (rank IS NULL) AS dropped, (entered + dropped) / count(*) AS turnover,
       avg(abs(rank - previous_rank)) AS mean_rank_move
FROM run_pairs GROUP BY stats_date, tag
"""

ENTRY_COHORT_RETENTION = f"""
WITH {_ENTRIES},
members AS (SELECT min(stats_date) AS cohort_date, min(run) AS start, list(run) AS seen FROM entries GROUP BY tag, name)
SELECT cohort_date, (run - start)::INT AS age, count(*) AS cohort_size,
       count(*) FILTER (list_contains(seen, run)) AS present,
       count(*) FILTER (list_has_all(seen, range(start, run + 1))) AS unbroken, present / cohort_size AS retention
FROM members JOIN runs ON run >= start GROUP BY cohort_date, age
"""

WEEKLY_TAG_ROLLUP = f"""
WITH {sql.ARTIST_TOTALS},
gains AS (
    SELECT name, stats_date, date_trunc('week', stats_date)::DATE AS week,
           coalesce(total - lag(total) OVER (PARTITION BY name ORDER BY stats_date), 0) AS gain
    FROM totals),
tagged AS (FROM whole_artists JOIN gains USING (name, stats_date)),
members AS (
    SELECT 'week_tag' AS level, week AS week_start, tag, name, stats_date, gain FROM tagged
    UNION SELECT 'week', week, NULL, name, stats_date, gain FROM tagged
    UNION SELECT 'tag', NULL, tag, name, stats_date, gain FROM tagged
    UNION SELECT 'all', NULL, NULL, name, stats_date, gain FROM tagged)
SELECT level, week_start, tag, count(DISTINCT name) AS artists, count(*) AS artist_days,
       sum(gain)::BIGINT AS plays_gained
FROM members GROUP BY ALL
"""

COUNTER_ANOMALIES = f"""
WITH {sql.ARTIST_TOTALS},
rates AS (
    SELECT name, stats_date, total - lag(total) OVER w AS gain, stats_date - lag(stats_date) OVER w AS days,
           gain // days - (gain % days < 0)::INT AS rate
    FROM totals WINDOW w AS (PARTITION BY name ORDER BY stats_date)),
habits AS (SELECT name, count(rate) AS n, quantile_disc(rate, 0.5) AS usual_rate FROM rates GROUP BY name)
SELECT name, stats_date,
       CASE WHEN gain < 0 THEN 'drop' WHEN n < 5 OR usual_rate <= 0 THEN NULL WHEN gain = 0 THEN 'stall'
            WHEN rate > 5 * usual_rate THEN 'spike' END AS anomaly,
       gain, rate, usual_rate
FROM rates JOIN habits USING (name) WHERE anomaly IS NOT NULL
"""

ARTIST_DAILY_SERIES = f"""
WITH {sql.ARTIST_TOTALS},
gaps AS (
    SELECT *, lead(stats_date) OVER w - stats_date AS days, lead(total) OVER w - total AS rise
    FROM totals WINDOW w AS (PARTITION BY name ORDER BY stats_date) QUALIFY days <= 7)
SELECT name, stats_date AS day, total::DOUBLE AS playcount, total AS last_playcount, true AS observed FROM totals
UNION ALL
SELECT name, stats_date + step::INT, total + rise * step / days, total, false
FROM (SELECT *, unnest(range(1, days)) AS step FROM gaps)
"""

ARTIST_TOP_TRACK_AND_ALBUM = f"""
WITH {sql.NON_NULL_ARTISTS}, {sql.NON_NULL_TRACKS}, {sql.NON_NULL_ALBUMS}
FROM (
    SELECT stats_date, name AS artist, count(DISTINCT tag) AS tags, min(rank) AS best_rank,
           first(tag ORDER BY rank, tag) AS best_tag
    FROM whole_artists GROUP BY ALL)
LEFT JOIN (
    SELECT stats_date, artist, name AS top_track, playcount AS top_track_plays FROM whole_tracks
    QUALIFY row_number() OVER (PARTITION BY stats_date, artist ORDER BY rank, playcount DESC, name) = 1
) USING (stats_date, artist)
LEFT JOIN (
    SELECT stats_date, artist, name AS top_album, playcount AS top_album_plays FROM whole_albums
    QUALIFY row_number() OVER (PARTITION BY stats_date, artist ORDER BY playcount DESC, name) = 1
) USING (stats_date, artist)
"""

PLAY_TOTALS_RECONCILIATION = f"""
WITH {sql.ARTIST_TOTALS}, {sql.NON_NULL_TRACKS}, {sql.DEDUPED_ALBUMS},
titles AS (SELECT stats_date, artist, name, max(playcount) AS playcount FROM whole_tracks GROUP BY ALL)
SELECT *, track_plays / nullif(artist_plays, 0) AS track_coverage,
       album_plays / nullif(artist_plays, 0) AS album_coverage,
       coalesce(track_plays > artist_plays OR album_plays > artist_plays, false) AS exceeds
FROM (SELECT stats_date, name AS artist, total AS artist_plays FROM totals)
LEFT JOIN (SELECT stats_date, artist, sum(playcount)::BIGINT AS track_plays FROM titles GROUP BY ALL)
    USING (stats_date, artist)
LEFT JOIN (SELECT stats_date, artist, sum(playcount)::BIGINT AS album_plays FROM kept_albums GROUP BY ALL)
    USING (stats_date, artist)
"""
