"""Reference SQL for :mod:`chartledger.queries.network`. Unoptimised and intended for small tables."""

from chartledger.queries import inputs_sql as sql

TAG_PAIRS = f"""{sql.MEMBERSHIPS},
sizes AS (SELECT tag, count(*) AS artists FROM memberships GROUP BY tag),
tag_pairs AS (
    SELECT x.tag AS a, y.tag AS b, count(*) AS shared
    FROM memberships x JOIN memberships y ON x.name = y.name AND x.tag != y.tag GROUP BY ALL)"""

TAG_OVERLAP = f"""
WITH {TAG_PAIRS}
SELECT a AS tag_a, b AS tag_b, shared, x.artists AS artists_a, y.artists AS artists_b,
       shared / (artists_a + artists_b - shared) AS jaccard
FROM tag_pairs JOIN sizes x ON x.tag = a JOIN sizes y ON y.tag = b WHERE a < b AND shared >= 2
"""

TAG_FAMILIES = f"""
WITH RECURSIVE {TAG_PAIRS},
reach (origin, tag, hops) USING KEY (origin, tag) AS (
    SELECT tag, tag, 0 FROM sizes
    UNION ALL
    SELECT DISTINCT r.origin, b, r.hops + 1
    FROM reach r JOIN tag_pairs ON a = r.tag AND shared >= 3
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.tag = b)
SELECT tag, min(origin) AS family, count(*) AS family_size, arg_min(hops, origin) AS hops FROM reach GROUP BY tag
"""

SIMILAR_ARTISTS = f"""
WITH {sql.MEMBERSHIPS},
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS tags FROM memberships),
pairs AS (
    SELECT x.name, y.name AS similar_name, count(*) AS shared_tags,
           shared_tags / (x.tags + y.tags - shared_tags) AS similarity
    FROM counted x JOIN counted y ON x.tag = y.tag AND x.name != y.name GROUP BY x.name, y.name, x.tags, y.tags)
SELECT name,
       row_number() OVER (PARTITION BY name ORDER BY similarity DESC, shared_tags DESC, similar_name)::INT AS position,
       similar_name, shared_tags, similarity
FROM pairs QUALIFY position <= 5
"""

ARTIST_INFLUENCE = """
WITH RECURSIVE ties AS (
    SELECT {'kind': 'artist', 'node': name} AS a, {'kind': 'tag', 'node': tag} AS b,
           count(DISTINCT stats_date) AS weight
    FROM staging_artists_daily WHERE name IS NOT NULL GROUP BY ALL),
edges AS (
    SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share, count(DISTINCT a) OVER () AS n
    FROM (FROM ties UNION ALL SELECT b, a, weight FROM ties)),
scores (step, a, neighbours, score) AS (
    SELECT 0, a, count(*), 1 / max(n) FROM edges GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 / max(n) + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (a) WHERE step < 20 GROUP BY step, b)
SELECT a.kind, a.node, neighbours, score FROM scores WHERE step = 20
"""

CROSS_TAG_ARTIST_STRENGTH = """
WITH RECURSIVE places AS (
    SELECT tag, name, min(rank) AS rank FROM staging_artists_daily
    WHERE name IS NOT NULL AND stats_date = (SELECT max(stats_date) FROM staging_artists_daily) GROUP BY ALL),
played AS (
    SELECT x.name, y.name AS opponent, x.rank < y.rank AS won
    FROM places x JOIN places y ON x.tag = y.tag AND x.rank != y.rank),
fit (step, name, games, wins, strength) AS (
    SELECT DISTINCT 0, name, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM places
    UNION ALL
    SELECT own.step + 1, own.name, count(won), count(*) FILTER (won),
           (count(*) FILTER (won) + 1)
               / (2 / (own.strength + 1) + coalesce(sum(1 / (own.strength + other.strength)), 0))
    FROM fit own LEFT JOIN played USING (name) LEFT JOIN fit other ON other.name = opponent
    WHERE own.step < 20 GROUP BY own.step, own.name, own.strength)
SELECT name, games, wins, strength FROM fit WHERE step = 20
"""

ARTIST_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {sql.DOCUMENTS}, {sql.CHART_ELEMENTS}, {sql.ARTIST_RESPONSES},
charted AS (SELECT DISTINCT name, nullif(mbid, '') AS mbid FROM chart_elements WHERE name IS NOT NULL),
links AS (
    SELECT name AS a, name AS b FROM charted
    UNION SELECT x.name, y.name FROM charted x JOIN charted y USING (mbid)
    UNION SELECT c.name, answers.name FROM charted c JOIN answers ON lookup_key = {sql.lookup_key_expr("c.name")}),
edges AS (FROM links UNION SELECT b, a FROM links),
reach (name, other) AS (FROM edges UNION SELECT name, b FROM reach JOIN edges ON a = other)
SELECT name, min(other) AS cluster, count(*) AS cluster_size FROM reach GROUP BY name
"""

APPROX_DUPLICATE_CATALOGUES = """
WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS size
    FROM (SELECT DISTINCT artist, name FROM staging_tracks_daily) QUALIFY size >= 5)
SELECT x.artist AS artist_a, y.artist AS artist_b, count(*) AS shared, shared / (x.size + y.size - shared) AS similarity
FROM titles x JOIN titles y ON x.name = y.name AND x.artist < y.artist
GROUP BY x.artist, y.artist, x.size, y.size HAVING 5 * shared >= 3 * (x.size + y.size - shared)
"""
