"""Reference SQL for the queries in :mod:`chartledger.queries.models` that have exact results."""

from chartledger.queries.network_sql import TAG_PAIRS

TAG_RECOMMENDATION = f"""
WITH {TAG_PAIRS},
rules AS (SELECT a, b, shared / (artists + 10) AS score FROM tag_pairs JOIN sizes ON tag = a WHERE shared >= 2),
candidates AS (
    SELECT name, b AS tag, max(score) AS score, first(a ORDER BY score DESC, a) AS because_of
    FROM memberships JOIN rules ON a = tag GROUP BY name, b)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY score DESC, tag)::INT AS position, tag, score, because_of
FROM candidates ANTI JOIN memberships USING (name, tag) QUALIFY position <= 5
"""
