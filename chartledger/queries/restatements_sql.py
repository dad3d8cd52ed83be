"""Reference SQL for the queries in :mod:`chartledger.queries.restatements` that can be expressed in SQL."""


def _reconciliation_query(
    kind: str, listed_condition: str, fact_columns: str, version_columns: str
) -> str:
    return f"""(
WITH dates AS (
    SELECT effective_date AS stats_date FROM prior_dim_{kind}s UNION SELECT stats_date FROM prior_fact_{kind}s),
backing AS (
    SELECT *, {listed_condition} AS listed, stats_date IN (SELECT effective_date FROM prior_dim_{kind}s) AS is_run
    FROM dates JOIN prior_dim_{kind}s ON effective_date <= stats_date AND stats_date < expiration_date
    QUALIFY id = max(id) OVER (PARTITION BY stats_date, artist_id, {kind}_id))
SELECT '{kind}' AS kind, stats_date, artist_id, {kind}_id AS item_id,
       CASE WHEN count(f.stats_date) > 0 AND id IS NULL THEN 'no_version'
            WHEN count(f.stats_date) > 0 AND NOT listed THEN 'not_listed'
            WHEN count(f.stats_date) = 0 THEN if(listed AND is_run, 'no_fact', NULL)
            WHEN bool_or([{fact_columns}] IS DISTINCT FROM [{version_columns}]) THEN 'values_differ'
            WHEN count(f.stats_date) > 1 THEN 'repeated' END AS problem,
       id AS version_id, count(f.stats_date) AS fact_rows
FROM prior_fact_{kind}s f FULL JOIN backing v USING (stats_date, artist_id, {kind}_id)
GROUP BY stats_date, artist_id, {kind}_id, id, listed, is_run HAVING problem IS NOT NULL)"""


FACT_DIMENSION_RECONCILIATION = " UNION ALL ".join(
    [
        _reconciliation_query(
            "track",
            "current_rank IS NOT NULL",
            "f.playcount, f.listeners, rank",
            "v.playcount, v.listeners, current_rank",
        ),
        _reconciliation_query("album", "is_active", "f.playcount", "v.playcount"),
    ]
)

_RETAINED_VERSIONS = """
SELECT 'dim_{kind}s' AS table_name, id, {kind}_id AS entity_id, artist_id, effective_date AS day, playcount,
       if(reopened, '9999-12-31', expiration_date::VARCHAR) AS expiration_date,
       if(reopened, 'Yes', last_known) AS last_known, reopened
FROM (SELECT *, expiration_date > '2025-02-19' AND expiration_date < '9999-12-31' AS reopened FROM prior_dim_{kind}s)
WHERE effective_date <= '2025-02-19'
"""
_RETAINED_FACTS = """
SELECT 'fact_{kind}s', NULL, {kind}_id, artist_id, stats_date, playcount, NULL, NULL, NULL
FROM prior_fact_{kind}s WHERE stats_date <= '2025-02-19'
"""

WAREHOUSE_ROLLBACK = "UNION ALL".join(
    [
        *(
            _RETAINED_VERSIONS.format(kind=kind)
            for kind in ("artist", "track", "album")
        ),
        *(_RETAINED_FACTS.format(kind=kind) for kind in ("track", "album")),
    ]
)
