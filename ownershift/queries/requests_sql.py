"""DuckDB reference SQL for the request queue queries.

The bulk queries evaluate each request's filter string, which a single SQL statement cannot do.
"""

from ownershift.queries import shared_sql as sql

_CALLS_CTE = """calls AS (
    SELECT request_id, requested_at, src_user, dest_user,
           coalesce(asset_filter, '1=1') AS condition,
           lower(trim(op, ' ')) AS phase, s.id AS src_id, d.id AS dest_id,
           coalesce(s.storageLabel, s.id) AS src_label,
           coalesce(d.storageLabel, d.id) AS dest_label,
           CASE WHEN coalesce(src_user, '') = '' OR coalesce(dest_user, '') = '' THEN 'missing_user'
                WHEN coalesce(phase, '') NOT IN ('plan', 'apply') THEN 'invalid_op'
                WHEN s.id IS NULL THEN 'unknown_source'
                WHEN d.id IS NULL THEN 'unknown_destination'
                WHEN phase = 'plan' AND batch_size < 0 THEN 'invalid_batch'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM migration_request)
    LEFT JOIN app_user s ON s.email = src_user LEFT JOIN app_user d ON d.email = dest_user)"""

_TRAVERSAL_CTES = f"""{sql.ACTIVE_REQUESTS_CTE},
walks AS (
    SELECT src_user AS start, dest_user AS here, [src_user] AS visited FROM standing
    UNION ALL
    SELECT start, dest_user, list_append(visited, here) FROM walks JOIN standing ON src_user = here
    WHERE NOT list_contains(visited, here))"""

REQUEST_VALIDATION = f"""
WITH {_CALLS_CTE}
SELECT request_id, phase AS op, src_id, dest_id, src_label, dest_label, status FROM calls"""

REQUEST_RESETS = f"""
WITH {_CALLS_CTE},
replayed AS (
    SELECT *, lag(if(phase = 'plan', request_id, NULL) IGNORE NULLS)
              OVER (ORDER BY requested_at, request_id) AS saved_request_id
    FROM calls WHERE status = 'ok')
SELECT c.request_id, c.phase AS op, saved_request_id,
       (c.src_user, c.dest_user, c.condition)
           IS DISTINCT FROM (s.src_user, s.dest_user, s.condition)
           AS resets
FROM replayed c LEFT JOIN calls s ON s.request_id = saved_request_id"""

TRANSFER_FINAL_OWNER = f"""
WITH RECURSIVE {_TRAVERSAL_CTES}
SELECT start AS src_user, max(here) FILTER (onward.src_user IS NULL) AS final_user,
       (max(len(visited)) FILTER (onward.src_user IS NULL))::INTEGER AS hops,
       bool_or(here = start) AS on_ring
FROM walks LEFT JOIN standing onward ON onward.src_user = here GROUP BY start"""

TRANSFER_WAVES = f"""
WITH RECURSIVE {_TRAVERSAL_CTES}
SELECT request_id, src_user, dest_user,
       if(bool_or(start = src_user), NULL, 1 + coalesce(max(len(visited)), 0))::INTEGER AS wave
FROM standing LEFT JOIN walks ON here = src_user GROUP BY request_id, src_user, dest_user"""
