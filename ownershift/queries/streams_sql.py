"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from ownershift.queries import shared_sql as sql

STREAM_PLAN_ASSETS = f"""
WITH {sql.account_ctes()}, {sql.asset_plan(sql.RECENT)}
SELECT asset_id, new_owner_id, old_original_path, new_original_path, new_encoded_video_path,
       new_sidecar_path
FROM asset_plan"""

STREAM_PLAN_FILES = f"""
WITH {sql.account_ctes()}, {sql.asset_plan()}, {sql.file_plan()}
SELECT asset_file_id, asset_id, old_path, new_path FROM file_plan"""

STREAM_APPLY = """
WITH judged AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'gone'
        WHEN new_owner_id IS NULL OR new_original_path IS NULL THEN 'invalid'
        WHEN EXISTS (FROM asset o
                     WHERE o.ownerId = new_owner_id AND o.checksum = a.checksum AND o.id <> a.id)
            THEN 'duplicate'
        ELSE 'applied' END AS outcome
    FROM asset_ledger LEFT JOIN asset a ON id = asset_id WHERE NOT is_db_migrated)
SELECT asset_id, outcome, if(outcome = 'applied', new_owner_id, ownerId) AS ownerId,
       if(outcome = 'applied', new_original_path, originalPath) AS originalPath,
       if(outcome = 'applied', new_encoded_video_path, encodedVideoPath) AS encodedVideoPath,
       if(outcome = 'applied', new_sidecar_path, sidecarPath) AS sidecarPath
FROM judged"""

STREAM_SAVED_ARGUMENTS = f"""
WITH {sql.ACTIVE_REQUESTS_CTE}
SELECT src_user, request_id, dest_user, coalesce(asset_filter, '1=1') AS asset_filter,
       coalesce(batch_size, 2) AS batch_size, requested_at, plan_calls
FROM standing"""

STREAM_MOVE_PROGRESS = """
SELECT run_id, to_timestamp(floor(epoch_us(started_at) / 300000000) * 300) AS window_start,
       count(*) FILTER (exit_code = 0) AS succeeded, count(*) - succeeded AS not_succeeded,
       coalesce(sum(size_bytes) FILTER (exit_code = 0), 0)::BIGINT AS bytes_moved
FROM (SELECT DISTINCT * FROM move_log) GROUP BY 1, 2"""

STREAM_UPLOAD_SESSIONS = """
WITH paused AS (
    SELECT ownerId, deviceId, createdAt, epoch_us(createdAt) - epoch_us(lag(createdAt) OVER (
        PARTITION BY ownerId, deviceId ORDER BY createdAt)) > 1800000000 AS opens
    FROM asset WHERE NOT isExternal),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY ownerId, deviceId ORDER BY createdAt)
               AS number
    FROM paused)
SELECT ownerId AS owner_id, deviceId AS device_id, min(createdAt) AS first_at,
       max(createdAt) AS last_at, count(*) AS assets
FROM numbered GROUP BY ownerId, deviceId, number"""
