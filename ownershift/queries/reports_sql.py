"""DuckDB SQL for the expected results of the read-only reports."""

from ownershift.queries import shared_sql as sql

MIGRATION_OVERVIEW = f"""
SELECT email AS src_user, count(*) AS num_assets
FROM asset JOIN app_user ON app_user.id = ownerId WHERE {sql.RECENT} GROUP BY email"""

PLAN_STATS = f"""
WITH {sql.moves()}, {sql.ledger_union_cte()}
SELECT count(*) FILTER (ledger = 'asset' AND is_db_migrated) AS asset_migrated,
       count(*) FILTER (ledger = 'asset' AND NOT is_db_migrated) AS asset_pending,
       count(*) FILTER (ledger = 'asset_file' AND is_db_migrated) AS asset_file_migrated,
       count(*) FILTER (ledger = 'asset_file' AND NOT is_db_migrated) AS asset_file_pending,
       (SELECT count(*) FROM moves WHERE NOT is_file_moved) AS move_count
FROM ledger_rows"""

USER_FOLDERS = """
SELECT id AS user_id, email, coalesce(storageLabel, id) AS label,
       '/data/upload/' || id AS upload_dir, '/data/library/' || label AS library_dir,
       '/data/encoded-video/' || id AS encoded_dir, '/data/thumbs/' || id AS thumbs_dir
FROM app_user"""

FILTER_ASSETS = f"""
SELECT asset.id, email, originalFileName, createdAt, {sql.ELIGIBLE} AS eligible
FROM asset JOIN app_user ON app_user.id = ownerId WHERE {sql.RECENT_SCREENSHOTS}"""

NEXT_BATCH_PER_OWNER = f"""
SELECT ownerId AS owner_id, id AS asset_id,
       (row_number() OVER (PARTITION BY ownerId ORDER BY id))::INTEGER AS batch_position,
       originalPath AS original_path
FROM asset WHERE {sql.ELIGIBLE} QUALIFY batch_position <= 10"""

BATCH_SCHEDULE = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY ownerId ORDER BY id) + 99) // 100 AS batch_no,
           (SELECT count(*) FROM asset_file f WHERE f.assetId = a.id) AS files
    FROM asset a WHERE {sql.ELIGIBLE})
SELECT ownerId AS owner_id, batch_no::INTEGER AS batch_no, min(id) AS first_id, max(id) AS last_id,
       count(*) AS asset_count, sum(files)::BIGINT AS asset_file_count,
       asset_count + asset_file_count + count(sidecarPath) + count(nullif(encodedVideoPath, ''))
           AS move_count
FROM batched GROUP BY 1, 2"""

ELIGIBILITY_BY_OWNER = f"""
SELECT ownerId AS owner_id, email, count(*) AS assets,
       count(*) FILTER (isExternal) AS external_assets,
       count(*) FILTER (NOT isExternal AND NOT starts_with(originalPath, '/data/')) AS outside_root,
       count(*) FILTER ({sql.ELIGIBLE}) AS eligible,
       count(deletedAt) FILTER ({sql.ELIGIBLE}) AS eligible_trashed,
       count(*) FILTER ({sql.ELIGIBLE} AND isOffline) AS eligible_offline
FROM asset LEFT JOIN app_user ON app_user.id = ownerId GROUP BY 1, 2"""
