"""DuckDB SQL for the expected results of the queries that modify the catalog."""

from ownershift.queries import examples
from ownershift.queries import shared_sql as sql
from ownershift.queries.examples import FAMILY, NEW_WITH_PREVIEW

_FRESH_APPLY_CTES = f"{sql.file_plan()}, {sql.applied('asset_plan', 'file_plan')}"
_STORED_APPLY_CTES = f"{sql.SAVED_ACCOUNT_CTES}, {sql.applied()}"

CATALOG_LOAD = """
SELECT 'asset' AS table_name, id AS row_id, 'unknown_owner' AS problem FROM asset
WHERE ownerId NOT IN (SELECT id FROM app_user)
UNION ALL SELECT 'asset', id, 'unknown_live_video' FROM asset
WHERE livePhotoVideoId NOT IN (SELECT id FROM asset)
UNION ALL SELECT 'asset', id, 'repeated_checksum' FROM asset
QUALIFY count(*) OVER (PARTITION BY ownerId, checksum) > 1
UNION ALL SELECT 'asset', id, 'shared_original' FROM asset
QUALIFY count(*) OVER (PARTITION BY originalPath) > 1
UNION ALL SELECT 'asset_file', id, 'unknown_asset' FROM asset_file
WHERE assetId NOT IN (SELECT id FROM asset)"""

MIGRATE_ACCOUNT = f"""
WITH {sql.account_ctes()}, {sql.asset_plan()}, {_FRESH_APPLY_CTES}
SELECT * EXCLUDE (migrated) FROM asset_after"""

MIGRATE_FILTERED = f"""
WITH {sql.account_ctes()}, {sql.asset_plan(sql.RECENT_SCREENSHOTS)}, {_FRESH_APPLY_CTES},
{sql.catalog_paths_cte("asset_after", "file_after")}
SELECT kind, row_id, asset_id, ownerId AS owner_id, path
FROM paths JOIN asset_after ON id = asset_id WHERE migrated"""

MIGRATE_IN_ROUNDS = f"""
WITH {sql.account_ctes()},
sizes AS (
    SELECT n::INTEGER AS round_no, greatest(2, 10 ** (n - 1))::BIGINT AS batch_size,
           sum(batch_size) OVER (ORDER BY n) AS through
    FROM range(1, 13) numbers(n)),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY id) AS place,
           (SELECT count(*) FROM asset_file f WHERE f.assetId = a.id) AS files
    FROM asset a WHERE ownerId = (SELECT id FROM src) AND {sql.ELIGIBLE}),
batched AS (
    SELECT *, round_no > min(round_no) OVER (PARTITION BY checksum) OR checksum IN (
        SELECT checksum FROM asset WHERE ownerId = (SELECT id FROM dest)) AS clashes
    FROM ranked JOIN sizes ON place > through - batch_size AND place <= through),
batches AS (
    SELECT round_no, batch_size, count(*) AS assets, sum(files) AS file_count,
           count(sidecarPath) + count(nullif(encodedVideoPath, '')) AS extras,
           bool_or(clashes) AS refused
    FROM batched GROUP BY ALL)
SELECT round_no, batch_size,
       (sum(assets) OVER so_far - assets)::BIGINT AS asset_migrated,
       (SELECT count(*) FROM asset WHERE ownerId = (SELECT id FROM src)) - asset_migrated
           AS num_assets,
       assets AS asset_pending,
       (sum(file_count) OVER so_far - file_count)::BIGINT AS asset_file_migrated,
       file_count::BIGINT AS asset_file_pending,
       (sum(assets + file_count + extras) OVER so_far)::BIGINT AS move_count
FROM batches b WHERE NOT EXISTS (FROM batches e WHERE e.refused AND e.round_no < b.round_no)
WINDOW so_far AS (ORDER BY round_no)"""

RESUMED_APPLY_CTES = f"""{sql.SAVED_ACCOUNT_CTES}, {sql.asset_plan(sql.SAVED_FILTER)},
assets AS (
    FROM asset_ledger UNION ALL BY NAME FROM asset_plan ANTI JOIN asset_ledger USING (asset_id)),
{sql.file_plan("assets")},
files AS (
    FROM file_ledger UNION ALL BY NAME FROM file_plan ANTI JOIN file_ledger USING (asset_file_id)),
{sql.applied("assets", "files")}"""

MIGRATE_RESUME = f"""
WITH {RESUMED_APPLY_CTES}, {sql.catalog_paths_cte("asset_after", "file_after")}
SELECT paths.* FROM paths JOIN asset_after ON id = asset_id WHERE ownerId = (SELECT id FROM dest)"""

MIGRATE_BY_RELATED_TABLES = f"""
WITH {sql.account_ctes(dest=FAMILY)}, {sql.asset_plan(NEW_WITH_PREVIEW)}, {_FRESH_APPLY_CTES}
SELECT * EXCLUDE (migrated, updatedAt),
       (SELECT count(*) FROM file_plan WHERE asset_id = id AND old_path <> new_path)
           AS files_changed
FROM asset_after WHERE migrated"""


def _root_run_ctes(run_no: int, root: str) -> str:
    """Build the CTEs ``plan<run_no>`` (over ``asset<run_no - 1>``) and its result, ``asset<run_no>``."""
    input_table = f"asset{run_no - 1}"
    return f"""plan{run_no} AS (
    SELECT id, '{root}' AS media_root,
           {sql.rewrite_path("originalPath", "upload", "library", root=root)} AS new_original_path,
           {sql.rewrite_path("encodedVideoPath", "encoded-video", root=root)} AS new_encoded,
           {sql.rewrite_path("sidecarPath", "upload", root=root)} AS new_sidecar,
           (SELECT count(*) FROM {input_table} d WHERE d.ownerId = (SELECT id FROM dest)
               AND d.originalFileName = a.originalFileName AND d.fileCreatedAt = a.fileCreatedAt)
               AS held
    FROM {input_table} a
    WHERE ownerId = (SELECT id FROM src) AND NOT isExternal
        AND starts_with(originalPath, '{root}/')),
asset{run_no} AS (
    SELECT a.* REPLACE (
        if(p.id IS NULL, ownerId, (SELECT id FROM dest)) AS ownerId,
        coalesce(new_original_path, originalPath) AS originalPath,
        coalesce(new_encoded, encodedVideoPath) AS encodedVideoPath,
        coalesce(new_sidecar, sidecarPath) AS sidecarPath)
    FROM {input_table} a
    LEFT JOIN (FROM plan{run_no} QUALIFY max(held) OVER () = 0) p ON p.id = a.id)"""


_RUNS = dict(enumerate(examples.MEDIA_ROOTS, 1))

MIGRATE_MEDIA_ROOTS = f"""
WITH {sql.account_ctes()}, asset0 AS (FROM asset), {", ".join(_root_run_ctes(*run) for run in _RUNS.items())}
SELECT id, media_root, new_original_path, held, ownerId, originalPath, encodedVideoPath, sidecarPath
FROM ({" UNION ALL ".join(f"FROM plan{run_no}" for run_no in _RUNS)})
JOIN asset{len(_RUNS)} USING (id)"""

APPLY_ASSETS = f"WITH {_STORED_APPLY_CTES} SELECT * EXCLUDE (migrated) FROM asset_after"

APPLY_ASSET_FILES = f"WITH {_STORED_APPLY_CTES} FROM file_after"

APPLY_DUPLICATE_GUARD = f"""
WITH {sql.account_ctes(dest=FAMILY)}
SELECT a.id AS asset_id, e.id AS existing_id, lower(hex(checksum)) AS checksum_hex,
       e.deletedAt IS NOT NULL AS existing_trashed
FROM (FROM asset WHERE ownerId = (SELECT id FROM src) AND {sql.ELIGIBLE}) a
JOIN asset e USING (checksum) WHERE e.ownerId = (SELECT id FROM dest)"""

_ASSET_VALUES = " UNION ALL ".join(
    f"SELECT 'asset', id, '{column}', a.{column}, b.{column} "
    "FROM asset a JOIN asset_after b USING (id)"
    for column in ("ownerId", "originalPath", "encodedVideoPath", "sidecarPath")
)

APPLY_RESTART = f"""
WITH {_STORED_APPLY_CTES},
compared(table_name, row_id, column_name, old_value, new_value) AS (
    {_ASSET_VALUES} UNION ALL
    SELECT 'asset_file', id, 'path', a.path, b.path FROM asset_file a JOIN file_after b USING (id))
FROM compared WHERE old_value IS DISTINCT FROM new_value"""

ROLLBACK_MIGRATION = """
WITH assets AS (
    SELECT 'asset' AS ledger, asset_id AS row_id, CASE
        WHEN id IS NULL THEN 'gone'
        WHEN old_owner_id IS NOT NULL AND ownerId = new_owner_id
            AND originalPath = new_original_path
             AND encodedVideoPath IS NOT DISTINCT FROM new_encoded_video_path
             AND sidecarPath IS NOT DISTINCT FROM new_sidecar_path THEN 'restored'
        ELSE 'kept' END AS outcome,
        if(outcome = 'restored', old_owner_id, ownerId) AS owner_id,
        if(outcome = 'restored', old_original_path, originalPath) AS path
    FROM asset_ledger LEFT JOIN asset ON id = asset_id WHERE is_db_migrated)
FROM assets
UNION ALL
SELECT 'asset_file', asset_file_id, CASE
    WHEN f.id IS NULL THEN 'gone'
    WHEN f.path = new_path AND a.outcome = 'restored' THEN 'restored'
    ELSE 'kept' END AS file_outcome,
    NULL, if(file_outcome = 'restored', old_path, f.path)
FROM file_ledger LEFT JOIN asset_file f ON f.id = asset_file_id
LEFT JOIN assets a ON a.row_id = f.assetId
WHERE is_db_migrated"""
