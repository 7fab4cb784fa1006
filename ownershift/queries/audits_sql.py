"""DuckDB SQL equivalents of the catalog and plan audits."""

from ownershift.queries import shared_sql as sql
from ownershift.queries.examples import FAMILY

_CHANGES_CTES = f"""{sql.asset_plan()}, {sql.file_plan()}, {sql.PLANNED_MOVES_CTES},
changes AS (SELECT kind, row_id, old_path, new_path FROM pairs WHERE old_path <> new_path)"""

TARGET_DIRECTORIES = f"""
WITH {sql.account_ctes()}, {_CHANGES_CTES}
SELECT *, target_dir IN (SELECT {sql.directory_of("path")} FROM media_file) AS has_files
FROM (SELECT {sql.directory_of("new_path")} AS target_dir, count(*) AS moves
      FROM changes GROUP BY 1)"""

TARGET_COLLISIONS = f"""
WITH {sql.account_ctes(dest=FAMILY)}, {_CHANGES_CTES}, {sql.catalog_paths_cte()}
FROM (SELECT *, new_path IN (SELECT path FROM media_file) AS on_disk,
             new_path IN (SELECT path FROM paths) AS in_catalog,
             count(*) OVER (PARTITION BY new_path) > 1 AS planned_twice
      FROM changes)
WHERE on_disk OR in_catalog OR planned_twice"""

UNSAFE_PATHS = rf"""
WITH {sql.catalog_paths_cte()}
SELECT kind, row_id, path, regexp_matches(path, '["$''\\`]') AS shell_special,
       regexp_matches(path, '[\x00-\x1f]') AS control_char,
       list_contains(string_split(path, '/'), '..') AS parent_segment
FROM paths WHERE shell_special OR control_char OR parent_segment"""

LABEL_PREFIX_CLASHES = """
WITH named AS (SELECT id, coalesce(storageLabel, id) AS label FROM app_user)
SELECT a.id AS user_id, b.id AS other_id, a.label, b.label AS other_label
FROM named a JOIN named b ON starts_with(b.label, a.label) AND a.id <> b.id"""

REWRITE_HAZARDS = f"""
WITH owned AS (
    SELECT asset.*, '/data/upload/' || ownerId AS upload,
           '(' || regexp_escape(upload) || '|'
               || regexp_escape('/data/library/' || coalesce(storageLabel, ownerId)) || ')'
               AS folder
    FROM asset JOIN app_user ON app_user.id = ownerId WHERE {sql.ELIGIBLE}),
tested AS (
    SELECT id AS asset_id, ownerId AS owner_id,
           NOT regexp_matches(originalPath, folder) AS no_folder,
           regexp_matches(originalPath, folder || '[^/]') AS partial_name,
           regexp_matches(originalPath, '(?s).' || folder) AS inner_match,
           NOT contains(nullif(sidecarPath, ''), upload) AS stranded_sidecar,
           NOT contains(nullif(encodedVideoPath, ''), '/data/encoded-video/' || ownerId)
               AS stranded_encoded,
           EXISTS (FROM asset_file WHERE assetId = owned.id
                   AND NOT contains(nullif(path, ''), '/data/thumbs/' || ownerId)) AS stranded_thumb
    FROM owned)
SELECT asset_id, hazard, owner_id
FROM tested UNPIVOT (holds FOR hazard IN (COLUMNS(* EXCLUDE (asset_id, owner_id)))) WHERE holds"""

_ASSET_VALUES = " UNION ALL ".join(
    f"SELECT 'asset', asset_id, '{column}', {ledger_column}, {column}, id FROM assets"
    for column, ledger_column in (
        ("id", "asset_id"),
        ("ownerId", "old_owner_id"),
        ("originalPath", "old_original_path"),
        ("encodedVideoPath", "old_encoded_video_path"),
        ("sidecarPath", "old_sidecar_path"),
    )
)

STALE_PLAN_ROWS = f"""
WITH assets AS (FROM asset_ledger LEFT JOIN asset ON id = asset_id WHERE NOT is_db_migrated),
files AS (FROM file_ledger LEFT JOIN asset_file ON id = asset_file_id WHERE NOT is_db_migrated),
compared(ledger, row_id, column_name, planned_from, current_value, found) AS (
    {_ASSET_VALUES}
    UNION ALL SELECT 'asset_file', asset_file_id, 'id', asset_file_id, id, id FROM files
    UNION ALL SELECT 'asset_file', asset_file_id, 'path', old_path, path, id FROM files)
SELECT * EXCLUDE (found) FROM compared
WHERE planned_from IS DISTINCT FROM current_value AND (found IS NOT NULL OR column_name = 'id')"""

SPLIT_LINKS = """
WITH next AS (
    SELECT asset.*, coalesce(new_owner_id, ownerId) AS next_owner
    FROM asset LEFT JOIN asset_ledger ON asset_id = id AND NOT is_db_migrated),
links(link_kind, link_id, id) AS (
    SELECT 'stack', stackId, id FROM asset
    UNION SELECT 'duplicate', duplicateId, id FROM asset
    UNION SELECT 'live', livePhotoVideoId, id FROM asset
    UNION SELECT 'live', livePhotoVideoId, livePhotoVideoId FROM asset)
SELECT link_kind, link_id, count(*) AS members, count(DISTINCT ownerId) AS owners_now,
       count(DISTINCT next_owner) AS owners_after
FROM links JOIN next USING (id) WHERE link_id IS NOT NULL GROUP BY 1, 2 HAVING owners_after > 1"""

LINKED_ASSET_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.id AS here, b.id AS there FROM asset a JOIN asset b USING (stackId)
    UNION SELECT a.id, b.id FROM asset a JOIN asset b USING (duplicateId)
    UNION SELECT a.id, b.id FROM asset a JOIN asset b ON a.livePhotoVideoId = b.id
    UNION SELECT a.id, b.id FROM asset a JOIN asset b ON b.livePhotoVideoId = a.id),
reached(asset_id, id) AS (
    SELECT id, id FROM asset UNION SELECT asset_id, there FROM reached JOIN links ON here = id)
SELECT asset_id, min(id) AS group_id, count(*) AS group_size, count(DISTINCT ownerId) AS owners
FROM reached JOIN asset USING (id) GROUP BY asset_id"""

SHARED_CONTENT_PAIRS = """
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY ownerId) AS size
    FROM (SELECT DISTINCT ownerId, checksum FROM asset))
SELECT a.ownerId AS owner_a, b.ownerId AS owner_b, count(*) AS shared,
       a.size AS distinct_a, b.size AS distinct_b, shared / (a.size + b.size - shared) AS similarity
FROM holdings a JOIN holdings b ON a.checksum = b.checksum AND a.ownerId < b.ownerId
GROUP BY a.ownerId, b.ownerId, a.size, b.size"""

MISFILED_IMPORTS = """
WITH uploads AS (FROM asset WHERE NOT isExternal),
homes AS (
    SELECT deviceId, ownerId AS home_id FROM uploads GROUP BY deviceId, ownerId
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY deviceId))
SELECT deviceId AS device_id, ownerId AS owner_id,
       make_timestamp(epoch_us(createdAt))::DATE AS upload_day, home_id,
       count(*) AS assets, min(createdAt) AS first_at, max(createdAt) AS last_at
FROM uploads JOIN homes USING (deviceId) WHERE ownerId <> home_id GROUP BY ALL"""

PLAN_PREFLIGHT = f"""
WITH {sql.SAVED_ACCOUNT_CTES}, {sql.moves()}, {sql.catalog_paths_cte()},
pending AS (FROM asset_ledger JOIN asset ON id = asset_id WHERE NOT is_db_migrated),
changes AS (
    SELECT *, if(kind = 'thumb', 'asset_file', 'asset') AS ledger,
           count(*) OVER (PARTITION BY new_path) AS claims
    FROM pairs WHERE NOT is_db_migrated AND old_path <> new_path)
SELECT ledger, row_id, 'stale' AS problem FROM ({STALE_PLAN_ROWS})
UNION SELECT 'asset', asset_id, 'duplicate' FROM pending p JOIN asset o USING (checksum)
      WHERE o.ownerId = (SELECT id FROM dest) AND o.id <> p.id
UNION SELECT 'asset', asset_id, 'null_path' FROM pending WHERE new_original_path IS NULL
UNION SELECT 'asset_file', id, 'null_path' FROM file_ledger JOIN asset_file ON id = asset_file_id
      WHERE NOT is_db_migrated AND new_path IS NULL
UNION SELECT ledger, row_id, 'target_taken' FROM changes
      WHERE claims > 1 OR new_path IN (SELECT path FROM media_file UNION SELECT path FROM paths)
UNION SELECT ledger, row_id, 'file_missing' FROM changes
      WHERE old_path NOT IN (SELECT path FROM media_file)
UNION SELECT ledger, row_id, 'leaves_tree' FROM changes
      WHERE NOT ({sql.is_within_root("old_path")} AND {sql.is_within_root("new_path")})"""
