"""DuckDB SQL for the expected results of the dry-run queries."""

from ownershift.queries import shared_sql as sql
from ownershift.queries.examples import FAMILY, FIELD

PLAN_ASSETS = f"WITH {sql.account_ctes()}, {sql.asset_plan()} FROM asset_commands"

PLAN_ASSET_FILES = f"""
WITH {sql.account_ctes()}, {sql.asset_plan()}, {sql.file_plan()} FROM file_commands"""

PLAN_MOVE_COMMANDS = f"""
WITH {sql.account_ctes()}, {sql.asset_plan(sql.RECENT)}, {sql.file_plan()}, {sql.PLANNED_MOVES_CTES}
SELECT kind, row_id, command FROM moves"""

PLAN_RESUME_ASSETS = f"""
WITH {sql.NEXT_SAVED_BATCH_CTES}
SELECT asset_id, old_original_path, new_original_path, new_encoded_video_path, new_sidecar_path,
       is_db_migrated, is_new
FROM (SELECT *, false AS is_new FROM asset_ledger
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM asset_plan ANTI JOIN asset_ledger USING (asset_id))"""

PLAN_RESUME_FILES = f"""
WITH {sql.SAVED_ACCOUNT_CTES}, {sql.file_plan("asset_ledger")}
SELECT asset_file_id, asset_id, old_path, new_path, is_db_migrated, is_new
FROM (SELECT *, false AS is_new FROM file_ledger
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM file_plan ANTI JOIN file_ledger USING (asset_file_id))"""

PLAN_CHANGED_ARGUMENTS = f"""
WITH {sql.SAVED_STATE_CTE}, {sql.account_ctes(FIELD, FAMILY)}, {sql.asset_plan()},
same AS (FROM saved WHERE (src_user, dest_user, asset_filter) = ('{FIELD}', '{FAMILY}', '1=1')),
kept_assets AS (FROM asset_ledger WHERE EXISTS (FROM same)),
kept_files AS (FROM file_ledger WHERE EXISTS (FROM same)),
assets AS (
    FROM kept_assets UNION ALL BY NAME FROM asset_plan ANTI JOIN kept_assets USING (asset_id)),
{sql.file_plan("assets")},
files AS (
    FROM kept_files UNION ALL BY NAME FROM file_plan ANTI JOIN kept_files USING (asset_file_id)),
{sql.ledger_union_cte("assets", "files")}
SELECT ledger, row_id, old_path, new_path, is_db_migrated FROM ledger_rows"""

PLAN_WITH_SKIPS = rf"""
WITH {sql.account_ctes(dest=FAMILY)},
judged AS (
    SELECT id AS asset_id, CASE
        WHEN checksum IN (SELECT checksum FROM asset WHERE ownerId = (SELECT id FROM dest))
            THEN 'duplicate'
        WHEN regexp_matches(concat(originalPath, sidecarPath, encodedVideoPath),
                            '[\x00-\x1f"$''\\`]')
            THEN 'unsafe_path' END AS skip_reason
    FROM asset WHERE ownerId = (SELECT id FROM src) AND {sql.ELIGIBLE})
SELECT 'asset' AS ledger, asset_id AS row_id, asset_id,
       skip_reason IS NOT NULL AS is_skipped, skip_reason
FROM judged
UNION ALL
SELECT 'asset_file', id, asset_id, skip_reason IS NOT NULL, skip_reason
FROM asset_file JOIN judged ON asset_id = assetId"""

PLAN_WITH_LINKED_ASSETS = f"""
WITH RECURSIVE {sql.account_ctes()}, {sql.asset_plan()},
own AS (FROM asset WHERE id IN (SELECT asset_id FROM asset_plan)),
links AS (
    SELECT a.id AS here, b.id AS there FROM own a JOIN own b USING (stackId)
    UNION SELECT a.id, b.id FROM own a JOIN own b USING (duplicateId)
    UNION SELECT a.id, b.id FROM own a JOIN own b ON a.livePhotoVideoId = b.id
    UNION SELECT a.id, b.id FROM own a JOIN own b ON b.livePhotoVideoId = a.id),
reached(asset_id, hops) USING KEY (asset_id) AS (
    SELECT id, 0 FROM own WHERE {sql.RECENT}
    UNION ALL
    SELECT DISTINCT there, hops + 1 FROM reached JOIN links ON here = asset_id
    WHERE there NOT IN (SELECT asset_id FROM recurring.reached))
SELECT asset_id, hops, new_original_path FROM reached JOIN asset_plan USING (asset_id)"""

PLAN_PREVIEW = f"""
WITH {sql.ledger_union_cte()}
SELECT ledger, row_id, asset_id, old_path, new_path, new_sidecar_path, new_encoded_video_path
FROM ledger_rows WHERE NOT is_db_migrated"""
