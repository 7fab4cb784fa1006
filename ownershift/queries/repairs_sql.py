"""DuckDB SQL for the expected results of the repair queries."""

from ownershift.queries import audits_sql, storage_sql
from ownershift.queries import shared_sql as sql

REFRESH_STALE_PLAN = f"""
WITH {sql.SAVED_ACCOUNT_CTES}, {sql.asset_plan()},
assets AS (
    SELECT asset_id, if(p.asset_id IS NULL, 'dropped', 'replanned') AS action,
           p.old_original_path AS old_path, p.new_original_path AS new_path
    FROM asset_ledger l LEFT JOIN asset_plan p USING (asset_id)
    WHERE NOT l.is_db_migrated AND (
        l.old_owner_id IS DISTINCT FROM p.old_owner_id
        OR l.old_original_path IS DISTINCT FROM p.old_original_path
        OR l.old_sidecar_path IS DISTINCT FROM p.old_sidecar_path
        OR l.old_encoded_video_path IS DISTINCT FROM p.old_encoded_video_path)),
kept_files AS (
    FROM asset_file WHERE assetId NOT IN (SELECT asset_id FROM assets WHERE action = 'dropped'))
SELECT 'asset' AS ledger, asset_id AS row_id, action, old_path, new_path FROM assets
UNION ALL
SELECT 'asset_file', asset_file_id, if(id IS NULL, 'dropped', 'replanned'),
       path, {sql.rewrite_path("path", "thumbs")}
FROM file_ledger LEFT JOIN kept_files ON id = asset_file_id
WHERE NOT is_db_migrated AND path IS DISTINCT FROM old_path"""

# Only the first candidate suffix is computed; it matches the job's result if that name is unused.
PLAN_WITH_FREE_TARGETS = f"""
SELECT kind, row_id, old_path, new_path AS taken_path,
       left(new_path, length(new_path) - length(extension))
           || '+' || left(md5(old_path), 12) || extension AS new_path
FROM (SELECT *, regexp_extract(new_path, '[^/]([.][^./]+)$', 1) AS extension
      FROM ({audits_sql.TARGET_COLLISIONS})
      QUALIFY on_disk OR in_catalog OR count(DISTINCT old_path) OVER (PARTITION BY new_path) > 1)"""

REPAIR_MISPLACED_FILES = f"""
WITH {sql.catalog_paths_cte()}, strays AS ({storage_sql.MISPLACED_FILE_PLAN})
SELECT *, CASE
    WHEN NOT ({sql.is_within_root("old_path")} AND {sql.is_within_root("new_path")}) THEN 'unsafe_path'
    WHEN old_path NOT IN (SELECT path FROM media_file) THEN 'not_on_disk'
    WHEN old_path IN (SELECT path FROM paths GROUP BY path HAVING count(*) > 1) THEN 'shared_file'
    WHEN new_path IN (SELECT path FROM media_file UNION SELECT path FROM paths)
        OR count(*) OVER (PARTITION BY new_path) > 1 THEN 'target_taken'
    ELSE 'repaired' END AS outcome
FROM strays"""


def _library_folder(path: str) -> str:
    return f"regexp_extract({path}, '(?s)^/data/library/([^/]+)/.', 1)"


RECOVER_LOST_FILES = f"""
WITH {sql.moves()},
known AS (SELECT old_path, new_path FROM pairs UNION SELECT old_path, new_path FROM move_log),
links AS (SELECT {_library_folder("old_path")} || '/' || {_library_folder("new_path")} FROM known)
SELECT kind, row_id, found_path AS old_path, path AS new_path,
       {sql.command_for("found_path", "path")} AS command
FROM ({storage_sql.LOST_FILE_CANDIDATES})
QUALIFY count(DISTINCT path) OVER (PARTITION BY found_path) = 1
    AND max(candidates) OVER (PARTITION BY found_path) = 1
    AND (NOT starts_with(path, '/data/library/')
        OR {_library_folder("found_path")} || '/' || {_library_folder("path")} IN (FROM links))
    AND row_number() OVER (PARTITION BY found_path ORDER BY kind, row_id) = 1
    AND {sql.is_within_root("found_path")} AND {sql.is_within_root("path")}"""

EMPTIED_DIRECTORIES = f"""
WITH {sql.moves()},
inside AS (
    FROM moves WHERE is_db_migrated AND NOT is_file_moved AND old_path <> new_path
        AND {sql.is_within_root("old_path")} AND {sql.is_within_root("new_path")}),
contested AS (
    SELECT path FROM (SELECT unnest([old_path, new_path]) AS path FROM inside)
    GROUP BY path HAVING count(*) > 1),
due AS (FROM inside WHERE old_path NOT IN (FROM contested) AND new_path NOT IN (FROM contested)),
leaving AS (
    SELECT path FROM media_file INTERSECT SELECT old_path FROM due
    WHERE new_path NOT IN (SELECT path FROM media_file)
        AND NOT regexp_matches(old_path, '/[.]?/') AND NOT regexp_matches(new_path, '/[.]?/|/$')
        AND list_max([strlen(name) FOR name IN string_split(new_path, '/')]) <= 255),
staying AS ((SELECT path FROM media_file EXCEPT FROM leaving) UNION SELECT new_path FROM due),
files AS (SELECT path, true AS leaves FROM leaving UNION ALL SELECT path, false FROM staying),
levels AS (
    SELECT string_split(path, '/') AS parts, unnest(range(1, len(parts))) AS depth, leaves
    FROM files),
emptied AS (
    SELECT array_to_string(parts[:depth], '/') AS directory, count(*) AS files_leaving
    FROM levels GROUP BY directory HAVING bool_and(leaves) AND directory <> '')
FROM emptied e
WHERE NOT EXISTS (FROM emptied above WHERE starts_with(e.directory, above.directory || '/'))"""
