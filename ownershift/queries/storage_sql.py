"""DuckDB reference SQL for the queries that reconcile the catalog with media storage."""

from ownershift.queries import shared_sql as sql

_PATH_PARTS_SQL = """regexp_extract(path, '(?s)^/data/(upload|library|encoded-video|thumbs)/([^/]+)/(.+)$',
                          ['tree', 'folder', 'rest']) AS place"""

VERIFY_MIGRATION = f"""
WITH {sql.moves()}, {sql.catalog_paths_cte()}, {sql.LISTED_FILES_CTE}
SELECT kind, row_id, new_path, CASE
    WHEN NOT if(kind = 'thumb', row_id IN (SELECT id FROM asset_file),
                row_id IN (SELECT id FROM asset))
        THEN 'row_gone'
    WHEN paths.path IS DISTINCT FROM new_path THEN 'catalog_differs'
    WHEN n.path IS NOT NULL AND (o.path IS NULL OR old_path = new_path) THEN 'ok'
    WHEN n.path IS NOT NULL THEN 'both_places'
    WHEN o.path IS NOT NULL THEN 'not_moved'
    ELSE 'lost' END AS verdict, is_file_moved AS flagged
FROM moves LEFT JOIN paths USING (kind, row_id)
LEFT JOIN listed o ON o.path = old_path LEFT JOIN listed n ON n.path = new_path
WHERE is_db_migrated AND old_path <> '' AND new_path <> ''"""

MISSING_FILES = f"""
WITH {sql.catalog_paths_cte()}
SELECT kind, row_id, ownerId AS owner_id, path FROM paths LEFT JOIN asset ON id = asset_id
WHERE starts_with(path, '/data/') AND path NOT IN (SELECT path FROM media_file)"""

ORPHAN_FILES = f"""
WITH {sql.moves()}, {sql.LISTED_FILES_CTE},
named(path) AS (
    SELECT unnest([originalPath, sidecarPath, encodedVideoPath]) FROM asset
    UNION ALL SELECT path FROM asset_file)
SELECT path, size_bytes,
       EXISTS (FROM pairs WHERE old_path = path AND is_db_migrated AND NOT is_file_moved)
           AS awaits_move
FROM listed ANTI JOIN named USING (path)"""

LOST_FILE_CANDIDATES = f"""
WITH {sql.catalog_paths_cte()}, {sql.LISTED_FILES_CTE},
missing AS (SELECT *, {_PATH_PARTS_SQL} FROM paths ANTI JOIN listed USING (path)),
strays AS (SELECT *, {_PATH_PARTS_SQL} FROM listed ANTI JOIN paths USING (path))
SELECT kind, row_id, m.path, min(s.path) AS found_path, count(*) AS candidates
FROM missing m JOIN strays s ON m.place.tree = s.place.tree AND m.place.rest = s.place.rest
WHERE m.place.tree <> '' GROUP BY ALL"""

MISPLACED_FILE_PLAN = f"""
WITH {sql.catalog_paths_cte()},
placed AS (
    SELECT kind, row_id, ownerId AS owner_id, path, {_PATH_PARTS_SQL},
           if(place['tree'] = 'library' AND storageLabel <> '', storageLabel, ownerId) AS home
    FROM paths JOIN asset ON asset.id = asset_id JOIN app_user ON app_user.id = ownerId
    WHERE {sql.ELIGIBLE})
SELECT kind, row_id, owner_id, path AS old_path,
       concat_ws('/', '/data', place.tree, home, place.rest) AS new_path
FROM placed WHERE place.tree <> '' AND place.folder <> home"""

STORAGE_BY_OWNER = f"""
WITH {sql.catalog_paths_cte()}, {sql.LISTED_FILES_CTE}
SELECT ownerId AS owner_id, kind, count(*) AS paths, count(listed.path) AS files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT ownerId, kind, path
      FROM paths JOIN asset ON id = asset_id WHERE NOT isExternal)
LEFT JOIN listed USING (path) GROUP BY 1, 2"""
