"""DuckDB reference SQL for the individual migration steps."""

from ownershift.queries import shared_sql as sql
from ownershift.queries.examples import FAMILY, STUDIO
from ownershift.queries.reports_sql import MIGRATION_OVERVIEW, PLAN_STATS
from ownershift.queries.requests_sql import REQUEST_VALIDATION
from ownershift.schemas import CATALOG_TABLES

_SELECT_ASSETS = "SELECT id, ownerId, originalPath FROM asset"
_SELECT_LEDGER_ROWS = f"""
WITH {sql.ledger_union_cte()}
SELECT ledger, row_id, old_path, new_path, is_db_migrated, is_file_moved FROM ledger_rows"""


def _build_rewrite_query(table: str, column: str, *subdirs: str) -> str:
    new_path = sql.rewrite_path(column, *subdirs)
    return f"""
WITH {sql.account_ctes()} SELECT id, {column} AS old_path, {new_path} AS new_path FROM {table}"""


SCAN_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
              min(id) AS first_id, max(id) AS last_id
    FROM {name}""" for name in CATALOG_TABLES
)

FILTER_OWNER = (
    f"WITH {sql.account_ctes()} {_SELECT_ASSETS} WHERE ownerId = (SELECT id FROM src)"
)
FILTER_EXPRESSION = f"{_SELECT_ASSETS} WHERE {sql.RECENT}"
FILTER_INTERNAL = f"{_SELECT_ASSETS} WHERE NOT isExternal"
FILTER_MEDIA_ROOT = f"{_SELECT_ASSETS} WHERE starts_with(originalPath, '/data/')"
NEXT_BATCH = f"WITH {sql.NEXT_SAVED_BATCH_CTES} SELECT asset_id, old_original_path FROM asset_plan"

JOIN_OWNER = """
SELECT asset.id, ownerId, email, coalesce(storageLabel, ownerId) AS label
FROM asset JOIN app_user ON app_user.id = ownerId"""

JOIN_CHILDREN = """
SELECT id, assetId, type, path FROM asset_file SEMI JOIN asset_ledger ON asset_id = assetId"""

OWNER_OVERVIEW = f"FROM ({MIGRATION_OVERVIEW}) WHERE src_user = '{STUDIO}'"

REWRITE_ORIGINAL = _build_rewrite_query("asset", "originalPath", "upload", "library")
REWRITE_ENCODED = _build_rewrite_query("asset", "encodedVideoPath", "encoded-video")
REWRITE_SIDECAR = _build_rewrite_query("asset", "sidecarPath", "upload")
REWRITE_THUMB = _build_rewrite_query("asset_file", "path", "thumbs")

DIRNAME = f"""
WITH {sql.catalog_paths_cte()}
SELECT kind, row_id, path, {sql.directory_of("path")} AS directory FROM paths"""

MOVE_COMMAND = f"""
WITH {sql.moves()}
SELECT kind, row_id, {sql.command_for("old_path", "new_path")} AS safe_command,
       safe_command IS NOT DISTINCT FROM command AS stored_is_safe
FROM moves"""

OPTIONAL_COMMANDS = f"""
WITH {sql.account_ctes()}, {sql.asset_plan()}
SELECT asset_id, mv_command_sidecar, mv_command_encoded FROM asset_commands"""

INSERT_IF_ABSENT = f"""
WITH {sql.NEXT_SAVED_BATCH_CTES}
SELECT * EXCLUDE (created_at) FROM asset_ledger
UNION ALL BY NAME
SELECT *, false AS is_skipped FROM asset_commands ANTI JOIN asset_ledger USING (asset_id)"""

ARGS_CHANGED = f"""
WITH {sql.SAVED_STATE_CTE}
SELECT DISTINCT request_id, status = 'ok' AND NOT EXISTS (
    FROM saved s WHERE s.src_user = r.src_user AND s.dest_user = r.dest_user
        AND s.asset_filter = coalesce(r.asset_filter, '1=1')) AS changed
FROM migration_request r JOIN ({REQUEST_VALIDATION}) USING (request_id)"""

FILTER_PENDING = f"{_SELECT_LEDGER_ROWS} WHERE NOT is_db_migrated"
FILTER_UNMOVED = f"{_SELECT_LEDGER_ROWS} WHERE NOT is_file_moved"
MARK_MIGRATED = (
    f"SELECT * REPLACE (true AS is_db_migrated) FROM ({_SELECT_LEDGER_ROWS})"
)

ORDER_CHILDREN = """
SELECT asset_file_id, asset_id, old_path, new_path FROM file_ledger ORDER BY asset_file_id"""

MOVE_MANIFEST = f"""
WITH {sql.moves()} SELECT * EXCLUDE (is_file_moved) FROM moves WHERE NOT is_file_moved"""

PLAN_COUNTS = f"""
SELECT asset_pending AS asset_count, asset_file_pending AS asset_file_count, move_count
FROM ({PLAN_STATS})"""

DUPLICATE_GUARD = f"""
WITH {sql.account_ctes(dest=FAMILY)}, {sql.asset_plan()}, {sql.file_plan()},
{sql.applied("asset_plan", "file_plan")}
SELECT 'asset' AS table_name, id AS row_id, 'duplicate' AS cause FROM obstacles"""

MIGRATE = f"""
WITH {sql.SAVED_ACCOUNT_CTES}, {sql.applied()}, {sql.moves()}
SELECT kind, row_id, old_path, new_path, command,
       is_db_migrated OR NOT EXISTS (FROM obstacles) AS is_db_migrated
FROM moves WHERE NOT is_file_moved"""
