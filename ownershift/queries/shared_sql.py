"""DuckDB SQL fragments shared by the reference queries.

Most functions return common table expressions (CTEs), to be joined with commas after ``WITH``.
"""

from ownershift.queries.examples import ARCHIVE, STUDIO

ELIGIBLE = "(NOT isExternal AND starts_with(originalPath, '/data/'))"
RECENT = "createdAt >= TIMESTAMPTZ '2025-08-27 00:00:00+00'"
RECENT_SCREENSHOTS = f"{RECENT} AND contains(lower(originalFileName), 'screenshot')"

SAVED_STATE_CTE = (
    "saved AS (SELECT * FROM migration_state ORDER BY created_at DESC, id DESC LIMIT 1)"
)

# SQL cannot evaluate a string as a predicate, so this only supports a saved start-date filter.
SAVED_FILTER = """createdAt >= (
    SELECT CAST(regexp_extract(asset_filter, '[0-9-]{10}') || ' 00:00:00+00' AS TIMESTAMPTZ)
    FROM saved)"""

ACTIVE_REQUESTS_CTE = """standing AS (
    SELECT r.*, s.id AS src_id, d.id AS dest_id,
           count(DISTINCT request_id) OVER (PARTITION BY src_user) AS plan_calls
    FROM migration_request r
    JOIN app_user s ON s.email = src_user
    JOIN app_user d ON d.email = dest_user
    WHERE lower(trim(op, ' ')) = 'plan' AND s.id <> d.id
    QUALIFY row_number() OVER (
        PARTITION BY src_user ORDER BY requested_at DESC, request_id DESC) = 1)"""

LISTED_FILES_CTE = "listed AS (SELECT path, max(size_bytes) AS size_bytes FROM media_file GROUP BY path)"


def directory_of(path: str) -> str:
    """Return a SQL expression for the parent directory of a path."""
    return f"rtrim(regexp_extract({path}, '(?s)^(.*)/.', 1), '/')"


def is_within_root(path: str) -> str:
    """Return a SQL predicate that a path is under the media root and has no ``..`` segment."""
    has_traversal = f"list_contains(string_split({path}, '/'), '..')"
    return f"(starts_with({path}, '/data/') AND NOT {has_traversal})"


def command_for(old_path: str, new_path: str) -> str:
    """Return a SQL expression for the escaped shell command that moves a file."""

    def shell_quote(expr: str) -> str:
        for char in '\\"$`':
            expr = f"replace({expr}, '{char}', '\\{char}')"
        return f"""'"' || {expr} || '"'"""

    target_dir = shell_quote(directory_of(new_path))
    return f"'mkdir -p ' || {target_dir} || ' && mv ' || {shell_quote(old_path)} || ' ' || {shell_quote(new_path)}"


def account_ctes(src: str | None = STUDIO, dest: str | None = ARCHIVE) -> str:
    """Build the single-row ``src`` and ``dest`` CTEs; ``None`` uses the email from ``saved``."""
    return ", ".join(
        f"""{side} AS (
            SELECT id, coalesce(storageLabel, id) AS label FROM app_user
            WHERE email = {f"'{email}'" if email else f"(SELECT {side}_user FROM saved)"})"""
        for side, email in (("src", src), ("dest", dest))
    )


def rewrite_path(path: str, *subdirs: str, root: str = "/data") -> str:
    """Return a SQL expression replacing ``src`` folders with ``dest`` folders under ``subdirs``."""
    for subdir in subdirs:
        column = "label" if subdir == "library" else "id"
        old_dir, new_dir = (
            f"'{root}/{subdir}/' || (SELECT {column} FROM {side})"
            for side in ("src", "dest")
        )
        path = f"replace({path}, {old_dir}, {new_dir})"
    return path


def asset_plan(condition: str = "true", limit: str = "ALL") -> str:
    """Build the ``asset_plan`` and ``asset_commands`` CTEs.

    They hold new ledger rows for the source account's eligible assets that match ``condition``.
    """
    return f"""asset_plan AS (
    SELECT id AS asset_id, ownerId AS old_owner_id, (SELECT id FROM dest) AS new_owner_id,
           originalPath AS old_original_path,
           {rewrite_path("originalPath", "upload", "library")} AS new_original_path,
           encodedVideoPath AS old_encoded_video_path,
           {rewrite_path("encodedVideoPath", "encoded-video")} AS new_encoded_video_path,
           sidecarPath AS old_sidecar_path,
           {rewrite_path("sidecarPath", "upload")} AS new_sidecar_path,
           false AS is_db_migrated, false AS is_file_moved
    FROM asset WHERE ownerId = (SELECT id FROM src) AND {ELIGIBLE} AND {condition}
    ORDER BY id LIMIT {limit}),
asset_commands AS (
    SELECT *, {command_for("old_original_path", "new_original_path")} AS mv_command_original,
           {command_for("old_sidecar_path", "new_sidecar_path")} AS mv_command_sidecar,
           {command_for("nullif(old_encoded_video_path, '')", "new_encoded_video_path")}
               AS mv_command_encoded
    FROM asset_plan)"""


def file_plan(parent_table: str = "asset_plan") -> str:
    """Build the ``file_plan`` and ``file_commands`` CTEs.

    They hold new ledger rows for the derived files of the assets in ``parent_table``.
    """
    return f"""file_plan AS (
    SELECT id AS asset_file_id, assetId AS asset_id, path AS old_path,
           {rewrite_path("path", "thumbs")} AS new_path,
           false AS is_db_migrated, false AS is_file_moved
    FROM asset_file WHERE assetId IN (SELECT asset_id FROM {parent_table})),
file_commands AS (
    SELECT *, {command_for("old_path", "new_path")} AS mv_command_thumb FROM file_plan)"""


def moves(asset_ledger: str = "asset_ledger", file_ledger: str = "file_ledger") -> str:
    """Build the CTEs ``pairs`` (all old/new ledger paths) and ``moves`` (pairs with a command)."""
    flags = "is_db_migrated, is_file_moved"
    return f"""pairs AS (
    SELECT 'original' AS kind, asset_id AS row_id, old_original_path AS old_path,
           new_original_path AS new_path, mv_command_original AS command, {flags} FROM {asset_ledger}
    UNION ALL SELECT 'sidecar', asset_id, old_sidecar_path, new_sidecar_path,
                     mv_command_sidecar, {flags} FROM {asset_ledger}
    UNION ALL SELECT 'encoded', asset_id, old_encoded_video_path, new_encoded_video_path,
                     mv_command_encoded, {flags} FROM {asset_ledger}
    UNION ALL SELECT 'thumb', asset_file_id, old_path, new_path,
                     mv_command_thumb, {flags} FROM {file_ledger}),
moves AS (SELECT * FROM pairs WHERE command IS NOT NULL)"""


def catalog_paths_cte(
    asset_table: str = "asset", file_table: str = "asset_file"
) -> str:
    """Build the ``paths`` CTE: every non-null, non-empty catalog path with its asset ID."""
    return f"""paths AS (
    SELECT * FROM (
        SELECT 'original' AS kind, id AS row_id, id AS asset_id, originalPath AS path FROM {asset_table}
        UNION ALL SELECT 'sidecar', id, id, sidecarPath FROM {asset_table}
        UNION ALL SELECT 'encoded', id, id, encodedVideoPath FROM {asset_table}
        UNION ALL SELECT 'thumb', id, assetId, path FROM {file_table})
    WHERE path <> '')"""


def applied(
    asset_ledger: str = "asset_ledger", file_ledger: str = "file_ledger"
) -> str:
    """Build the ``asset_after`` and ``file_after`` CTEs: the catalog after applying both ledgers.

    The catalog is unchanged if the ``obstacles`` CTE finds any constraint violation.
    """

    def build_update_expr(column: str, value: str) -> str:
        return (
            f"CASE WHEN p.asset_id IS NULL THEN {column} ELSE {value} END AS {column}"
        )

    return f"""obstacles AS (
    SELECT a.id FROM asset a JOIN {asset_ledger} p ON p.asset_id = a.id AND NOT is_db_migrated
    WHERE new_original_path IS NULL OR EXISTS (
        FROM asset o
        WHERE o.ownerId = (SELECT id FROM dest) AND o.checksum = a.checksum AND o.id <> a.id)
    UNION ALL
    SELECT id FROM asset_file JOIN {file_ledger} ON asset_file_id = id
    WHERE NOT is_db_migrated AND new_path IS NULL),
asset_after AS (
    SELECT id, {build_update_expr("ownerId", "(SELECT id FROM dest)")},
           {build_update_expr("originalPath", "new_original_path")},
           {build_update_expr("encodedVideoPath", "new_encoded_video_path")},
           {build_update_expr("sidecarPath", "new_sidecar_path")},
           updatedAt, p.asset_id IS NOT NULL AS migrated
    FROM asset LEFT JOIN (FROM {asset_ledger} WHERE NOT is_db_migrated AND NOT EXISTS (FROM obstacles)) p
        ON p.asset_id = id),
file_after AS (
    SELECT id, assetId, type, coalesce(new_path, path) AS path, updatedAt
    FROM asset_file
    LEFT JOIN (FROM {file_ledger} WHERE NOT is_db_migrated AND NOT EXISTS (FROM obstacles))
        ON asset_file_id = id)"""


def ledger_union_cte(
    asset_ledger: str = "asset_ledger", file_ledger: str = "file_ledger"
) -> str:
    """Build the ``ledger_rows`` CTE: the union of both ledgers with common column names."""
    return f"""ledger_rows AS (
    SELECT 'asset' AS ledger, asset_id AS row_id, old_original_path AS old_path,
           new_original_path AS new_path, * FROM {asset_ledger}
    UNION ALL BY NAME SELECT 'asset_file' AS ledger, asset_file_id AS row_id, * FROM {file_ledger})"""


SAVED_ACCOUNT_CTES = f"{SAVED_STATE_CTE}, {account_ctes(None, None)}"
NEXT_SAVED_BATCH_CTES = f"{SAVED_ACCOUNT_CTES}, {asset_plan(SAVED_FILTER, '(SELECT batch_size FROM saved)')}"
PLANNED_MOVES_CTES = moves("asset_commands", "file_commands")
