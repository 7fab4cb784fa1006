"""DuckDB SQL for the expected results of the move manifest and move log queries."""

from ownershift.queries import shared_sql as sql

MOVE_SCRIPT_EXPORT = f"""
WITH {sql.moves()} SELECT kind, row_id, command FROM moves WHERE NOT is_file_moved"""

RECORD_MOVED_FILES = f"""
WITH {sql.moves()}, {sql.ledger_union_cte()},
progress AS (
    SELECT if(kind = 'thumb', 'asset_file', 'asset') AS ledger, row_id, kind,
           old_path = new_path OR EXISTS (
               FROM move_log l
               WHERE l.old_path = m.old_path AND l.new_path = m.new_path AND exit_code = 0) AS done
    FROM moves m)
SELECT ledger, row_id, count(kind)::INTEGER AS moves,
       (count(*) FILTER (done))::INTEGER AS moves_done,
       bool_or(is_file_moved) OR bool_or(is_db_migrated) AND count(kind) = moves_done
           AS is_file_moved
FROM ledger_rows LEFT JOIN progress USING (ledger, row_id) GROUP BY ledger, row_id"""

MOVE_RETRY_LIST = f"""
WITH {sql.moves()}
SELECT kind, row_id, old_path, new_path, count(attempt_id) OVER move AS attempts,
       started_at AS last_started_at, exit_code AS last_exit_code, message AS last_message
FROM moves LEFT JOIN (SELECT DISTINCT * FROM move_log) USING (old_path, new_path)
WHERE is_db_migrated AND NOT is_file_moved AND old_path <> new_path
WINDOW move AS (PARTITION BY kind, row_id)
QUALIFY count(*) FILTER (exit_code = 0) OVER move = 0
    AND row_number() OVER (move ORDER BY started_at DESC, attempt_id DESC) = 1"""

MOVE_RUN_SUMMARY = """
WITH attempts AS (
    SELECT DISTINCT *, EXISTS (
        FROM move_log e
        WHERE e.old_path = l.old_path AND e.new_path = l.new_path AND e.exit_code = 0
          AND (e.started_at, e.attempt_id) < (l.started_at, l.attempt_id)) AS is_repeat
    FROM move_log l)
SELECT run_id, count(*) AS attempts, count(*) FILTER (exit_code = 0) AS succeeded,
       count(*) FILTER (exit_code <> 0) AS failed, count(*) FILTER (exit_code IS NULL) AS killed,
       count(*) FILTER (is_repeat) AS repeats,
       coalesce(sum(size_bytes) FILTER (exit_code = 0), 0)::BIGINT AS bytes_moved,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM attempts GROUP BY run_id"""


def _is_canonical_path(path: str) -> str:
    has_invalid_segment = (
        f"list_has_any(string_split({path}, '/')[2:], ['', '.', '..'])"
    )
    return f"starts_with({path}, '/data/') AND NOT {has_invalid_segment}"


MOVE_ORDER = f"""
WITH RECURSIVE screened AS (
    SELECT *, CASE
        WHEN ({_is_canonical_path("old_path")} AND {_is_canonical_path("new_path")}) IS NOT true THEN 'invalid'
        WHEN old_path = new_path THEN 'noop'
        WHEN move_id > min(move_id) OVER (PARTITION BY old_path, new_path) THEN 'repeat'
        WHEN old_path NOT IN (SELECT path FROM media_file) THEN 'missing' END AS settled
    FROM move_queue),
alone AS (
    FROM screened WHERE settled IS NULL
    QUALIFY count(*) OVER (PARTITION BY old_path) + count(*) OVER (PARTITION BY new_path) = 2),
waits AS (
    SELECT m.move_id, a.move_id AS ahead, m.new_path IN (SELECT path FROM media_file) AS is_held
    FROM alone m LEFT JOIN alone a ON a.old_path = m.new_path),
over_larger_ids AS (
    SELECT move_id AS origin, ahead FROM waits
    UNION ALL SELECT origin, w.ahead FROM over_larger_ids o
    JOIN waits w ON w.move_id = o.ahead AND o.ahead > origin),
parked AS (SELECT origin FROM over_larger_ids WHERE ahead = origin),
phased AS (
    SELECT move_id, 1 AS phase FROM waits WHERE NOT is_held OR ahead IN (FROM parked)
    UNION ALL SELECT w.move_id, phase + 1 FROM phased p
    JOIN waits w ON w.ahead = p.move_id WHERE p.move_id NOT IN (FROM parked))
SELECT move_id, coalesce(settled, CASE
           WHEN is_held IS NULL THEN 'conflict' WHEN phase IS NULL THEN 'blocked' ELSE 'ready' END)
           AS status,
       phase, move_id IN (FROM parked) AS parked
FROM screened LEFT JOIN waits USING (move_id) LEFT JOIN phased USING (move_id)"""
