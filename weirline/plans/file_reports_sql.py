"""DuckDB reference queries for the file reports."""

from weirline.plans.shop_sql import utc

_LAST_ACTIONS = """(
    SELECT * REPLACE (nullif(dt, '') AS dt) FROM file_actions
    QUALIFY row_number() OVER (PARTITION BY table_name, file_path ORDER BY table_version DESC) = 1
)"""

COMPACTION_GROUPS = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT table_name, dt, file_path, size_bytes,
           row_number() OVER (PARTITION BY table_name, dt ORDER BY size_bytes, file_path) AS place
    FROM {_LAST_ACTIONS} WHERE file_action = 'add' AND size_bytes < 1073741824
), packed AS (
    SELECT *, 1 AS bin, size_bytes AS filled FROM candidates WHERE place = 1
    UNION ALL
    SELECT c.*, bin + (filled + c.size_bytes > 1073741824)::INT,
           c.size_bytes + if(filled + c.size_bytes > 1073741824, 0, filled)
    FROM packed p JOIN candidates c
      ON c.table_name = p.table_name AND c.dt IS NOT DISTINCT FROM p.dt AND c.place = p.place + 1
), grouped AS (
    SELECT *, count(*) OVER own_bin AS group_files,
           (sum(size_bytes) OVER own_bin)::BIGINT AS group_bytes
    FROM packed WINDOW own_bin AS (PARTITION BY table_name, dt, bin)
)
SELECT table_name, file_path, dt, size_bytes,
       (dense_rank() OVER (PARTITION BY table_name, dt ORDER BY bin))::INT AS group_no,
       group_files, group_bytes
FROM grouped WHERE group_files > 1
"""

EXPIRED_FILES = f"""
SELECT file_path, table_name, f.size_bytes, {utc("modified_at")} AS modified_at,
       if(file_action IS NULL, 'never_committed', 'removed') AS reason
FROM stored_files f LEFT JOIN {_LAST_ACTIONS} a USING (table_name, file_path)
WHERE {utc("modified_at")} < TIMESTAMP '2025-10-29'
  AND (file_action IS NULL
       OR file_action = 'remove' AND {utc("committed_at")} < TIMESTAMP '2025-10-29')
  AND NOT contains('/' || file_path, '/_') AND NOT contains('/' || file_path, '/.')
  AND table_name IN (SELECT table_name FROM file_actions)
"""

COMMIT_METRICS = f"""
WITH commits AS (
    SELECT table_name, table_version, max({utc("committed_at")}) AS committed_at,
           max(commit_kind) AS commit_kind,
           count(*) FILTER (sign = 1) AS files_added,
           sum(if(sign = 1, size_bytes, 0))::BIGINT AS bytes_added,
           count(*) FILTER (sign = -1) AS files_removed,
           sum(if(sign = -1, size_bytes, 0))::BIGINT AS bytes_removed,
           if(bool_or(sign != 0 AND record_count IS NULL), NULL,
              coalesce(sum(sign * record_count), 0))::BIGINT AS net_records
    FROM (SELECT *, (file_action = 'add')::INT - (file_action = 'remove')::INT AS sign
          FROM file_actions)
    GROUP BY table_name, table_version
)
SELECT *, (sum(bytes_added - bytes_removed) OVER (
              PARTITION BY table_name ORDER BY table_version))::BIGINT AS table_bytes,
       bytes_removed / nullif(bytes_added, 0) AS rewrite_share
FROM commits
"""

FILE_HEALTH = f"""
SELECT table_name, dt, count(*) AS live_files, sum(a.size_bytes)::BIGINT AS live_bytes,
       count(*) FILTER (a.size_bytes < 33554432) AS small_files,
       count(*) FILTER (f.size_bytes IS NULL) AS missing_files,
       count(*) FILTER (f.size_bytes != a.size_bytes) AS resized_files
FROM {_LAST_ACTIONS} a LEFT JOIN stored_files f USING (table_name, file_path)
WHERE file_action = 'add' GROUP BY table_name, dt
"""
