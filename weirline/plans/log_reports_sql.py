"""DuckDB reference queries for the log reports that return exact results."""

from weirline.plans.shop_sql import LOG, LOG_ORDER_DESC, utc

OFFSET_RANGES = """
WITH spaced AS (
    SELECT *, log_offset - 1 - lag(log_offset) OVER (
        PARTITION BY topic, log_partition ORDER BY log_offset) AS gap
    FROM topic_log
)
SELECT topic, log_partition, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset,
       count(*) AS messages, coalesce(sum(gap), 0)::BIGINT AS absent_offsets,
       count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS widest_gap
FROM spaced GROUP BY topic, log_partition
"""

JOB_LAG = f"""
WITH batches AS (
    SELECT * REPLACE (if(json_valid(end_offsets), end_offsets, '{{}}') AS end_offsets)
    FROM checkpoint_offsets
), followed AS (
    SELECT DISTINCT job_name, unnest(json_keys(end_offsets)) AS topic FROM batches
), last_committed AS (
    SELECT job_name, arg_max(end_offsets, batch_no) AS end_offsets
    FROM batches WHERE is_committed GROUP BY job_name
), messages AS (
    SELECT *, TRY_CAST(end_offsets ->> ('/' || topic || '/' || log_partition) AS BIGINT)
                  AS committed_offset,
           coalesce(log_offset >= committed_offset, true) AS pending
    FROM {LOG} JOIN followed USING (topic) LEFT JOIN last_committed USING (job_name)
)
SELECT job_name, topic, log_partition, committed_offset,
       count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(log_time) FILTER (pending) AS oldest_pending,
       CASE WHEN committed_offset IS NULL THEN 'new'
            WHEN committed_offset < min(log_offset) THEN 'expired'
            WHEN committed_offset > max(log_offset) + 1 THEN 'ahead'
            WHEN NOT bool_or(pending) THEN 'current'
            ELSE 'behind' END AS lag_state
FROM messages GROUP BY job_name, topic, log_partition, committed_offset
"""

SPREAD_KEYS = f"""
SELECT topic, lower(hex(msg_key)) AS key_hex, count(DISTINCT log_partition) AS partitions,
       count(*) AS messages,
       first(log_partition ORDER BY {LOG_ORDER_DESC}) AS winner_partition,
       max(log_offset) AS winner_offset,
       max(log_time) > first(log_time ORDER BY {LOG_ORDER_DESC}) AS winner_is_stale
FROM topic_log WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key HAVING count(DISTINCT log_partition) > 1
"""

DAILY_THROUGHPUT = f"""
WITH messages AS (
    SELECT *, coalesce(octet_length(msg_value), 0) AS size,
           count(*) OVER (PARTITION BY topic, date_trunc('second', log_time)) AS in_second,
           count(*) OVER (PARTITION BY topic, date_trunc('minute', log_time)) AS in_minute,
           count(*) OVER (PARTITION BY topic, log_day, log_partition) AS in_partition
    FROM {LOG}
)
SELECT topic, log_day, count(*) AS messages, sum(size)::BIGINT AS value_bytes,
       max(size)::INT AS largest_value, max(in_second) AS peak_per_second,
       max(in_minute) AS peak_per_minute,
       date_trunc('minute', first(log_time ORDER BY in_minute DESC, log_time)) AS peak_minute,
       max(in_partition) / count(*) AS top_partition_share
FROM messages GROUP BY topic, log_day
"""

READER_SCHEMAS = """
SELECT topic, topic || '-value' AS subject, max(schema_version) AS schema_version,
       arg_max(schema_id, schema_version) AS schema_id,
       arg_max(schema_text, schema_version) AS schema_text, count(schema_id) AS version_count
FROM (SELECT DISTINCT topic FROM topic_log)
LEFT JOIN schema_versions v ON v.subject = topic || '-value'
GROUP BY topic
"""

VERSION_USAGE = f"""
WITH versions AS (
    SELECT v.*, (SELECT min({utc("h.registered_at")}) FROM schema_versions h
                 WHERE h.subject = v.subject AND h.schema_version > v.schema_version) AS superseded
    FROM schema_versions v
)
SELECT topic, log_day, header_id, schema_version, count(*) AS messages,
       count(*) FILTER (log_time >= superseded) AS outdated_messages,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM {LOG} LEFT JOIN versions ON subject = topic || '-value' AND schema_id = header_id
WHERE header_id IS NOT NULL
GROUP BY topic, log_day, header_id, schema_version
"""
