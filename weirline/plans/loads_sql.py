"""DuckDB reference queries for the ingestion jobs whose results need no Avro decoding."""

from weirline.plans.shop_sql import DELIVERY_ORDER_DESC, ORDERS

RESOLVED_SETTINGS = """
WITH resolved AS (
    SELECT * REPLACE (
        coalesce(write_mode, 'append') AS write_mode,
        coalesce(primary_keys, []) AS primary_keys,
        coalesce(max_offsets_per_trigger, 100000) AS max_offsets_per_trigger,
        coalesce(optimize_after_write, true) AS optimize_after_write,
        coalesce(vacuum_enabled, false) AS vacuum_enabled,
        coalesce(vacuum_retention_hours, 168) AS vacuum_retention_hours)
    FROM job_settings
)
SELECT settings_file, write_mode, primary_keys, max_offsets_per_trigger, optimize_after_write,
       vacuum_enabled, vacuum_retention_hours,
       concat_ws(',',
           if(coalesce(job_name, '') = '', 'job_name', NULL),
           if(coalesce(topic, '') = '', 'topic', NULL),
           if(coalesce(target_path, '') = '', 'target_path', NULL),
           if(coalesce(checkpoint_path, '') = '', 'checkpoint_path', NULL),
           if(partition_columns IS NULL, 'partition_columns', NULL),
           if(write_mode NOT IN ('append', 'upsert'), 'write_mode', NULL),
           if(write_mode = 'upsert' AND len(primary_keys) = 0, 'primary_keys', NULL),
           if(max_offsets_per_trigger < 1, 'max_offsets_per_trigger', NULL),
           if(list_count([time_column, partition_name, partition_format]) IN (1, 2),
              'transform', NULL)
       ) AS problems,
       problems = '' AS is_valid
FROM resolved
"""

STATUS_COUNTS_AFTER_EACH_LOAD = f"""
WITH published AS (
    SELECT 1 AS round_no, * FROM {ORDERS} WHERE batch_no < 3
    UNION ALL
    SELECT 2, * FROM {ORDERS}
), loaded AS (
    SELECT * FROM published
    QUALIFY row_number() OVER (PARTITION BY round_no, order_id, dt ORDER BY {DELIVERY_ORDER_DESC}) = 1
)
SELECT round_no, status, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY round_no))::BIGINT AS table_rows
FROM loaded GROUP BY round_no, status
"""
