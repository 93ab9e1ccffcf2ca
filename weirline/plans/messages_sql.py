"""DuckDB reference queries for the message jobs whose results need no Avro decoding."""

from weirline.plans.shop_sql import LOG

ARCHIVED_MESSAGES = f"""
SELECT topic, log_partition, log_offset, log_time, log_day, lower(hex(msg_key)) AS key_hex,
       octet_length(msg_value)::INT AS value_bytes, md5(msg_value) AS value_md5
FROM {LOG}
"""
