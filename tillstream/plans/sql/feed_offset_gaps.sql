SELECT
    topic,
    partition_no,
    lag(offset_no) OVER neighbours + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    offset_no - first_missing AS missing_offsets,
    lag(arrived_at) OVER neighbours AS before_at,
    arrived_at AS after_at
FROM feed_records
WINDOW neighbours AS (PARTITION BY topic, partition_no ORDER BY offset_no, arrived_at)
QUALIFY missing_offsets > 0
