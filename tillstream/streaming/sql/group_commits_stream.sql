WITH ends AS (
    SELECT
        topic,
        partition_no,
        max(offset_no) FILTER (arrived_at < '2024-03-14') + 1 AS first_end,
        max(offset_no) + 1 AS second_end
    FROM feed_records
    GROUP BY ALL
),
committed AS (
    SELECT * FROM ends LEFT JOIN (SELECT * FROM last_commits WHERE group_name = 'audit') USING (topic, partition_no)
),
runs AS (
    SELECT 1 AS run_no, topic, partition_no, coalesce(next_offset, first_end) AS start_offset, first_end AS end_offset
    FROM committed
    UNION ALL
    SELECT 2, topic, partition_no, coalesce(greatest(next_offset, first_end), second_end), second_end
    FROM committed
)
SELECT
    run_no,
    topic,
    partition_no,
    start_offset,
    greatest(start_offset, end_offset) AS next_offset,
    count(*) FILTER (offset_no >= start_offset) AS records_read
FROM runs
JOIN feed_records USING (topic, partition_no)
WHERE run_no = 2 OR arrived_at < '2024-03-14'
GROUP BY ALL
