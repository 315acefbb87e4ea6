WITH bounds AS (
    SELECT topic, partition_no, min(offset_no) AS lowest, max(offset_no) + 1 AS beyond FROM feed_records GROUP BY ALL
),
starts AS (
    SELECT topic, partition_no, 'earliest' AS start_mode, lowest AS start_offset FROM bounds
    UNION ALL
    SELECT topic, partition_no, 'latest', beyond FROM bounds
    UNION ALL
    SELECT topic, partition_no, 'group:' || group_name, coalesce(next_offset, beyond)
    FROM bounds
    JOIN (SELECT DISTINCT topic, group_name FROM consumer_commits) USING (topic)
    LEFT JOIN last_commits USING (topic, partition_no, group_name)
)
SELECT
    starts.*,
    count(*) FILTER (offset_no >= start_offset) AS pending_records,
    min(arrived_at) FILTER (offset_no >= start_offset) AS oldest_pending_at
FROM starts
JOIN feed_records USING (topic, partition_no)
GROUP BY ALL
