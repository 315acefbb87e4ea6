WITH ends AS (
    SELECT
        *,
        (
            SELECT max(offset_no) + 1 FROM feed_records r
            WHERE r.topic = c.topic AND r.partition_no = c.partition_no AND r.arrived_at <= c.committed_at
        ) AS end_offset
    FROM consumer_commits c
)
SELECT
    commit_id, group_name, topic, partition_no, end_offset,
    if(end_offset IS NULL, NULL, greatest(end_offset - next_offset, 0)) AS offsets_behind,
    coalesce(next_offset < lag(next_offset) OVER reader, false) AS rewound
FROM ends
WINDOW reader AS (PARTITION BY group_name, topic, partition_no ORDER BY committed_at, commit_id)
