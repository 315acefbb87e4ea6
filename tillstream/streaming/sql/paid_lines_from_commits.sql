WITH unread AS (
    SELECT topic, record_id
    FROM feed_records
    JOIN last_commits USING (topic, partition_no)
    WHERE group_name = 'order_join' AND offset_no >= next_offset
)
SELECT * EXCLUDE (pair)
FROM enriched_pairs
WHERE pair.header_record_id IN (SELECT record_id FROM unread WHERE topic = 'order_header_feed')
    AND pair.line_record_id IN (SELECT record_id FROM unread WHERE topic = 'order_line_feed')
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY pair.precedence) = 1
