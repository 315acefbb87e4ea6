-- The records of all three feeds. body is the payload if that is a JSON object.
SELECT
    *,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
FROM (
    SELECT 'order_header_feed' AS topic, * FROM order_header_feed
    UNION ALL BY NAME
    SELECT 'order_line_feed' AS topic, * FROM order_line_feed
    UNION ALL BY NAME
    SELECT 'paid_line_feed' AS topic, * FROM paid_line_feed
)
