SELECT topic, record_id, reason, payload FROM decoded_changes WHERE reason IS NOT NULL
UNION ALL
SELECT topic, record_id, reason, payload FROM decoded_sales WHERE reason IS NOT NULL
