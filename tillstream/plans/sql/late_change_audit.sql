WITH seen AS (
    SELECT
        *,
        t - abs(t % 2) + 5 AS window_end,
        max(t) OVER (
            PARTITION BY topic ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM payments
)
SELECT
    topic, record_id, order_id, modified_at,
    make_timestamp(newest * 1000000) AS newest_seen_at,
    newest - t AS behind_seconds,
    CASE WHEN newest < window_end THEN 'in_time' WHEN newest >= window_end + 1800 THEN 'dropped' ELSE 'late' END AS verdict
FROM seen
WHERE t < newest
