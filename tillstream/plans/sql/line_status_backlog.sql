WITH periods AS (
    SELECT sub_order_status, started_at::DATE AS started, ended_at::DATE AS ended FROM line_status_history
),
days AS (
    SELECT DISTINCT sub_order_status, unnest(list_distinct([started, ended])) AS status_date FROM periods
)
SELECT
    status_date,
    sub_order_status,
    count(*) FILTER (started = status_date) AS lines_in,
    count(*) FILTER (ended = status_date) AS lines_out,
    count(*) FILTER (started <= status_date AND (ended IS NULL OR ended > status_date)) AS backlog
FROM days
JOIN periods USING (sub_order_status)
GROUP BY status_date, sub_order_status
