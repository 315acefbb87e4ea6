WITH steps AS (
    SELECT *, if(tp = 'DELETE', '', data ->> 'sub_order_status') AS status
    FROM changes
    WHERE topic = 'order_line_feed' AND (tp = 'DELETE' OR status != '')
),
turns AS (
    SELECT * FROM steps
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY sub_order_id ORDER BY t, arrived_at, record_id)
)
SELECT
    sub_order_id,
    (count(nullif(status, '')) OVER history)::INT AS period_no,
    status AS sub_order_status,
    modified_at AS started_at,
    lead(modified_at) OVER history AS ended_at,
    lead(if(status = '', 'deleted', status)) OVER history AS next_status,
    lead(t) OVER history - t AS seconds_held
FROM turns
WINDOW history AS (PARTITION BY sub_order_id ORDER BY t, arrived_at, record_id)
QUALIFY status != ''
