WITH originals AS (
    SELECT *, if(topic = 'order_line_feed', sub_order_id, order_id) AS row_id FROM changes
    QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY arrived_at, record_id) = 1
),
neighbours AS (
    SELECT *, lag(tp, 1, 'DELETE') OVER history AS tp_before, lag(data) OVER history AS data_before
    FROM originals
    WINDOW history AS (PARTITION BY topic, row_id ORDER BY t, arrived_at, record_id)
),
compared AS (
    SELECT *, [
        field FOR field IN json_keys(updata) IF (updata ->> field) IS DISTINCT FROM (data_before ->> field)
    ] AS differing
    FROM neighbours
)
SELECT
    topic, record_id, row_id,
    CASE
        WHEN tp != 'INSERT' AND tp_before = 'DELETE' THEN 'no_insert'
        WHEN tp = 'INSERT' AND tp_before != 'DELETE' THEN 'second_insert'
        WHEN tp = 'UPDATE' AND len(differing) > 0 THEN 'old_value_differs'
    END AS problem,
    if(problem = 'old_value_differs', array_to_string(list_sort(list_distinct(differing)), ','), NULL) AS differing_fields
FROM compared
WHERE problem IS NOT NULL
