WITH states AS (
    SELECT * FROM lookup_log
    QUALIFY row_number() OVER (PARTITION BY lookup_key, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY lookup_key ORDER BY changed_at NULLS FIRST)
    QUALIFY op IS DISTINCT FROM lag(op) OVER history OR lookup_value IS DISTINCT FROM lag(lookup_value) OVER history
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY lookup_key ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT
    lookup_key,
    (row_number() OVER (PARTITION BY lookup_key ORDER BY changed_at NULLS FIRST))::INT AS version_no,
    changed_at AS valid_from,
    valid_to,
    lookup_value
FROM periods
WHERE op = 'set'
