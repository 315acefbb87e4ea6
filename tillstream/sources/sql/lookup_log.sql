-- The bulk-loaded entries, which have no time, and the corrections. amount is the value as an amount, or 0.
SELECT
    *,
    if(regexp_full_match(lookup_value, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND abs(try_cast(lookup_value AS DOUBLE)) < 1e15,
        try_cast(lookup_value AS DECIMAL(18, 2)), 0) AS amount,
    coalesce(nullif(lookup_value, ''), '-1') AS code,
    coalesce(nullif(split_part(lookup_value, '_', 1), ''), '-1') AS piece_1,
    coalesce(nullif(split_part(lookup_value, '_', 2), ''), '-1') AS piece_2,
    coalesce(nullif(split_part(lookup_value, '_', 3), ''), '-1') AS piece_3
FROM (
    SELECT lookup_key, lookup_value, 'set' AS op FROM lookup_entries
    UNION BY NAME
    SELECT * REPLACE (if(op = 'set', lookup_value, NULL) AS lookup_value)
    FROM lookup_changes
    WHERE op IN ('set', 'del')
)
