WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY n) AS step
    FROM commands
    WHERE op IN ('set', 'setnx', 'setxx', 'del')
),
played (store_key, step, seq, op, accepted, held, deadline) AS (
    SELECT DISTINCT store_key, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, false, NULL::VARCHAR, NULL::TIMESTAMP FROM steps
    UNION ALL
    SELECT
        store_key, step, seq, op, accepted,
        CASE WHEN op = 'del' THEN NULL WHEN accepted THEN text_value ELSE standing END,
        if(accepted, asked_deadline, deadline)
    FROM (
        SELECT
            s.*,
            p.deadline,
            if(s.issued_at > p.deadline, NULL, p.held) AS standing,
            CASE s.op WHEN 'setnx' THEN standing IS NULL WHEN 'setxx' THEN standing IS NOT NULL ELSE true END AS accepted
        FROM played p
        JOIN steps s ON s.store_key = p.store_key AND s.step = p.step + 1
    )
)
SELECT seq, store_key, op, if(accepted, 'OK', '-1') AS reply, held AS value_after
FROM played
WHERE op IN ('setnx', 'setxx')
