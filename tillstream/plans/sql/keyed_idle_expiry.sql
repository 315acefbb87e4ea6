WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY n) AS step FROM commands WHERE op IN ('incr', 'del')
),
played (store_key, step, first_seq, deadline) AS (
    SELECT DISTINCT store_key, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP FROM steps
    UNION ALL
    SELECT
        store_key,
        step,
        CASE WHEN op = 'del' THEN NULL WHEN alive THEN first_seq ELSE seq END,
        coalesce(asked_deadline, if(alive, deadline, NULL))
    FROM (
        SELECT s.*, p.first_seq, p.deadline, p.first_seq IS NOT NULL AND coalesce(s.issued_at <= p.deadline, true) AS alive
        FROM played p
        JOIN steps s ON s.store_key = p.store_key AND s.step = p.step + 1
    )
)
SELECT
    store_key,
    first_seq,
    min(issued_at) AS started_at,
    max(issued_at) AS last_written_at,
    count(*) AS increments,
    sum(amount)::DECIMAL(28, 2) AS total,
    last(deadline ORDER BY step) AS expires_at
FROM played
JOIN steps USING (store_key, step)
WHERE op = 'incr'
GROUP BY store_key, first_seq
