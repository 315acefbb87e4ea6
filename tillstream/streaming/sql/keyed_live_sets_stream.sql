WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY n) AS step
    FROM commands
    WHERE op IN ('sadd', 'srem', 'del')
),
played (store_key, step, members, deadline) AS (
    SELECT DISTINCT store_key, 0::BIGINT, []::VARCHAR[], NULL::TIMESTAMP FROM steps
    UNION ALL
    SELECT
        store_key,
        step,
        CASE op
            WHEN 'sadd' THEN list_distinct(list_append(standing, member_key))
            WHEN 'srem' THEN [other FOR other IN standing IF other != member_key]
            ELSE []
        END,
        coalesce(if(op = 'sadd', asked_deadline, NULL), if(len(standing) > 0, deadline, NULL))
    FROM (
        SELECT s.*, p.deadline, if(s.issued_at > p.deadline, [], p.members) AS standing
        FROM played p
        JOIN steps s ON s.store_key = p.store_key AND s.step = p.step + 1
    )
)
SELECT store_key, len(members) AS set_size, deadline AS expires_at
FROM played
QUALIFY step = max(step) OVER (PARTITION BY store_key)
    AND set_size > 0
    AND coalesce(deadline >= (SELECT max(issued_at) FROM steps), true)
