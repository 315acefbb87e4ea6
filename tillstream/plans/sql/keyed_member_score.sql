SELECT store_key, member_key, sum(amount)::DECIMAL(28, 2) AS score, max(issued_at) AS updated_at
FROM undeleted_commands c
WHERE op IN ('zadd', 'zincr') AND NOT EXISTS (
    SELECT 1 FROM commands r
    WHERE r.op = 'zadd' AND r.store_key = c.store_key AND r.member_key = c.member_key AND r.n > c.n
)
GROUP BY store_key, member_key
