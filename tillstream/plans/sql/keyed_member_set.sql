SELECT store_key, member_key, min(issued_at) AS member_since, count(*) OVER (PARTITION BY store_key) AS set_size
FROM undeleted_commands c
WHERE op = 'sadd' AND NOT EXISTS (
    SELECT 1 FROM commands r
    WHERE r.op = 'srem' AND r.store_key = c.store_key AND r.member_key = c.member_key AND r.n > c.n
)
GROUP BY store_key, member_key
