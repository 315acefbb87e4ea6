SELECT store_key, member_key, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS increments
FROM undeleted_commands c
WHERE op = 'hincr' AND NOT EXISTS (
    SELECT 1 FROM commands r
    WHERE r.op = 'hdel' AND r.store_key = c.store_key AND r.member_key = c.member_key AND r.n > c.n
)
GROUP BY store_key, member_key
