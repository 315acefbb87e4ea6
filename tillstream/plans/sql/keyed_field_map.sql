SELECT store_key, member_key, text_value, issued_at AS written_at, count(*) OVER (PARTITION BY store_key) AS field_count
FROM undeleted_commands c
WHERE op = 'hset' AND NOT EXISTS (
    SELECT 1 FROM commands r
    WHERE r.op IN ('hset', 'hdel') AND r.store_key = c.store_key AND r.member_key = c.member_key AND r.n > c.n
)
