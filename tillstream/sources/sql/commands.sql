-- The distinct store commands that have all their arguments. n is their place in command order.
SELECT *, row_number() OVER (ORDER BY issued_at, seq) AS n, issued_at + to_seconds(ttl_seconds) AS asked_deadline
FROM (SELECT DISTINCT * FROM store_commands)
WHERE store_key IS NOT NULL AND CASE
    WHEN op IN ('get', 'del') THEN true
    WHEN op IN ('set', 'setnx', 'setxx') THEN text_value IS NOT NULL
    WHEN op = 'incr' THEN amount IS NOT NULL
    WHEN op IN ('sadd', 'srem', 'pfadd', 'hget', 'hdel') THEN member_key IS NOT NULL
    WHEN op = 'hset' THEN member_key IS NOT NULL AND text_value IS NOT NULL
    WHEN op IN ('hincr', 'zadd', 'zincr') THEN member_key IS NOT NULL AND amount IS NOT NULL
END
