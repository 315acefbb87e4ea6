SELECT store_key, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS increments, max(issued_at) AS last_written_at
FROM undeleted_commands
WHERE op = 'incr'
GROUP BY store_key
