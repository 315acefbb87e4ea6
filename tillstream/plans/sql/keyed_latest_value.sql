SELECT store_key, text_value, seq, issued_at AS written_at
FROM undeleted_commands
WHERE op = 'set'
QUALIFY n = max(n) OVER (PARTITION BY store_key)
