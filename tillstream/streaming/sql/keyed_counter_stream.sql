-- The lives that no del has ended and whose deadline has not passed.
SELECT store_key, total, last_written_at, expires_at
FROM keyed_idle_expiry life
WHERE (expires_at IS NULL OR expires_at >= (SELECT max(issued_at) FROM commands WHERE op IN ('incr', 'del')))
    AND NOT EXISTS (
        SELECT 1 FROM commands d
        WHERE d.op = 'del' AND d.store_key = life.store_key AND (d.issued_at, d.seq) > (started_at, first_seq)
    )
