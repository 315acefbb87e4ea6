WITH answers AS (
    SELECT r.seq, r.store_key, r.op, arg_max(w, w.n) AS last_write
    FROM commands r
    LEFT JOIN commands w ON w.store_key = r.store_key AND w.n < r.n AND (
        w.op = 'del'
        OR (r.op = 'get' AND w.op = 'set')
        OR (r.op = 'hget' AND w.op IN ('hset', 'hdel') AND w.member_key = r.member_key)
    )
    WHERE r.op IN ('get', 'hget')
    GROUP BY ALL
)
SELECT
    seq, store_key, op,
    coalesce(last_write.op IN ('set', 'hset'), false) AS found,
    if(found, last_write.text_value, NULL) AS text_value,
    if(found, last_write.seq, NULL) AS written_seq
FROM answers
