SELECT
    store_key,
    (row_number() OVER (PARTITION BY store_key ORDER BY score DESC, member_key))::INT AS place,
    member_key,
    score
FROM keyed_member_score
QUALIFY place <= 10
