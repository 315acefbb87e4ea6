SELECT
    store_key,
    unnest(['[10,100]', '(10,100)', '(-inf,10)', '(100,+inf)', '(-inf,+inf)']) AS score_range,
    unnest([
        count(*) FILTER (score BETWEEN 10 AND 100),
        count(*) FILTER (score > 10 AND score < 100),
        count(*) FILTER (score < 10),
        count(*) FILTER (score > 100),
        count(*)
    ]) AS members
FROM keyed_member_score
GROUP BY store_key
