-- The well-formed records of the paid-line feed.
SELECT
    * EXCLUDE (reason),
    paid_at::DATE AS pay_date,
    strftime(paid_at, '%Y%m%d%H') AS pay_hour,
    coalesce(body ->> 'bus_type', '') IN ('0', '1') AND coalesce(body ->> 'cid1', '') != '293' AS in_scope
FROM decoded_sales
WHERE reason IS NULL
