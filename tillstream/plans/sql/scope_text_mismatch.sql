SELECT
    record_id, pay_hour, total_price,
    (contains(payload, '"bus_type":"0"') OR contains(payload, '"bus_type":"1"'))
        AND NOT contains(payload, '"cid1":"293"') AS by_text,
    in_scope AS by_fields
FROM sales
WHERE by_text != by_fields
