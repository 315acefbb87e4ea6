SELECT
    topic, record_id, tp, es, order_id, sub_order_id, modified_at,
    if(updata IS NULL, NULL, coalesce(array_to_string(list_sort(list_distinct(json_keys(updata))), ','), ''))
        AS changed_fields
FROM changes
