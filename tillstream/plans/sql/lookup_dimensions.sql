WITH prefixes (dimension, prefix) AS (
    VALUES
        ('adjustment', 't_detail_expand_order'),
        ('buyer', 't_product_detail_new'),
        ('department', 'bas_dapt_buyer_relation'),
        ('category', 't_item_new'),
        ('brand', 't_item_bc')
)
SELECT
    dimension,
    substr(lookup_key, length(prefix) + 1) AS lookup_id,
    lookup_value AS raw_value,
    if(dimension = 'adjustment', amount, NULL) AS amount,
    CASE dimension WHEN 'adjustment' THEN NULL WHEN 'department' THEN piece_1 ELSE code END AS code,
    if(dimension = 'department', piece_2, NULL) AS dept_name,
    if(dimension = 'department', piece_3, NULL) AS buyer_group_name
FROM entries
JOIN prefixes ON starts_with(lookup_key, prefix)
