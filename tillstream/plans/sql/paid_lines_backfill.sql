SELECT * EXCLUDE (pair) FROM enriched_pairs
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY pair.precedence) = 1
