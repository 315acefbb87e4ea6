WITH RECURSIVE parents AS (
    SELECT sub_order_id, nullif(data ->> 'original_sub_order_id', '') AS parent FROM last_line_changes
),
walks AS (
    SELECT sub_order_id, parent AS reached, [sub_order_id] AS visited FROM parents WHERE parent IS NOT NULL
    UNION ALL
    SELECT w.sub_order_id, p.parent, list_append(w.visited, w.reached)
    FROM walks w
    JOIN parents p ON p.sub_order_id = w.reached
    WHERE p.parent IS NOT NULL AND NOT list_contains(w.visited, w.reached)
)
SELECT
    w.sub_order_id,
    if(p.parent IS NULL, w.reached, NULL) AS root_sub_order_id,
    if(p.parent IS NULL, len(w.visited), NULL)::INT AS depth,
    CASE WHEN p.parent IS NOT NULL THEN 'loop' WHEN p.sub_order_id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome
FROM walks w
LEFT JOIN parents p ON p.sub_order_id = w.reached
QUALIFY row_number() OVER (PARTITION BY w.sub_order_id ORDER BY len(w.visited) DESC) = 1
