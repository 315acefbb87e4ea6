WITH sections AS (
    SELECT
        topic,
        arrived_at,
        unnest(['top', 'data', 'updata']) AS section,
        unnest([body, json_extract(body, '$.data'), json_extract(body, '$.updata')]) AS fields
    FROM feed_records
),
named AS (
    SELECT *, unnest(list_distinct(json_keys(fields))) AS field_name FROM sections
),
valued AS (
    SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer FROM named
)
SELECT
    topic, section, field_name,
    count(*) AS records,
    count(*) FILTER (json_type(fields, pointer) = 'NULL') AS null_values,
    count(*) FILTER (json_extract_string(fields, pointer) = '') AS blank_values,
    count(*) FILTER (json_type(fields, pointer) NOT IN ('NULL', 'VARCHAR')) AS unquoted_values,
    min(arrived_at) AS first_seen_at,
    max(arrived_at) AS last_seen_at
FROM valued
GROUP BY ALL
