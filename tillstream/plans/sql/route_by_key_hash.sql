WITH encoded AS (
    SELECT
        record_id, arrived_at, order_id,
        flatten([
            if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
            FOR point IN [unicode(letter)::BIGINT FOR letter IN string_split(order_id, '')]
        ]) AS code_units
    FROM sales
),
hashed AS (
    SELECT *, list_reduce(code_units, lambda total, unit: (total * 31 + unit) % 4294967296) AS bits FROM encoded
)
SELECT
    record_id,
    order_id,
    if(bits < 2147483648, bits, bits - 4294967296)::INT AS key_hash,
    (bits % 32)::INT AS target_partition,
    row_number() OVER (PARTITION BY bits % 32 ORDER BY arrived_at, record_id) - 1 AS target_offset
FROM hashed
