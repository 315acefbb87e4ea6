SELECT lookup_key, lookup_value, changed_at
FROM lookup_log
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND op = 'set'
