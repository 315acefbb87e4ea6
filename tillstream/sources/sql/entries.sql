-- The bulk-loaded key space, each key once.
SELECT * EXCLUDE (op, change_id, changed_at) FROM lookup_log WHERE changed_at IS NULL
