-- The well-formed changes of both feeds. t is the modification time in epoch seconds.
SELECT * EXCLUDE (reason), epoch(modified_at)::BIGINT AS t
FROM decoded_changes
WHERE reason IS NULL
